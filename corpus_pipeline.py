"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. Each
result is written to Parquet before the next stage starts, so losing an executor only reruns that
executor's tasks. Every stage except the last preserves its input columns, whatever their names, and
empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from docledger.llm.decontamination import drop_contaminated
from docledger.llm.line_dedup import remove_repeated_lines
from docledger.llm.packing import pack_documents
from docledger.llm.quality import drop_low_quality
from docledger.llm.queries import PACKED_END_ID, TOKENIZER_FILE
from docledger.llm.simhash import drop_near_duplicates
from docledger.llm.tokenizing import resolve_tokenizer_path
from docledger.session import build_session
from docledger.sources.datasets import Dataset
from docledger.sources.filesystem import FileSystem
from docledger.sources.scratch import create_scratch_dir
from docledger.sources.warehouse import Warehouse


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop outliers and documents that fail the base quality rules, such as null or empty text.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line spans, update ``n_chars`` and drop documents that become blank.

    Rows with no lines removed pass through unchanged, including those with null or empty text.
    Duplicate rows have the same lines removed.
    """
    deduped_df = remove_repeated_lines(
        docs.select(
            "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
        )
    )
    has_removed_lines = size("removed_lines") > 0
    n_chars = when(has_removed_lines, length("text")).otherwise(col("row.n_chars"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    filtered_df = deduped_df.filter(~has_removed_lines | col("text").rlike(r"\S"))
    return filtered_df.select(updated_row.alias("row")).select("row.*")


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of near-duplicates.

    Exact duplicate rows also form a cluster, as do all documents that contain no words.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, Dataset(sf_dir, "benchmark").read(spark))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token ``ids`` and positions in 2,048-token sequences.

    Null or empty text yields only the end token. ``assemble_sequences`` concatenates and pads chunks.
    """
    return pack_documents(docs, resolve_tokenizer_path(TOKENIZER_FILE), PACKED_END_ID)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` using scratch storage and return the packed chunks.

    Each stage's output is deleted once the next is written, so at most two exist at a time.
    """
    docs = Dataset(sf_dir, "documents").read(spark)
    previous_dir = None
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        stage_dir = create_scratch_dir(spark)
        result_df.write.parquet(f"{stage_dir}/{name}")
        if previous_dir:
            FileSystem(spark, previous_dir).remove_folder(previous_dir)
        docs = spark.read.schema(result_df.schema).parquet(f"{stage_dir}/{name}")
        previous_dir = stage_dir
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, folder: str
) -> dict[str, DataFrame]:
    """Like :func:`run`, but checkpoint each stage under ``folder`` and return outputs by stage name.

    Reruns skip any stage whose checkpoint is complete and newer than the previous stage's, so each
    corpus needs its own folder. To rerun a stage and everything downstream, delete its subfolder.
    """
    warehouse = Warehouse(spark, "default", folder)
    docs = Dataset(sf_dir, "documents").read(spark)
    results = {}
    input_changed_at = 0.0
    for name, stage in STAGES:
        if warehouse.changed_at(name) <= input_changed_at:
            warehouse.replace(name, stage(spark, docs, sf_dir))
        docs = results[name] = warehouse.snapshot(name)
        input_changed_at = warehouse.changed_at(name)
    return results


def main() -> None:
    """Run or continue the pipeline, and print how many rows each stage gave."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a shared folder for the result of each stage")
    args = parser.parse_args()
    for name, stage_df in run_with_checkpoints(
        build_session(), args.tables, args.output
    ).items():
        print(f"{name}: {stage_df.count()} rows")


if __name__ == "__main__":
    main()
