"""Queries that run each operator with production settings on a directory of Parquet tables.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``),
``labels`` (``doc_id``, ``toxic``) and ``benchmark`` (``item_id``, ``text``). Vocabularies are read
from the directory set in the TOKENIZER_DIR environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from docledger.llm.decontamination import flag_contaminated
from docledger.llm.line_dedup import remove_repeated_lines
from docledger.llm.packing import pack_documents
from docledger.llm.quality import evaluate_quality
from docledger.llm.secrets import BASE_RULES, scan_secrets
from docledger.llm.sharding import write_shards
from docledger.llm.simhash import cluster_near_duplicates
from docledger.llm.token_counts import count_tokens, read_vocabulary
from docledger.llm.token_files import read_token_files, write_token_files
from docledger.llm.tokenizing import resolve_tokenizer_path
from docledger.llm.toxicity import fit_toxicity, score_toxicity
from docledger.sources.datasets import Dataset
from docledger.sources.scratch import create_scratch_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_PIECE_MODEL_FILE = "piece_bpe_32k.model"
STORED_END_ID = 0
PACKED_END_ID = 1
SHARDS = range(64)


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove runs of lines that already appear in an earlier document."""
    deduplicated = remove_repeated_lines(_read_documents(spark, sf_dir))
    n_removed = size("removed_lines").cast("long").alias("n_removed_lines")
    return deduplicated.select("doc_id", "text", n_removed, "removed_lines")


def sharding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write documents to 64 shards and read them back with their slot and shard."""
    return write_shards(
        _read_documents(spark, sf_dir), f"{create_scratch_dir(spark)}/shards", SHARDS
    )


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token files, then read them back and return each document's position and checksum."""
    output_dir = create_scratch_dir(spark)
    write_token_files(
        _read_documents(spark, sf_dir),
        output_dir,
        resolve_tokenizer_path(TOKENIZER_FILE),
        STORED_END_ID,
    )
    tokenized = read_token_files(spark, output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics, quality flags and distance from its language/source model."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality(_read_documents(spark, sf_dir))
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, holding out 20% of the labels."""
    documents = _read_documents(spark, sf_dir)
    labels = Dataset(sf_dir, "labels").read(spark)
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    scored = score_toxicity(
        documents, fit_toxicity(documents, labels.filter(~held_out))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "passages"
    )


def simhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(_read_documents(spark, sf_dir))
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return clusters.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report where it occurs."""
    return flag_contaminated(
        _read_documents(spark, sf_dir), Dataset(sf_dir, "benchmark").read(spark)
    )


def packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk with its checksum and position in a 2,048-token sequence."""
    documents = _read_documents(spark, sf_dir)
    return pack_documents(
        documents, resolve_tokenizer_path(TOKENIZER_FILE), PACKED_END_ID, with_ids=False
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words and greedily matched word pieces in each document."""
    return count_tokens(
        _read_documents(spark, sf_dir),
        read_vocabulary(resolve_tokenizer_path(WORD_PIECE_MODEL_FILE)),
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest for base rules."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(_read_documents(spark, sf_dir)).select(
        "doc_id",
        *[
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Dataset(sf_dir, "documents").read(spark)
