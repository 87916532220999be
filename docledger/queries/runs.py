"""End-to-end runs: initial and incremental loads, restarts, refreshes, erasure and environments."""

import math
from dataclasses import asdict
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit

from docledger.functions.measures import zero_if_null
from docledger.operators.ingest import ingest
from docledger.plans.job import DocumentJob
from docledger.plans.target import DEFAULT_TARGET, Settings, Target
from docledger.queries import inputs
from docledger.scaling.joins import lookup
from docledger.schema import DEFAULT_TOLERANCE
from docledger.sources.datasets import Dataset
from docledger.sources.scratch import scratch_table

RETENTION_CUTOFF = date(2023, 7, 1)

_CONTROL_TOTAL_COLUMNS = (
    "table_name",
    "quality",
    "row_count",
    "document_count",
    "amount_sum",
)
_COUNT_COLUMNS = ("table_name", "row_count", "valid_count")


class _CountSnapshot(NamedTuple):
    """A point-in-time snapshot of each table's row counts and data files."""

    rows: DataFrame
    files: dict[str, set[str]]


def update_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first delivery through all twelve tables and return their control totals."""
    job = _create_scratch_job(spark, data_dir)
    inputs.stage_delivery(spark, data_dir, inputs.FIRST_DELIVERY, job.target)
    job.update()
    return job.control_totals().select(*_CONTROL_TOTAL_COLUMNS)


def incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run after each delivery, then with no new files; report which run ingested each document."""
    job = _create_scratch_job(spark, data_dir)
    run_number = inputs.run_after_each_delivery(
        job, data_dir, [*inputs.DELIVERIES, None]
    )
    gold_counts = job.read("gold_documents").groupBy("document_id").count()
    return lookup(job.read("silver_documents"), gold_counts, ["document_id"]).select(
        "source_file_path",
        run_number.alias("run_number"),
        "document_id",
        "source_modified_at",
        "document_type",
        "business_document_number",
        "total_amount",
        "validation_status",
        zero_if_null(array_size("line_items")).alias("line_count"),
        zero_if_null("count").alias("gold_row_count"),
    )


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop after parsing, resume from storage in a new job, and return the vendor spend."""
    target = inputs.create_scratch_target(spark)
    inputs.stage_delivery(spark, data_dir, inputs.FIRST_DELIVERY, target)
    file_count = ingest(inputs.read(spark, data_dir, inputs.FIRST_DELIVERY)).count()
    settings = Settings(
        inputs.vocabulary(spark, data_dir), files_per_batch=math.ceil(file_count / 2)
    )
    DocumentJob(spark, target, settings).update(through="silver_parsed_documents")
    # Simulate a new application's empty catalog. The tables are external, so their files remain.
    spark.sql(f"DROP DATABASE {target.database} CASCADE")

    restarted_job = DocumentJob(spark, target, settings)
    restarted_job.update()
    return restarted_job.read("gold_vendor_spend")


def selective_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Halve the tolerance, refresh only silver, then update; return table counts per phase."""
    target = inputs.create_scratch_target(spark)
    sources = {"silver_extracted_documents": Dataset(data_dir, inputs.EXTRACTED)}

    baseline_job = DocumentJob(spark, target, given=sources)
    baseline_job.update()
    before = _count_tables(baseline_job, "before")

    strict_job = DocumentJob(
        spark, target, Settings(tolerance=DEFAULT_TOLERANCE / 2), given=sources
    )
    strict_job.refresh(["silver_documents", "silver_document_lines"])
    refreshed = _count_tables(strict_job, "refreshed", before)

    strict_job.update()
    updated = _count_tables(strict_job, "updated", refreshed)
    return before.rows.union(refreshed.rows).union(updated.rows)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all tables after the second delivery overwrites files; return the reconciliation."""
    job = _create_scratch_job(spark, data_dir)
    inputs.stage_delivery(spark, data_dir, inputs.FIRST_DELIVERY, job.target)
    job.update()
    inputs.stage_delivery(spark, data_dir, inputs.SECOND_DELIVERY, job.target)
    job.refresh_all()
    return job.read("gold_invoice_po_reconciliation")


def erase_documents(
    spark: SparkSession, data_dir: str, retention_limit: date = RETENTION_CUTOFF
) -> DataFrame:
    """Erase documents dated before ``retention_limit``, then load the second delivery.

    Return each table's control totals for every phase.
    """
    job = _create_scratch_job(spark, data_dir)

    def snapshot_totals(phase: str) -> DataFrame:
        totals = job.control_totals().select(
            lit(phase).alias("phase"), *_CONTROL_TOTAL_COLUMNS
        )
        return scratch_table(totals.drop("quality"))

    inputs.stage_delivery(spark, data_dir, inputs.FIRST_DELIVERY, job.target)
    job.update()
    before_erasure = snapshot_totals("before")

    job.erase(
        job.read("silver_documents").filter(col("document_date") < retention_limit)
    )
    after_erasure = snapshot_totals("erased")

    inputs.stage_delivery(spark, data_dir, inputs.SECOND_DELIVERY, job.target)
    job.update()
    return before_erasure.union(after_erasure).union(snapshot_totals("updated"))


def update_environments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run prod on the first delivery and dev on the second, and return control totals for both."""
    config = {
        "targets": {
            name: asdict(inputs.create_scratch_target(spark))
            for name in ("dev", "prod")
        }
    }
    settings = Settings(inputs.vocabulary(spark, data_dir))

    def run_target(delivery: str, name: str = DEFAULT_TARGET) -> DataFrame:
        job = DocumentJob(spark, Target.from_config(config, name), settings)
        inputs.stage_delivery(spark, data_dir, delivery, job.target)
        job.update()
        return job.control_totals().select(
            lit(name).alias("target"), *_CONTROL_TOTAL_COLUMNS
        )

    return run_target(inputs.FIRST_DELIVERY, "prod").union(
        run_target(inputs.SECOND_DELIVERY)
    )


def _count_tables(
    job: DocumentJob, phase: str, earlier: _CountSnapshot | None = None
) -> _CountSnapshot:
    """Snapshot the current row counts of each table.

    Data files are immutable, so tables with unchanged files reuse the counts from ``earlier``.
    """
    files = {name: set(job.read(name).inputFiles()) for name in job.tables}
    unchanged = [
        name for name in files if earlier and files[name] == earlier.files[name]
    ]
    count_dfs = (
        [earlier.rows.filter(col("table_name").isin(unchanged))] if unchanged else []
    )
    if changed := [name for name in files if name not in unchanged]:
        count_dfs.append(job.control_totals(changed))
    counts = reduce(DataFrame.union, [df.select(*_COUNT_COLUMNS) for df in count_dfs])
    return _CountSnapshot(
        scratch_table(counts.select(lit(phase).alias("phase"), "*")), files
    )


def _create_scratch_job(spark: SparkSession, data_dir: str) -> DocumentJob:
    settings = Settings(inputs.vocabulary(spark, data_dir))
    return DocumentJob(spark, inputs.create_scratch_target(spark), settings)
