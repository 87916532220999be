"""Reports on file deliveries, duplicates and processing latency."""

from pyspark.sql import DataFrame, SparkSession

from docledger.analytics import intake
from docledger.operators import copies
from docledger.queries import inputs


def inbox_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion outcome of every file in both deliveries."""
    return intake.audit_inbox(
        [inputs.read(spark, data_dir, name) for name in inputs.DELIVERIES]
    )


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first occurrence of each."""
    return copies.deduplicate_documents(inputs.load_documents(spark, data_dir))


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find content that was uploaded and parsed more than once."""
    return intake.find_duplicate_uploads(inputs.read(spark, data_dir, inputs.EXTRACTED))


def parse_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute parse volume and failure rates by month and file format."""
    return intake.compute_parse_failure_rates(
        inputs.read(spark, data_dir, inputs.PARSED)
    )


def arrival_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize file arrivals, starting a new batch after a gap of more than one minute."""
    return intake.sessionize_arrivals(inputs.read(spark, data_dir, inputs.EXTRACTED))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of documents and vendors."""
    return intake.estimate_distinct_counts(inputs.load_headers(spark, data_dir))


def approx_stage_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and worst-case latency per stage and file format."""
    return intake.compute_stage_latency(inputs.read(spark, data_dir, inputs.EXTRACTED))
