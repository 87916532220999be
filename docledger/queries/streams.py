"""Streaming queries that update results incrementally from tables replayed in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from docledger.operators.headers import validate_documents
from docledger.plans.job import DocumentJob
from docledger.plans.target import Settings
from docledger.queries import inputs
from docledger.session import build_stream_session
from docledger.sources.datasets import Dataset
from docledger.sources.scratch import create_scratch_dir
from docledger.streaming import aggregates, alerts
from docledger.streaming.reconciliation import maintain_reconciliation

NUM_MICRO_BATCHES = 3


def stream_deduplicate_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both deliveries in separate runs, deduplicating by content across runs."""
    job = DocumentJob(
        spark,
        inputs.create_scratch_target(spark),
        Settings(deduplicate_content=True),
        tables=["bronze_documents"],
    )
    delivery_number = inputs.run_after_each_delivery(job, data_dir, inputs.DELIVERIES)
    return job.read("bronze_documents").select(
        "document_id",
        delivery_number.alias("delivery"),
        "file_size_bytes",
        "source_file_path",
    )


def stream_vendor_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly vendor spend, updating each group incrementally."""
    return aggregates.maintain_vendor_spend(
        _stream_documents(spark, data_dir), create_scratch_dir(spark)
    )


def stream_validation_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the document rejection rate over sliding one-week windows."""
    return aggregates.monitor_validation(
        _stream_documents(spark, data_dir), create_scratch_dir(spark)
    )


def stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the invoice reconciliation as invoices and purchase orders arrive."""
    return maintain_reconciliation(
        _stream_documents(spark, data_dir), create_scratch_dir(spark)
    )


def stream_duplicate_invoice_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on invoice numbers that reappear in a different file."""
    return alerts.alert_duplicate_invoices(
        _stream_documents(spark, data_dir), create_scratch_dir(spark)
    )


def stream_unbilled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on purchase orders that no invoice references within 60 days."""
    return alerts.alert_unbilled_orders(
        _stream_documents(spark, data_dir), create_scratch_dir(spark)
    )


def _stream_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    extracted = Dataset(data_dir, inputs.EXTRACTED)
    return validate_documents(
        extracted.stream(build_stream_session(spark), NUM_MICRO_BATCHES)
    )
