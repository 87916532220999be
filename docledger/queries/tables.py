"""Materialize each of the twelve tables and read it back without payloads or run timestamps."""

from pyspark.sql import DataFrame, SparkSession

from docledger.operators.conversion import select_extracted_fields
from docledger.operators.headers import PAYLOAD_COLUMNS
from docledger.operators.parse import flatten_parse_results
from docledger.plans.job import DocumentJob
from docledger.queries import inputs
from docledger.schema import FILE_COLUMNS
from docledger.sources.datasets import Dataset


def bronze_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supported files in the source directory, identified by content hash."""
    return _run_from_files(spark, data_dir, "bronze_documents").select(*FILE_COLUMNS)


def silver_parsed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed text or failure status of every ingested file."""
    parsed = _run_from_files(
        spark, data_dir, "bronze_documents", "silver_parsed_documents"
    )
    return flatten_parse_results(parsed).drop("parse_error")


def silver_extracted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business fields extracted from each parsed document using the vocabulary."""
    vocabulary = inputs.vocabulary(spark, data_dir)
    job = inputs.create_job_from_parsed(
        spark, data_dir, vocabulary, ["silver_extracted_documents"]
    )
    return select_extracted_fields(_get_final_table(job))


def silver_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extracted document as a typed header with its validation status."""
    return _run_from_extractions(spark, data_dir, "silver_documents")


def silver_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line item as a typed row with its validation status."""
    return _run_from_extractions(
        spark, data_dir, "silver_documents", "silver_document_lines"
    )


def gold_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headers of valid documents."""
    return _run_from_extractions(spark, data_dir, "silver_documents", "gold_documents")


def gold_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items of valid documents."""
    return _run_from_extractions(spark, data_dir, "gold_document_lines")


def gold_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid invoices."""
    return _run_from_extractions(spark, data_dir, "gold_invoices")


def gold_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid purchase orders."""
    return _run_from_extractions(spark, data_dir, "gold_purchase_orders")


def gold_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid receipts."""
    return _run_from_extractions(spark, data_dir, "gold_receipts")


def gold_vendor_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend per vendor and currency, from documents whose totals reconcile."""
    return _run_from_extractions(spark, data_dir, "gold_vendor_spend")


def gold_invoice_po_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid invoice with its referenced purchase orders and match status."""
    return _run_from_extractions(
        spark,
        data_dir,
        "gold_invoices",
        "gold_purchase_orders",
        "gold_invoice_po_reconciliation",
    )


def _run_from_files(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    target = inputs.create_scratch_target(spark)
    inputs.stage_delivery(spark, data_dir, inputs.FIRST_DELIVERY, target)
    return _get_final_table(DocumentJob(spark, target, tables=tables))


def _run_from_extractions(
    spark: SparkSession, data_dir: str, *tables: str
) -> DataFrame:
    sources = {"silver_extracted_documents": Dataset(data_dir, inputs.EXTRACTED)}
    job = DocumentJob(
        spark, inputs.create_scratch_target(spark), given=sources, tables=tables
    )
    return _get_final_table(job).drop("processed_at", *PAYLOAD_COLUMNS)


def _get_final_table(job: DocumentJob) -> DataFrame:
    job.update()
    return job.read(job.tables[-1])
