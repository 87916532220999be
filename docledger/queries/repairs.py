"""Job runs that amend extraction results using custom fields, manual reviews or extra labels."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, equal_null, struct

from docledger.functions.measures import zero_if_null
from docledger.learning.documents import LEARNED_FIELDS
from docledger.operators.conversion import explode_extracted_values
from docledger.plans.job import DocumentJob
from docledger.queries import inputs
from docledger.scaling.joins import lookup
from docledger.schema import Field
from docledger.sources.scratch import scratch_table

CUSTOM_HEADER_LABELS = {
    "site": Field(
        "delivery_site", "string", "The buyer's site that receives the goods"
    ),
    "needed by": Field("needed_by", "date", "Last day on which the goods are of use"),
    "carriage": Field("carriage_amount", "number", "What the carrier charges"),
    "ccy": Field(
        "billing_currency", "currency", "ISO 4217 code of the currency to pay in"
    ),
}
CUSTOM_LINE_LABELS = {
    "pos": Field("position_code", "string", "The issuer's code for the item's place"),
    "rate": Field("billing_rate", "number", "Charge per unit of time or quantity"),
}

# Alternative labels that some issuers use for the standard fields.
ADDITIONAL_LABELS = {
    **dict.fromkeys(("sum payable", "balance"), Field("total_amount", "number")),
    "goods value": Field("subtotal", "number"),
    "levy": Field("tax_amount", "number"),
    "carriage": Field("shipping_amount", "number"),
    "less": Field("discount_amount", "number"),
    **dict.fromkeys(("our ref", "bill no"), Field("invoice_number", "string")),
    "order ref": Field("purchase_order_number", "string"),
    **dict.fromkeys(("slip", "till ref"), Field("receipt_number", "string")),
    **dict.fromkeys(("from", "trader"), Field("seller_name", "string")),
}

_PATH, _ID = "source_file_path", "document_id"
_REVIEWED_FIELDS = ("document_type", *LEARNED_FIELDS)


def extract_with_custom_schema(
    spark: SparkSession,
    data_dir: str,
    header: Mapping[str, Field] = CUSTOM_HEADER_LABELS,
    line: Mapping[str, Field] = CUSTOM_LINE_LABELS,
) -> DataFrame:
    """Run extraction with extra header and line item fields, and return every stored value."""
    vocabulary = inputs.vocabulary(spark, data_dir).extended(header, line)
    job = inputs.create_job_from_parsed(
        spark, data_dir, vocabulary, ["silver_extracted_documents"]
    )
    job.update()
    return explode_extracted_values(job.read("silver_extracted_documents"), vocabulary)


def apply_review_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply manual reviews to the silver and gold tables, and report changes per source path."""
    job, baseline = _run_baseline(spark, data_dir)
    job.apply_reviews(inputs.read(spark, data_dir, inputs.REVIEWS))
    change_flags = [
        (~equal_null(name, f"before.{name}")).cast("int") for name in _REVIEWED_FIELDS
    ]
    counts = {
        "gold_row_count": ("gold_documents", _PATH),
        "gold_line_count": ("gold_document_lines", _ID),
    }
    return _compare_with_baseline(job, baseline, counts).select(
        _PATH,
        _ID,
        "document_type",
        "business_document_number",
        "document_date",
        "seller_name",
        "total_amount",
        sum(change_flags).alias("changed_count"),
        "status_before",
        "validation_status",
        *counts,
    )


def reextract_rejected_documents(
    spark: SparkSession, data_dir: str, labels: Mapping[str, Field] = ADDITIONAL_LABELS
) -> DataFrame:
    """Re-extract only rejected documents with extra labels, and report the outcome per path."""
    job, baseline = _run_baseline(spark, data_dir)
    job.reextract_rejected(job.settings.vocabulary.extended(labels))
    counts = {
        "silver_row_count": ("silver_documents", _PATH),
        "gold_row_count": ("gold_documents", _PATH),
        "line_row_count": ("silver_document_lines", _ID),
    }
    return _compare_with_baseline(job, baseline, counts).select(
        _PATH,
        _ID,
        "status_before",
        "validation_status",
        "business_document_number",
        "invoice_number",
        "purchase_order_number",
        "seller_name",
        "total_amount",
        *counts,
    )


def _run_baseline(spark: SparkSession, data_dir: str) -> tuple[DocumentJob, DataFrame]:
    job = inputs.create_job_from_parsed(
        spark, data_dir, inputs.vocabulary(spark, data_dir)
    )
    job.update()
    status = col("validation_status")
    values = struct(*_REVIEWED_FIELDS)
    baseline = _read_documents_per_path(job).select(
        _PATH, status.alias("status_before"), values.alias("before")
    )
    return job, scratch_table(baseline)


def _read_documents_per_path(job: DocumentJob) -> DataFrame:
    return job.read("silver_documents").dropDuplicates([_PATH])


def _compare_with_baseline(
    job: DocumentJob, before: DataFrame, counts: dict[str, tuple[str, str]]
) -> DataFrame:
    """Join each source path to its baseline state and add row counts.

    ``counts`` maps each output column to the table to count and the join key to count by.
    """
    comparison = _read_documents_per_path(job).join(before, _PATH)
    for name, (table, key) in counts.items():
        row_counts = job.read(table).groupBy(key).agg(count("*").alias(name))
        comparison = lookup(comparison, row_counts, [key]).withColumn(
            name, zero_if_null(name)
        )
    return comparison
