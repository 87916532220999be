"""Gold layer: valid documents and their lines, one table per document type, and monthly spend."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, trunc

from docledger.scaling.joins import replicate_per_copy
from docledger.schema import INVOICE, PURCHASE_ORDER, RECEIPT, SPEND_TYPES, VALID

SPEND_KEYS = ("spend_month", "vendor_name", "currency", "document_type")

# Maps each aggregate column of the spend table to the header amount it sums.
SPEND_SUMS = {
    "subtotal_amount": "subtotal",
    "tax_amount": "tax_amount",
    "shipping_amount": "shipping_amount",
    "total_spend": "total_amount",
}

_AMOUNTS = (
    "subtotal",
    "tax_amount",
    "shipping_amount",
    "discount_amount",
    "total_amount",
)
_LINEAGE_COLUMNS = ("source_file_name", "processed_at")


def is_valid() -> Column:
    """Return whether a document passed validation."""
    return col("validation_status") == VALID


def valid_documents(documents: DataFrame) -> DataFrame:
    """Filter to documents that passed validation, keeping all columns and duplicates."""
    return documents.filter(is_valid())


def filter_by_type(documents: DataFrame, *document_types: str) -> DataFrame:
    """Filter to documents of the given types."""
    return documents.filter(col("document_type").isin(*document_types))


def valid_document_lines(lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each line once per valid row of its document, regardless of the line's own status."""
    projected_lines = lines.select(
        "document_id",
        "document_type",
        "business_document_number",
        "line_number",
        "description",
        "quantity",
        "unit_price",
        "line_amount",
        "currency",
        "line_validation_status",
    )
    return replicate_per_copy(projected_lines, documents, "document_id", is_valid())


def invoices(valid: DataFrame) -> DataFrame:
    """Select invoices from valid documents, using accounts payable column names."""
    return filter_by_type(valid, INVOICE).selectExpr(
        "document_id",
        "invoice_number",
        "purchase_order_number",
        "document_date AS invoice_date",
        "due_date",
        "seller_name AS vendor_name",
        "buyer_name AS customer_name",
        "currency",
        *_AMOUNTS,
        "payment_terms",
        *_LINEAGE_COLUMNS,
    )


def purchase_orders(valid: DataFrame) -> DataFrame:
    """Select purchase orders from valid documents, identified by business document number."""
    return filter_by_type(valid, PURCHASE_ORDER).selectExpr(
        "document_id",
        "business_document_number AS purchase_order_number",
        "document_date AS purchase_order_date",
        "requested_ship_date",
        "buyer_name",
        "seller_name AS vendor_name",
        "currency",
        *_AMOUNTS,
        *_LINEAGE_COLUMNS,
    )


def receipts(valid: DataFrame) -> DataFrame:
    """Select receipts from valid documents."""
    return filter_by_type(valid, RECEIPT).selectExpr(
        "document_id",
        "receipt_number",
        "document_date AS transaction_date",
        "seller_name AS merchant_name",
        "currency",
        "subtotal",
        "tax_amount",
        "total_amount",
        "payment_method",
        *_LINEAGE_COLUMNS,
    )


def get_spend_documents(valid: DataFrame) -> DataFrame:
    """Select invoices and receipts from valid documents and add the :data:`SPEND_KEYS`."""
    return filter_by_type(valid, *SPEND_TYPES).withColumns(
        {
            "spend_month": trunc("document_date", "month"),
            "vendor_name": col("seller_name"),
        }
    )


def spend_sums() -> list[Column]:
    """Return the aggregate expressions for :data:`SPEND_SUMS`."""
    return [F.sum(amount).alias(name) for name, amount in SPEND_SUMS.items()]


def vendor_spend(valid: DataFrame) -> DataFrame:
    """Aggregate spend by issue month, vendor, currency and document type.

    Duplicate documents contribute to the sums but count only once in ``document_count``.
    Currencies are never converted, and vendor names must match exactly.
    """
    document_count = count_distinct("document_id").alias("document_count")
    return (
        get_spend_documents(valid)
        .groupBy(*SPEND_KEYS)
        .agg(document_count, *spend_sums())
    )
