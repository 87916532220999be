"""Reconcile invoices against the purchase orders they reference."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, trim, upper

from docledger.functions.rules import first_matching_outcome
from docledger.scaling.joins import salted_left_join

# Columns selected from each side of the join, mapped to their output names.
_INVOICE_COLUMN_ALIASES = {
    "document_id": "invoice_document_id",
    "invoice_number": "invoice_number",
    "purchase_order_number": "invoice_po_number",
    "vendor_name": "invoice_vendor_name",
    "currency": "invoice_currency",
    "total_amount": "invoice_total",
}
_ORDER_COLUMN_ALIASES = {
    "document_id": "purchase_order_document_id",
    "purchase_order_number": "matched_po_number",
    "vendor_name": "purchase_order_vendor_name",
    "currency": "purchase_order_currency",
    "total_amount": "purchase_order_total",
}


def reconcile(invoices: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join invoices to orders on PO number (case-insensitive) and add a ``match_status``.

    Each pair is evaluated independently, and a null vendor or currency is never a mismatch. The
    join is salted to handle skew from blanket orders, null PO numbers and placeholders like "N/A".
    """
    joined = salted_left_join(
        _prepare_join_side(invoices, _INVOICE_COLUMN_ALIASES),
        _prepare_join_side(orders, _ORDER_COLUMN_ALIASES),
        "number",
    )
    rules = {
        "INVOICE_HAS_NO_PO_NUMBER": isnull("invoice_po_number"),
        "PO_NOT_FOUND": isnull("purchase_order_document_id"),
        "VENDOR_MISMATCH": upper("invoice_vendor_name")
        != upper("purchase_order_vendor_name"),
        "CURRENCY_MISMATCH": col("invoice_currency") != col("purchase_order_currency"),
        "INVOICE_EXCEEDS_PO": col("invoice_total") > col("purchase_order_total"),
    }
    status = first_matching_outcome(rules, "MATCHED").alias("match_status")
    return joined.select(
        *_INVOICE_COLUMN_ALIASES.values(), *_ORDER_COLUMN_ALIASES.values(), status
    )


def _prepare_join_side(documents: DataFrame, aliases: dict[str, str]) -> DataFrame:
    return documents.select(
        upper(trim("purchase_order_number")).alias("number"),
        *[col(source).alias(alias) for source, alias in aliases.items()],
    )
