"""Normalized join and grouping keys for names, document numbers and descriptions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    try_element_at,
    upper,
    when,
)

from docledger.functions.binding import nested_literal
from docledger.schema import INVOICE, PURCHASE_ORDER


def non_blank(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def map_literal(mapping: Mapping[str, str]) -> Column:
    """Encode a small static mapping as a single map literal."""
    return nested_literal(dict(mapping), "map<string,string>")


def translate(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``text`` in a small static mapping, returning null if it is not found."""
    return try_element_at(map_literal(mapping), text)


def normalize_document_number(text: Column | str) -> Column:
    """Uppercase a document number and keep only ASCII letters and digits."""
    return regexp_replace(upper(text), "[^A-Z0-9]+", "")


def vendor_key() -> Column:
    """Return the seller name as a case-insensitive key."""
    return upper("seller_name").alias("vendor_key")


def buyer_key() -> Column:
    """Return the buyer name as a case-insensitive key."""
    return upper("buyer_name").alias("buyer_key")


def invoice_key() -> Column:
    """Return the invoice number as a case-insensitive key."""
    return upper("invoice_number").alias("invoice_key")


def number_key() -> Column:
    """Return the invoice number as a key that ignores case and punctuation."""
    return normalize_document_number("invoice_number").alias("number_key")


def item_key() -> Column:
    """Return the line item description as a case-insensitive key."""
    return lower("description").alias("item")


def order_number() -> Column:
    """Return a purchase order's own number or the one an invoice bills; null for other types."""
    doc_type = col("document_type")
    return when(doc_type == PURCHASE_ORDER, col("business_document_number")).when(
        doc_type == INVOICE, col("purchase_order_number")
    )


def order_key() -> Column:
    """Return :func:`order_number` as a case-insensitive key."""
    return upper(order_number()).alias("po_number")


def replaced_invoice_key() -> Column:
    """Extract the key of the first invoice that a document's notes say it replaces, or null."""
    number = regexp_extract("notes", "(?i)replaces invoice ([A-Z0-9/-]+)", 1)
    return non_blank(upper(number)).alias("replaces_key")
