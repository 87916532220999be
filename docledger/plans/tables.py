"""Definitions of the twelve pipeline tables: descriptions, inputs and transformations."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from docledger.operators import gold
from docledger.operators.extract import extract_fields
from docledger.operators.headers import validate_documents
from docledger.operators.ingest import ingest
from docledger.operators.lines import build_document_lines
from docledger.operators.parse import parse_documents
from docledger.operators.reconciliation import reconcile
from docledger.plans.target import Settings

WATCHED_FOLDER = "watched_folder"


@dataclass(frozen=True)
class Table:
    """Definition of a pipeline table.

    ``build`` takes one DataFrame per input, followed by the settings for append tables.
    Control totals count the distinct values of ``id_column`` and sum ``amount_column``.
    """

    name: str
    comment: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]
    id_column: str | None = "document_id"
    amount_column: str | None = "total_amount"

    @property
    def quality(self) -> str:
        """The table's medallion layer: bronze, silver or gold."""
        return self.name.partition("_")[0]


def _validate(
    answers: DataFrame, settings: Settings, corrections: DataFrame | None = None
) -> DataFrame:
    return validate_documents(answers, settings.tolerance, settings.strict, corrections)


# Append-only streaming tables. Each incrementally processes new rows from the previous one.
APPEND_TABLES = (
    Table(
        "bronze_documents",
        "The bytes of every supported file that reached the watched folder",
        (WATCHED_FOLDER,),
        lambda files, settings: ingest(files, settings.extensions),
        amount_column=None,
    ),
    Table(
        "silver_parsed_documents",
        "The text of each file by page and line, or why it could not be read",
        ("bronze_documents",),
        lambda bronze, settings: parse_documents(
            bronze, settings.decoders, settings.scan_decoder
        ),
        amount_column=None,
    ),
    Table(
        "silver_extracted_documents",
        "The fields and items found in each file, as JSON",
        ("silver_parsed_documents",),
        lambda parsed, settings: extract_fields(parsed, settings.vocabulary),
        amount_column=None,
    ),
    Table(
        "silver_documents",
        "One typed header per file, with the outcome of its checks",
        ("silver_extracted_documents",),
        _validate,
    ),
    Table(
        "silver_document_lines",
        "One typed row per item, with the outcome of its checks",
        ("silver_documents",),
        lambda documents, settings: build_document_lines(documents, settings.tolerance),
        amount_column="line_amount",
    ),
)

# Fully recomputed on every update. Listed in dependency order.
GOLD_TABLES = (
    Table(
        "gold_documents",
        "The headers that passed every check",
        ("silver_documents",),
        gold.valid_documents,
    ),
    Table(
        "gold_document_lines",
        "The items of the documents that passed every check",
        ("silver_document_lines", "silver_documents"),
        gold.valid_document_lines,
        amount_column="line_amount",
    ),
    Table("gold_invoices", "What vendors billed", ("gold_documents",), gold.invoices),
    Table(
        "gold_purchase_orders",
        "What was ordered",
        ("gold_documents",),
        gold.purchase_orders,
    ),
    Table("gold_receipts", "What was paid", ("gold_documents",), gold.receipts),
    Table(
        "gold_vendor_spend",
        "What was billed and paid per month, vendor and currency",
        ("gold_documents",),
        gold.vendor_spend,
        id_column=None,
        amount_column="total_spend",
    ),
    Table(
        "gold_invoice_po_reconciliation",
        "Each invoice beside the orders that it quotes, and whether they agree",
        ("gold_invoices", "gold_purchase_orders"),
        reconcile,
        id_column="invoice_document_id",
        amount_column="invoice_total",
    ),
)

TABLES = {table.name: table for table in (*APPEND_TABLES, *GOLD_TABLES)}
