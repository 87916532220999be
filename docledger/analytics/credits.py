"""Credit notes: invoices that fail validation only because their total is negative."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, struct, unix_date, when

from docledger.functions.keys import buyer_key, item_key, order_key, vendor_key
from docledger.functions.measures import zero_if_null
from docledger.operators.copies import get_earliest_copies
from docledger.operators.gold import is_valid, filter_by_type
from docledger.operators.lines import normalize_lines
from docledger.scaling.joins import lookup
from docledger.scaling.running import accumulate, max_before
from docledger.schema import DEFAULT_TOLERANCE, INVOICE, MONEY_SUM_TYPE
from docledger.sources.scratch import scratch_table

_CREDIT_MATCH_KEYS = ("vendor_key", "currency", "buyer_key", "po_number")
_LEDGER_COLUMNS = (
    "document_id",
    "currency",
    "document_date",
    "total_amount",
    "line_items",
)


def is_credit_note(tolerance: Decimal = DEFAULT_TOLERANCE) -> Column:
    """Check whether a document is an invoice whose negative total reconciles within ``tolerance``."""
    is_negative = col("validation_status") == "INVALID_TOTAL_AMOUNT"
    is_within_tolerance = col("total_variance") <= tolerance
    return (col("document_type") == INVOICE) & is_negative & is_within_tolerance


def match_credit_notes(
    documents: DataFrame,
    tolerance: Decimal = DEFAULT_TOLERANCE,
    *extra_columns: str,
    deduplicated: bool = False,
) -> DataFrame:
    """Return each valid invoice and credit note with its net amount after applying credits.

    A credit note reverses the latest invoice dated on or before it that has the same vendor,
    currency, buyer and order and shares an item at the same price. Its total is transferred to that
    invoice's ``net_amount``. Unmatched credit notes still reduce ``vendor_net_spend``.

    ``extra_columns`` lists additional columns of ``documents`` to keep. If ``deduplicated`` is true,
    the input is scanned directly several times, so it should already be materialized.
    """
    output_columns = [
        "document_id",
        "vendor_key",
        "currency",
        "is_credit_note",
        "total_amount",
        *extra_columns,
    ]
    ledger = (
        filter_by_type(
            documents if deduplicated else get_earliest_copies(documents), INVOICE
        )
        .filter(is_valid() | is_credit_note(tolerance))
        .select(
            vendor_key(),
            buyer_key(),
            order_key(),
            (~is_valid()).alias("is_credit_note"),
            *dict.fromkeys([*_LEDGER_COLUMNS, *extra_columns]),
        )
    )
    if not deduplicated:
        ledger = scratch_table(ledger)
    adjustments = scratch_table(_compute_credit_adjustments(_match_reversals(ledger)))
    spend_keys = ["vendor_key", "currency"]
    vendor_spend = ledger.groupBy(*spend_keys).agg(
        F.sum("total_amount").alias("vendor_net_spend")
    )
    # Amounts are attributed by document ID, so a row with a null ID has a net amount of zero.
    base_amount = when(isnotnull("document_id"), col("total_amount"))
    net_amount = (zero_if_null(base_amount) + zero_if_null("moved")).cast(
        MONEY_SUM_TYPE
    )
    return (
        lookup(ledger, vendor_spend, spend_keys)
        .join(adjustments, "document_id", "left")
        .select(
            *output_columns,
            "reversed_document_id",
            net_amount.alias("net_amount"),
            "vendor_net_spend",
        )
    )


def _compute_credit_adjustments(reversals: DataFrame) -> DataFrame:
    """Compute the offsetting adjustments (``moved``) for matched credit notes and their invoices."""
    offsetting_entries = expr(
        "stack(2, document_id, reversed_document_id, -total_amount, "
        "reversed_document_id, NULL, total_amount)"
    )
    return (
        reversals.dropna(subset=["document_id", "reversed_document_id"])
        .select(offsetting_entries.alias("document_id", "reversed", "moved"))
        .groupBy("document_id")
        .agg(
            F.max("reversed").alias("reversed_document_id"),
            F.sum("moved").alias("moved"),
        )
    )


def _match_reversals(ledger: DataFrame) -> DataFrame:
    """Lines of one sale are lined up by date, so a note finds its invoice without meeting all."""
    match_keys = [*_CREDIT_MATCH_KEYS, "item", "price"]
    is_credit = col("is_credit_note")
    lines = (
        normalize_lines(ledger.filter(col("vendor_key") != ""))
        .select(
            *_CREDIT_MATCH_KEYS,
            item_key(),
            F.abs("unit_price").alias("price"),
            unix_date("document_date").alias("day"),
            "document_id",
            is_credit,
            "total_amount",
        )
        .dropna(subset=["item", "price", "day"])
    )
    # Materialize only the credit note lines, since the invoice lines are read just once.
    credit_lines = scratch_table(lines.filter(is_credit))
    invoice_lines = (
        lookup(
            lines.filter(~is_credit),
            credit_lines.select(match_keys).distinct(),
            match_keys,
            "left_semi",
        )
        .groupBy(*match_keys, "day", is_credit)
        .agg(F.min("document_id").alias("document_id"))
    )
    latest_invoice = max_before(when(~is_credit, struct("day", "document_id")))
    combined_lines = invoice_lines.unionByName(credit_lines, allowMissingColumns=True)
    lines_with_latest = accumulate(
        combined_lines, match_keys, ["day", is_credit], latest=latest_invoice
    )
    best_match_id = F.min(struct(-col("latest.day"), "latest.document_id"))[
        "document_id"
    ]
    matched_credits = lines_with_latest.filter(is_credit & isnotnull("latest"))
    return matched_credits.groupBy("document_id", "total_amount").agg(
        best_match_id.alias("reversed_document_id")
    )
