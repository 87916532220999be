"""Reconcile purchase orders with the invoices billed against them."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    isnull,
    lit,
    when,
)

from docledger.functions.keys import item_key, order_key
from docledger.functions.measures import zero_if_null
from docledger.functions.rules import first_matching_outcome
from docledger.operators.copies import get_valid_originals
from docledger.operators.gold import filter_by_type
from docledger.operators.lines import normalize_lines
from docledger.scaling.joins import lookup
from docledger.scaling.ranking import first_per_key
from docledger.scaling.running import accumulate, sum_before
from docledger.schema import (
    DEFAULT_TOLERANCE,
    INVOICE,
    MEASURE_SUM_TYPE,
    MONEY_SUM_TYPE,
    PURCHASE_ORDER,
)
from docledger.sources.scratch import checkpoint

_LEDGER_COLUMNS = (
    "document_id",
    "document_type",
    "document_date",
    "currency",
    "total_amount",
)

# Order columns joined onto each invoice, mapped to their aliases.
_ORDER_COLUMN_ALIASES = {
    "document_id": "order_document_id",
    "document_date": "order_date",
    "currency": "order_currency",
    "total_amount": "order_total",
}


def build_order_ledger(originals: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select and checkpoint the columns used for matching, plus ``po_number`` and ``extra_columns``."""
    return checkpoint(originals.select(*_LEDGER_COLUMNS, order_key(), *extra_columns))


def get_current_orders(ledger: DataFrame) -> DataFrame:
    """Return the latest revision of each order that has a PO number."""
    orders = filter_by_type(ledger, PURCHASE_ORDER).filter(col("po_number") != "")
    return first_per_key(
        orders, ["po_number"], [desc("document_date"), desc("document_id")]
    )


def get_billed_invoices(ledger: DataFrame) -> DataFrame:
    """Join invoices to their current order's ID, date and total, excluding currency mismatches."""
    return _join_current_orders(filter_by_type(ledger, INVOICE), ledger)


def aggregate_billing_per_order(ledger: DataFrame) -> DataFrame:
    """Aggregate :func:`get_billed_invoices` into a count, total and latest date per invoiced order."""
    billing_by_currency = (
        filter_by_type(ledger, INVOICE)
        .groupBy("po_number", "currency")
        .agg(
            count("*").alias("invoices"),
            F.sum("total_amount").alias("billed"),
            F.max("document_date").alias("last_date"),
        )
    )
    return (
        _join_current_orders(billing_by_currency, ledger)
        .groupBy("po_number")
        .agg(
            F.sum("invoices").alias("invoices"),
            F.sum("billed").cast(MONEY_SUM_TYPE).alias("billed"),
            F.max("last_date").alias("last_invoice_date"),
        )
    )


def compute_cumulative_billing_from_ledger(ledger: DataFrame) -> DataFrame:
    """Like :func:`compute_cumulative_billing`, but for a precomputed ledger."""
    invoices = get_billed_invoices(ledger).selectExpr(
        "document_id AS invoice_document_id",
        "po_number",
        "order_document_id",
        "document_date AS invoice_date",
        "total_amount AS invoice_total",
        "order_total",
    )
    nulls_last_order = [isnull("invoice_date"), "invoice_date", "invoice_document_id"]
    running_totals = accumulate(
        invoices, ["po_number"], nulls_last_order, earlier=sum_before("invoice_total")
    )
    cumulative_billed = (col("earlier") + col("invoice_total")).cast(MONEY_SUM_TYPE)
    remaining_amount = (col("order_total") - cumulative_billed).cast(MONEY_SUM_TYPE)
    return running_totals.select(
        *invoices.columns,
        cumulative_billed.alias("cumulative_billed"),
        remaining_amount.alias("remaining_amount"),
        (remaining_amount < 0).alias("exceeds_order"),
    )


def compute_cumulative_billing(documents: DataFrame) -> DataFrame:
    """Compute each order's running invoice total by date to detect overbilling across instalments."""
    return compute_cumulative_billing_from_ledger(
        build_order_ledger(get_valid_originals(documents, INVOICE, PURCHASE_ORDER))
    )


def find_open_purchase_orders(
    documents: DataFrame, report_date: date, tolerance: Decimal = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return current orders not fully invoiced, with days past ship date as of ``report_date``."""
    ledger = build_order_ledger(
        get_valid_originals(documents, INVOICE, PURCHASE_ORDER),
        "seller_name",
        "requested_ship_date",
    )
    orders = (
        get_current_orders(ledger)
        .join(aggregate_billing_per_order(ledger), "po_number", "left")
        .select(
            "po_number",
            col("document_id").alias("order_document_id"),
            col("seller_name").alias("vendor_name"),
            "currency",
            col("total_amount").alias("order_total"),
            zero_if_null("invoices").alias("invoice_count"),
            zero_if_null("billed").alias("billed_total"),
            (col("total_amount") - zero_if_null("billed"))
            .cast(MONEY_SUM_TYPE)
            .alias("open_amount"),
            "last_invoice_date",
            datediff(lit(report_date), "requested_ship_date").alias(
                "days_past_ship_date"
            ),
        )
    )
    return orders.filter(col("open_amount") > tolerance)


def match_line_items(documents: DataFrame) -> DataFrame:
    """Compare ordered and billed quantities and prices for each item of an invoiced order."""

    def get_order_value(column: str) -> Column:
        return when(col("document_type") == PURCHASE_ORDER, col(column))

    def get_invoice_value(column: str) -> Column:
        return when(col("document_type") == INVOICE, col(column))

    # Build an item-level ledger that keeps an order's revisions separate but aggregates its invoices.
    revision_keys = [
        get_order_value(name).alias(name)
        for name in _ORDER_COLUMN_ALIASES
        if name != "currency"
    ]
    ledger = checkpoint(
        normalize_lines(
            get_valid_originals(documents, INVOICE, PURCHASE_ORDER), keep_empty=True
        )
        .groupBy(order_key(), "document_type", "currency", *revision_keys, item_key())
        .agg(
            F.sum("quantity").alias("quantity"), F.max("unit_price").alias("unit_price")
        )
    )
    billed_items = get_billed_invoices(ledger)
    billed_orders = billed_items.selectExpr(
        "order_document_id AS document_id"
    ).distinct()
    ordered_items = filter_by_type(ledger, PURCHASE_ORDER).join(
        billed_orders, "document_id"
    )

    ordered_qty = F.sum(get_order_value("quantity"))
    billed_qty = F.sum(get_invoice_value("quantity"))
    ordered_price = F.max(get_order_value("unit_price"))
    billed_price = F.max(get_invoice_value("unit_price"))
    status_rules = {
        "NOT_ORDERED": count(get_order_value("item")) == 0,
        "NOT_BILLED": count(get_invoice_value("item")) == 0,
        "PRICE_ABOVE_ORDER": billed_price > ordered_price,
        "QUANTITY_ABOVE_ORDER": billed_qty > ordered_qty,
        "QUANTITY_BELOW_ORDER": billed_qty < ordered_qty,
    }
    return (
        ordered_items.unionByName(billed_items.select(*ledger.columns))
        .filter(col("item") != "")
        .groupBy("po_number", "item")
        .agg(
            ordered_qty.cast(MEASURE_SUM_TYPE).alias("ordered_quantity"),
            billed_qty.cast(MEASURE_SUM_TYPE).alias("billed_quantity"),
            ordered_price.alias("ordered_price"),
            billed_price.alias("billed_price"),
            first_matching_outcome(status_rules, "MATCHED").alias("item_status"),
        )
    )


def _join_current_orders(invoices: DataFrame, ledger: DataFrame) -> DataFrame:
    orders = get_current_orders(ledger).select("po_number", *_ORDER_COLUMN_ALIASES)
    invoices_with_po = invoices.filter(col("po_number") != "")
    joined = lookup(
        invoices_with_po,
        orders.withColumnsRenamed(_ORDER_COLUMN_ALIASES),
        ["po_number"],
        "inner",
    )
    return joined.filter(coalesce(col("currency") == col("order_currency"), lit(True)))
