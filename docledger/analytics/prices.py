"""Vendor pricing analytics: price history, price and tax rate outliers, and charge allocation."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    lag,
    lead,
    row_number,
    try_divide,
)

from docledger.functions.keys import item_key, vendor_key
from docledger.functions.measures import (
    from_cents,
    zero_if_null,
    integer_divide,
    safe_divide,
    to_cents,
)
from docledger.operators.copies import get_valid_originals
from docledger.operators.lines import validate_lines, normalize_lines
from docledger.scaling.joins import lookup
from docledger.scaling.running import compute_lower_medians
from docledger.schema import (
    DEFAULT_TOLERANCE,
    INVOICE,
    MONEY_TYPE,
    MONEY_SUM_TYPE,
    SPEND_TYPES,
    VALID,
)
from docledger.sources.scratch import checkpoint

ITEM_PRICE_KEYS = ("vendor_key", "currency", "item")

# Minimum group size for a median to be used as a baseline.
MIN_OBSERVATIONS = 5


def get_priced_lines(
    documents: DataFrame, tolerance: Decimal = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return valid invoice lines with a positive unit price and all :data:`ITEM_PRICE_KEYS` set."""
    invoices = get_valid_originals(documents, INVOICE).select(
        "document_id", "document_date", vendor_key(), "currency", "line_items"
    )
    lines = validate_lines(invoices, tolerance).withColumn("item", item_key())
    for key in ITEM_PRICE_KEYS:
        lines = lines.filter(col(key) != "")
    return lines.filter(
        (col("line_validation_status") == VALID) & (col("unit_price") > 0)
    )


def build_unit_price_history(documents: DataFrame) -> DataFrame:
    """Build price validity periods per vendor, currency and item, using each day's highest price.

    Lines are aggregated first, which limits each window partition to one row per calendar day.
    """
    date_window = Window.partitionBy(*ITEM_PRICE_KEYS).orderBy("document_date")
    price = col("unit_price")
    previous_price = col("previous")
    daily_prices = (
        get_priced_lines(documents)
        .filter(isnotnull("document_date"))
        .groupBy(*ITEM_PRICE_KEYS, "document_date")
        .agg(F.max(price).alias("unit_price"))
    )
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    days_left = count("*").over(unbounded_window) - row_number().over(date_window) + 1
    lagged_prices = daily_prices.withColumns(
        {"previous": lag(price).over(date_window), "days_left": days_left}
    )
    return lagged_prices.filter(~price.eqNullSafe(previous_price)).select(
        *ITEM_PRICE_KEYS,
        col("document_date").alias("valid_from"),
        lead("document_date").over(date_window).alias("valid_to"),
        price,
        (col("days_left") - lead("days_left", default=0).over(date_window)).alias(
            "day_count"
        ),
        safe_divide(price - previous_price, previous_price).alias("price_change"),
    )


def find_unit_price_outliers(documents: DataFrame, factor: int = 2) -> DataFrame:
    """Find lines priced more than ``factor`` times above or below the vendor's item median."""
    lines = checkpoint(
        get_priced_lines(documents).select(
            "document_id", "line_position", *ITEM_PRICE_KEYS, "unit_price"
        )
    )
    price = col("unit_price")
    median = col("median")
    lines_with_median = _with_group_median(lines, ITEM_PRICE_KEYS, "unit_price")
    return lines_with_median.filter(
        (price > median * factor) | (price * factor < median)
    ).select(
        *lines.columns,
        median.alias("median_price"),
        col("size").alias("line_count"),
        safe_divide(price, median).alias("price_ratio"),
    )


def find_tax_rate_deviations(
    documents: DataFrame,
    max_points: Decimal = Decimal("0.50"),
    min_subtotal: Decimal = Decimal("10.00"),
) -> DataFrame:
    """Find invoices with a tax rate over ``max_points`` percentage points from the vendor median.

    Invoices below ``min_subtotal`` are excluded because rounding to cents distorts their rate.
    """
    tax_percent = F.round(
        try_divide(zero_if_null("tax_amount") * 100, "subtotal"), 2
    ).cast(MONEY_SUM_TYPE)
    invoices = checkpoint(
        get_valid_originals(documents, INVOICE)
        .filter((col("subtotal") >= min_subtotal) & (col("seller_name") != ""))
        .select(
            "document_id",
            vendor_key(),
            "subtotal",
            "tax_amount",
            tax_percent.alias("tax_percent"),
        )
    )
    invoices_with_median = _with_group_median(invoices, ["vendor_key"], "tax_percent")
    return invoices_with_median.filter(
        F.abs(col("tax_percent") - col("median")) > max_points
    ).selectExpr(*invoices.columns, "median AS usual_percent", "size AS invoice_count")


def allocate_header_charges(documents: DataFrame) -> DataFrame:
    """Allocate each document's total to its positive lines using the largest remainder method.

    Allocations are exact to the cent. Each window partition holds the line items of one row of
    ``documents`` and reuses the deduplication shuffle.
    """
    lines = normalize_lines(get_valid_originals(documents, *SPEND_TYPES)).filter(
        col("line_amount") > 0
    )
    document_window = Window.partitionBy("document_id")
    total_cents = to_cents("total_amount")
    weight = to_cents("line_amount")
    total_weight = F.sum(weight).over(document_window)
    shares = lines.withColumns(
        {
            "share": integer_divide(total_cents * weight, total_weight),
            "remainder": total_cents * weight % total_weight,
        }
    )
    unallocated_cents = total_cents - F.sum("share").over(document_window)
    remainder_rank = row_number().over(
        document_window.orderBy(desc("remainder"), "line_position")
    )
    allocated_total = from_cents(
        col("share") + (remainder_rank <= unallocated_cents).cast("int")
    )
    return shares.select(
        "document_id",
        "line_position",
        "description",
        "currency",
        "line_amount",
        (allocated_total - col("line_amount"))
        .cast(MONEY_TYPE)
        .alias("allocated_charges"),
        allocated_total.alias("allocated_total"),
    )


def find_frequent_line_items(
    documents: DataFrame, min_share: Decimal = Decimal("0.001")
) -> DataFrame:
    """Find items that appear on at least ``min_share`` of all purchased lines.

    Counts are exact. Map-side partial aggregation prevents frequent items from causing skew.
    """
    items = normalize_lines(get_valid_originals(documents, *SPEND_TYPES)).select(
        item_key()
    )
    non_blank_items = items.filter(col("item") != "")
    item_counts = non_blank_items.groupBy("item").agg(count("*").alias("line_estimate"))
    counts_with_total = item_counts.withColumn(
        "total_lines", item_counts.agg(F.sum("line_estimate")).scalar()
    )
    return counts_with_total.filter(
        col("line_estimate") >= col("total_lines") * min_share
    )


def _with_group_median(
    df: DataFrame, group_keys: Sequence[str], value_column: str
) -> DataFrame:
    medians = compute_lower_medians(df, group_keys, value_column).filter(
        col("size") >= MIN_OBSERVATIONS
    )
    return lookup(df, medians, group_keys, "inner")
