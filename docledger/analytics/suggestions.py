"""Suggest a purchase order for each invoice with a missing or unknown PO number.

An invoice's candidates fall within a date range and an amount range. A range join would be
quadratic for a large vendor, so invoice-order pairs are never generated. Instead, the date range is
split into a few aligned blocks of days, and each order is assigned to every block containing its
date. Within a block, orders and amount range bounds are sorted together. Running counts then give
the number of candidates, and the preceding and following orders give the nearest match.

Blocking multiplies rows, so invoices with no nearby order are filtered out first, and only blocks
referenced by an invoice are sorted.
"""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    log1p,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
)

from docledger.analytics.orders import (
    aggregate_billing_per_order,
    get_current_orders,
    build_order_ledger,
)
from docledger.functions.binding import nested_literal
from docledger.functions.keys import vendor_key
from docledger.functions.measures import from_cents, integer_divide, to_cents
from docledger.operators.copies import ARRIVAL_ORDER, get_valid_originals
from docledger.operators.gold import is_valid, filter_by_type
from docledger.scaling.joins import lookup
from docledger.scaling.running import accumulate, max_after, max_before, sum_before
from docledger.schema import INVOICE, PURCHASE_ORDER
from docledger.sources.scratch import checkpoint

_BLOCKING_KEYS = ["vendor_key", "currency", "block_days", "block_start"]
_BLOCK_DAYS = [1, 4, 16, 64]

# Columns that matching requires from both invoices and orders.
_SHARED_FIELDS = (
    "document_type",
    "validation_status",
    "document_date",
    "seller_name",
    "currency",
    "total_amount",
)

# Tie-break order for rows with equal amounts within a block.
_LOWEST, _ORDER, _EXACT, _HIGHEST = range(4)


def suggest_purchase_orders(
    documents: DataFrame, max_days: int = 90, max_percent: int = 5
) -> DataFrame:
    """Return the best candidate order and the candidate count for each unmatched invoice.

    Candidates are current, unbilled orders with the same vendor and currency, dated up to
    ``max_days`` before the invoice. The invoice total must be within ``max_percent`` of the order
    total. Candidates are ranked by amount difference, then date difference, then PO number.
    """
    if not 0 <= max_percent < 50 or max_days < 0:
        raise ValueError("max_percent must be from 0 to 49, and max_days at least 0")
    originals = get_valid_originals(
        _select_match_fields(documents), INVOICE, PURCHASE_ORDER
    )
    ledger = build_order_ledger(originals, vendor_key())
    orders = get_current_orders(ledger)
    unbilled_orders = orders.join(
        aggregate_billing_per_order(ledger), "po_number", "left"
    ).filter("invoices IS NULL")
    candidate_orders = _deduplicate_orders(_prepare_for_matching(unbilled_orders))
    prefiltered_invoices = _prefilter_invoices(
        _prepare_for_matching(filter_by_type(ledger, INVOICE)),
        candidate_orders,
        max_days,
        max_percent,
    )
    # Every PO number has a current order, so listing them does not require ranking revisions.
    po_numbers = (
        filter_by_type(ledger, PURCHASE_ORDER)
        .select("po_number")
        .filter(col("po_number") != "")
    )
    unmatched_invoices = lookup(
        prefiltered_invoices, po_numbers.distinct(), ["po_number"], "left_anti"
    )

    order_blocks = _assign_order_blocks(candidate_orders)
    # Checkpoint because the sort samples its input first, which would run these two joins twice.
    ranges = checkpoint(
        _build_candidate_ranges(unmatched_invoices, order_blocks, max_days, max_percent)
    )
    referenced_blocks = checkpoint(
        lookup(
            order_blocks,
            ranges.select(_BLOCKING_KEYS).distinct(),
            _BLOCKING_KEYS,
            "left_semi",
        )
    )

    def build_order_struct(sort_key: Column) -> Column:
        return when(col("role") == _ORDER, struct(sort_key.alias("closeness"), "order"))

    sweep_results = accumulate(
        referenced_blocks.unionByName(
            _build_range_probes(ranges), allowMissingColumns=True
        ),
        _BLOCKING_KEYS,
        ["cents", "role", "invoice_document_id"],
        passed=sum_before("orders"),
        below=max_before(build_order_struct(col("cents"))),
        above=max_after(build_order_struct(-col("cents"))),
    )
    return _select_best_candidates(sweep_results.filter(col("role") != _ORDER))


def _select_match_fields(documents: DataFrame) -> DataFrame:
    """Select the match columns and null out unused values to shrink the deduplication shuffle.

    Rows cannot be filtered yet because any of them may be a document's earliest copy.
    """

    def mask_column(name: str, *document_types: str) -> Column:
        is_required = is_valid() & col("document_type").isin(*document_types)
        return when(is_required, col(name)).alias(name)

    return documents.select(
        "document_id",
        *ARRIVAL_ORDER,
        mask_column("purchase_order_number", INVOICE),
        mask_column("business_document_number", PURCHASE_ORDER),
        *[mask_column(name, INVOICE, PURCHASE_ORDER) for name in _SHARED_FIELDS],
    )


def _prepare_for_matching(documents: DataFrame) -> DataFrame:
    return documents.dropna(subset=["vendor_key", "currency", "document_date"]).select(
        "document_id",
        "po_number",
        "vendor_key",
        "currency",
        unix_date("document_date").alias("day"),
        to_cents("total_amount").cast("long").alias("cents"),
    )


def _deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Collapse orders with the same vendor, currency, day and amount into one row with a count."""
    deduplicated_orders = orders.groupBy("vendor_key", "currency", "day", "cents").agg(
        count("*").alias("orders"),
        F.min(struct("day", "cents", "po_number", "document_id")).alias("order"),
    )
    return checkpoint(deduplicated_orders)


def _prefilter_invoices(
    invoices: DataFrame, orders: DataFrame, max_days: int, max_percent: int
) -> DataFrame:
    """Keep invoices whose coarse date and amount bucket overlaps some order's match range.

    Both bucket functions are monotonic, so no invoice with a candidate is dropped. Buckets are as
    wide as the match tolerances, so each order spans only a few of them.
    """

    def to_date_bucket(day: Column) -> Column:
        return floor(day / (max_days + 1))

    def to_amount_bucket(cents: Column) -> Column:
        return floor(log1p(cents) / math.log((101 + max_percent) / (100 - max_percent)))

    day, cents = col("day"), col("cents")
    tolerance_cents = integer_divide(
        cents.cast("decimal(19,0)") * max_percent, lit(100)
    )
    bucket_keys = ["vendor_key", "currency", "period", "band"]
    order_buckets = (
        orders.withColumn(
            "period",
            explode(sequence(to_date_bucket(day), to_date_bucket(day + max_days))),
        )
        .withColumn(
            "band",
            explode(
                sequence(
                    to_amount_bucket(cents - tolerance_cents),
                    to_amount_bucket(cents + tolerance_cents),
                )
            ),
        )
        .select(bucket_keys)
        .distinct()
    )
    bucketed_invoices = invoices.withColumns(
        {"period": to_date_bucket(day), "band": to_amount_bucket(cents)}
    )
    return lookup(bucketed_invoices, order_buckets, bucket_keys, "left_semi").select(
        *invoices.columns
    )


def _assign_order_blocks(orders: DataFrame) -> DataFrame:
    """Assign each order to the block containing its date, once per block size."""
    return (
        orders.withColumn("block_days", explode(lit(_BLOCK_DAYS)))
        .withColumn("block_start", col("day") - pmod("day", "block_days"))
        .select(*_BLOCKING_KEYS, "cents", lit(_ORDER).alias("role"), "orders", "order")
    )


def _build_candidate_ranges(
    invoices: DataFrame, order_blocks: DataFrame, max_days: int, max_percent: int
) -> DataFrame:
    """Return each invoice's amount range, once per date block that could contain a candidate."""
    # The covering blocks depend only on the offset of the range's last day in the largest block.
    blocks_by_offset = nested_literal(
        [list(_iter_covering_blocks(day, max_days)) for day in range(max(_BLOCK_DAYS))],
        "array<array<struct<block_days int, days_back int>>>",
    )
    invoice_blocks = invoices.select(
        col("document_id").alias("invoice_document_id"),
        "vendor_key",
        "currency",
        "day",
        "cents",
        inline(get(blocks_by_offset, pmod("day", lit(max(_BLOCK_DAYS))))),
    ).withColumn("block_start", col("day") - col("days_back"))
    block_bounds = order_blocks.groupBy(*_BLOCKING_KEYS).agg(
        F.min("cents").alias("least"), F.max("cents").alias("most")
    )
    scaled_cents = col("cents").cast("decimal(19,0)") * 100
    ranges = lookup(invoice_blocks, block_bounds, _BLOCKING_KEYS, "inner").select(
        "*",
        integer_divide(scaled_cents + 99 + max_percent, lit(100 + max_percent)).alias(
            "lowest"
        ),
        integer_divide(scaled_cents, lit(100 - max_percent)).alias("highest"),
    )
    return ranges.filter("lowest <= most AND highest >= least").drop(
        "days_back", "least", "most"
    )


def _build_range_probes(ranges: DataFrame) -> DataFrame:
    """Explode each range into three probe rows: lower bound, invoice amount and upper bound."""
    columns_by_role = {_LOWEST: "lowest", _EXACT: "cents", _HIGHEST: "highest"}
    probes = [
        struct(lit(role).alias("role"), col(amount_column).alias("cents"))
        for role, amount_column in columns_by_role.items()
    ]
    return ranges.select(
        *_BLOCKING_KEYS,
        "invoice_document_id",
        "day",
        "lowest",
        "highest",
        inline(array(*probes)),
    )


def _iter_covering_blocks(last_day: int, max_days: int) -> Iterator[dict[str, int]]:
    """Yield the fewest aligned blocks covering ``last_day`` and the preceding ``max_days`` days."""
    block_start = last_day - max_days
    while block_start <= last_day:
        block_days = max(
            n
            for n in _BLOCK_DAYS
            if block_start % n == 0 and block_start + n - 1 <= last_day
        )
        yield {"block_days": block_days, "days_back": last_day - block_start}
        block_start += block_days


def _select_best_candidates(probes: DataFrame) -> DataFrame:
    role = col("role")

    def build_candidate(order: Column) -> Column:
        is_in_range = (role == _EXACT) & order["cents"].between(
            col("lowest"), col("highest")
        )
        sort_key = struct(
            F.abs(order["cents"] - col("cents")).alias("cents_apart"),
            (col("day") - order["day"]).alias("days_apart"),
            order["po_number"].alias("po_number"),
            order["document_id"].alias("order_document_id"),
        )
        return when(is_in_range, sort_key)

    nearest_candidate = least(
        build_candidate(col("below.order")), build_candidate(col("above.order"))
    )
    signed_running_count = when(role == _HIGHEST, col("passed")).when(
        role == _LOWEST, -col("passed")
    )
    invoices = probes.groupBy("invoice_document_id").agg(
        F.min(nearest_candidate).alias("best"),
        F.sum(signed_running_count).alias("candidate_count"),
    )
    return invoices.filter(col("candidate_count") > 0).select(
        "invoice_document_id",
        "best.po_number",
        "best.order_document_id",
        from_cents("best.cents_apart").alias("amount_gap"),
        "best.days_apart",
        "candidate_count",
    )
