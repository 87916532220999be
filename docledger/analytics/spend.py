"""Spend analytics: vendor rankings, rollups, trends and data quality checks."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    desc,
    grouping_id,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
    year,
)

from docledger.functions.measures import (
    month_index,
    zero_if_null,
    integer_divide,
    safe_divide,
    utc_month,
)
from docledger.functions.rules import first_matching_outcome
from docledger.operators.copies import ARRIVAL_ORDER, get_valid_originals
from docledger.operators.gold import SPEND_KEYS, get_spend_documents
from docledger.scaling.joins import lookup
from docledger.scaling.ranking import top_per_key
from docledger.scaling.running import accumulate, count_before, sum_after, sum_before
from docledger.schema import MONEY_SUM_TYPE, SPEND_TYPES
from docledger.sources.scratch import checkpoint

# A vendor qualifies for a class if higher-ranked vendors total less than this percentage of spend.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}


def aggregate_monthly_spend(vendor_spend: DataFrame) -> DataFrame:
    """Sum invoice and receipt spend by vendor, currency and month, dropping rows with null keys."""
    group_keys = ["vendor_name", "currency", "spend_month"]
    return (
        vendor_spend.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(F.sum("document_count").alias("document_count"), _sum_total_spend())
    )


def get_top_vendors_by_month(vendor_spend: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` vendors by spend per month and currency, with their share of spend."""
    group_keys = ["spend_month", "currency"]
    monthly_spend = checkpoint(aggregate_monthly_spend(vendor_spend))
    top_vendors = top_per_key(
        monthly_spend,
        group_keys,
        [desc("total_spend"), "vendor_name"],
        top_n,
        "vendor_rank",
    )
    totals = monthly_spend.groupBy(*group_keys).agg(
        F.sum("total_spend").alias("all_spend")
    )
    return lookup(top_vendors, totals, group_keys, "inner").select(
        *group_keys,
        "vendor_rank",
        "vendor_name",
        "document_count",
        "total_spend",
        safe_divide("total_spend", "all_spend").alias("spend_share"),
    )


def build_spend_rollup(documents: DataFrame) -> DataFrame:
    """Roll up spend by currency, buyer, year and vendor, with subtotals at ``depth`` 1 to 4."""
    levels = ["currency", "buyer_name", "spend_year", "vendor_name"]
    spend = get_valid_originals(documents, *SPEND_TYPES).withColumns(
        {"spend_year": year("document_date"), "vendor_name": col("seller_name")}
    )

    def sum_spend_for_type(document_type: str) -> Column:
        amount = when(col("document_type") == document_type, col("total_amount"))
        return zero_if_null(F.sum(amount)).alias(f"{document_type}_spend")

    leaf_totals = spend.groupBy(*levels).agg(
        F.count("*").alias("document_count"),
        *map(sum_spend_for_type, SPEND_TYPES),
        F.sum("total_amount").alias("total_spend"),
    )
    amount_columns = [name for name in leaf_totals.columns if name.endswith("_spend")]
    grouping_sets = [levels[:depth] for depth in range(1, len(levels) + 1)]
    subtotals = leaf_totals.groupingSets(grouping_sets, *levels).agg(
        (len(levels) - bit_count(grouping_id())).alias("depth"),
        F.sum("document_count").alias("document_count"),
        *[F.sum(name).cast(MONEY_SUM_TYPE).alias(name) for name in amount_columns],
    )
    return subtotals.select("depth", *leaf_totals.columns)


def compute_vendor_spend_trend(vendor_spend: DataFrame) -> DataFrame:
    """Compare each vendor's monthly spend with prior periods, treating missing months as 0.

    Window partitions hold one row per calendar month, regardless of the vendor's document count.
    """
    month_window = Window.partitionBy("vendor_name", "currency").orderBy(
        month_index("spend_month")
    )
    year_window = Window.partitionBy("vendor_name", "currency", year("spend_month"))

    def sum_spend_over(window: WindowSpec) -> Column:
        return zero_if_null(F.sum("total_spend").over(window)).cast(MONEY_SUM_TYPE)

    period_metrics = {
        "previous_month_spend": sum_spend_over(month_window.rangeBetween(-1, -1)),
        "previous_year_spend": sum_spend_over(month_window.rangeBetween(-12, -12)),
        "trailing_3_month_spend": sum_spend_over(month_window.rangeBetween(-2, 0)),
        "year_to_date_spend": sum_spend_over(year_window.orderBy("spend_month")),
    }
    spend_change = col("total_spend") - col("previous_month_spend")
    return (
        aggregate_monthly_spend(vendor_spend)
        .drop("document_count")
        .withColumns(period_metrics)
        .withColumn("month_change", safe_divide(spend_change, "previous_month_spend"))
    )


def compute_vendor_concentration(vendor_spend: DataFrame) -> DataFrame:
    """Rank vendors by spend within each currency and assign ABC classes by cumulative share."""
    spend = col("total_spend")
    vendor_totals = (
        vendor_spend.dropna(subset=["currency", "vendor_name"])
        .groupBy("currency", "vendor_name")
        .agg(_sum_total_spend())
        .filter(spend > 0)
    )
    ranked = accumulate(
        vendor_totals,
        ["currency"],
        [-spend, "vendor_name"],
        ahead=count_before(),
        above=sum_before(spend),
        below=sum_after(spend),
    )
    preceding_spend = col("above")
    currency_total = preceding_spend + spend + col("below")
    class_rules = {
        name: preceding_spend * 100 < currency_total * percent
        for name, percent in ABC_CLASS_THRESHOLDS.items()
    }
    return ranked.select(
        *vendor_totals.columns,
        (col("ahead") + 1).alias("vendor_rank"),
        safe_divide(preceding_spend + spend, currency_total).alias("cumulative_share"),
        first_matching_outcome(class_rules, "C").alias("spend_class"),
    )


def compute_spend_restatements(valid_documents: DataFrame) -> DataFrame:
    """Compute incremental and cumulative spend for each spend month by ingestion month."""
    spend_by_arrival = (
        get_spend_documents(valid_documents)
        .filter(isnotnull("spend_month"))
        .withColumn("arrival_month", utc_month("ingested_at"))
        .groupBy("spend_month", "currency", "arrival_month")
        .agg(
            (month_index("arrival_month") - month_index("spend_month")).alias(
                "months_late"
            ),
            F.count("*").alias("row_count"),
            F.sum("total_amount").alias("added_spend"),
        )
    )
    # Each window partition holds one row per arrival month.
    month_window = Window.partitionBy("spend_month", "currency")
    cumulative_spend = F.sum("added_spend").over(month_window.orderBy("arrival_month"))
    final_spend = F.sum("added_spend").over(month_window)
    return spend_by_arrival.withColumns(
        {
            "known_spend": cumulative_spend.cast(MONEY_SUM_TYPE),
            "known_share": safe_divide(cumulative_spend, final_spend),
        }
    )


def compute_spend_overstatement(valid_documents: DataFrame) -> DataFrame:
    """Return the spend table groups that include duplicate documents and the amount overstated."""
    document_totals = (
        get_spend_documents(valid_documents)
        .groupBy(*SPEND_KEYS, "document_id")
        .agg(
            F.count("*").alias("copies"),
            F.sum("total_amount").alias("total_spend"),
            min_by("total_amount", struct(*ARRIVAL_ORDER)).alias("first_total"),
        )
    )
    group_totals = document_totals.groupBy(*SPEND_KEYS).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("document_count"),
        _sum_total_spend(),
        F.sum("first_total").alias("single_spend"),
    )
    return group_totals.filter(col("row_count") > col("document_count")).withColumn(
        "overstated_amount",
        (col("total_spend") - col("single_spend")).cast(MONEY_SUM_TYPE),
    )


def select_audit_sample(
    documents: DataFrame, interval: Decimal = Decimal("100000.00")
) -> DataFrame:
    """Select the documents at which the running total crosses a multiple of ``interval``.

    This is monetary-unit sampling: selection probability is proportional to the document amount.
    Documents are sorted by content hash, so the sample is deterministic.
    """
    spend = get_valid_originals(documents, *SPEND_TYPES).select(
        "document_id", "currency", "source_file_path", "total_amount"
    )
    cumulative_spend = accumulate(
        spend, ["currency"], ["document_id"], before=sum_before("total_amount")
    )
    preceding_total = col("before")
    running_total = (preceding_total + col("total_amount")).cast(MONEY_SUM_TYPE)
    hit_count = integer_divide(running_total, lit(interval)) - integer_divide(
        preceding_total, lit(interval)
    )
    spend_with_hits = cumulative_spend.select(
        *spend.columns,
        running_total.alias("running_total"),
        hit_count.alias("hit_count"),
    )
    return spend_with_hits.filter(col("hit_count") > 0)


def compute_amount_quantiles(valid_documents: DataFrame) -> DataFrame:
    """Compute exact quantiles of document totals per document type and currency.

    Distinct totals are ranked because a quantile sketch stores doubles and would lose cent
    precision on large amounts.
    """
    group_keys = ["document_type", "currency"]
    total = col("total_amount")
    count = col("count")
    amount_counts = valid_documents.groupBy(*group_keys, total).count()
    distribution = accumulate(
        amount_counts,
        group_keys,
        [total],
        below=sum_before(count),
        above=sum_after(count),
    )
    cumulative_count = col("below") + count

    def percentile(percent: int) -> Column:
        return F.min(
            when(
                100 * cumulative_count >= percent * (cumulative_count + col("above")),
                total,
            )
        )

    return distribution.groupBy(*group_keys).agg(
        F.sum(count).alias("row_count"),
        F.min(total).alias("min_amount"),
        *[
            percentile(percent).alias(f"p{percent}_amount")
            for percent in (25, 50, 90, 99)
        ],
        F.max(total).alias("max_amount"),
    )


def _sum_total_spend() -> Column:
    return F.sum("total_spend").cast(MONEY_SUM_TYPE).alias("total_spend")
