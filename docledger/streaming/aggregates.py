"""Streaming aggregates for vendor spend and the document rejection rate.

Each job takes a ``silver_documents`` stream and a dedicated directory, processes all available data,
and returns the stored result. There is no watermark because late documents must always be counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    isnotnull,
    lit,
    when,
    window,
)

from docledger.functions.measures import zero_if_null, safe_divide, utc_day
from docledger.operators.gold import (
    SPEND_KEYS,
    SPEND_SUMS,
    get_spend_documents,
    spend_sums,
    valid_documents,
)
from docledger.scaling.joins import lookup
from docledger.schema import VALID
from docledger.sources.changes import ChangeTable
from docledger.streaming.trigger import for_each_batch, upsert_aggregate


def maintain_vendor_spend(documents: DataFrame, path: str) -> DataFrame:
    """Update and return the ``gold_vendor_spend`` rows without rereading earlier documents.

    Streaming aggregations do not support distinct counts, so the state holds one row per document
    plus a totals row per group. Each batch adds its number of new document rows to the stored count.
    """
    is_totals_row = col("is_sums")
    batch_time = col("batch_time")
    state_df = (
        get_spend_documents(valid_documents(documents))
        .select(*SPEND_KEYS, *SPEND_SUMS.values(), "document_id")
        .withColumn("is_sums", explode(lit([True, False])))
        .withColumns(
            {amount: when(is_totals_row, col(amount)) for amount in SPEND_SUMS.values()}
        )
        .withColumn("document_id", when(~is_totals_row, col("document_id")))
        .withColumn("batch_time", current_timestamp())
        .groupBy(*SPEND_KEYS, "document_id")
        .agg(*spend_sums(), (F.min(batch_time) == F.max(batch_time)).alias("is_new"))
    )

    def aggregate_spend(updates_df: DataFrame) -> DataFrame:
        return updates_df.groupBy(*SPEND_KEYS).agg(
            count_if(col("is_new") & isnotnull("document_id")).alias("document_count"),
            *[F.max(name).alias(name) for name in SPEND_SUMS],
        )

    schema = aggregate_spend(state_df).schema
    spend_table = ChangeTable(
        documents.sparkSession, f"{path}/result", schema, SPEND_KEYS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prior_counts_df = spend_table.read(before=batch_id).selectExpr(
            *SPEND_KEYS, "document_count AS earlier"
        )
        spend_df = lookup(aggregate_spend(batch_df), prior_counts_df, SPEND_KEYS)
        total_count = col("document_count") + zero_if_null("earlier")
        spend_table.upsert(
            batch_id, spend_df.withColumn("document_count", total_count).drop("earlier")
        )

    for_each_batch(state_df, process_batch, path)
    return spend_table.read()


def monitor_validation(
    documents: DataFrame,
    path: str,
    days: int = 7,
    min_rows: int = 20,
    max_percent: int = 25,
) -> DataFrame:
    """Count rejections by extraction time in sliding windows of ``days``, one per UTC midnight.

    A window alerts if it has at least ``min_rows`` rows and more than ``max_percent`` are rejected.
    """
    status = col("validation_status")
    row_count = col("row_count")
    rejected_count = col("rejected_count")
    counts_df = documents.groupBy(window("extracted_at", f"{days} days", "1 day")).agg(
        count("*").alias("row_count"),
        count_if(status != VALID).alias("rejected_count"),
        count_if(status == "TOTAL_MISMATCH").alias("mismatch_count"),
    )
    metrics_df = counts_df.select(
        utc_day("window.start").alias("window_start"),
        row_count,
        rejected_count,
        "mismatch_count",
        safe_divide(rejected_count, row_count).alias("rejected_rate"),
        (
            (row_count >= min_rows) & (rejected_count * 100 > row_count * max_percent)
        ).alias("alert"),
    )
    return upsert_aggregate(metrics_df, ["window_start"], path)
