"""Streaming alerts on ``silver_documents`` for duplicate invoices and unbilled orders."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from docledger.analytics.duplicates import INVOICE_KEYS, with_invoice_keys
from docledger.functions.keys import order_key
from docledger.operators.gold import is_valid, filter_by_type, valid_documents
from docledger.scaling.ranking import top_per_key
from docledger.schema import INVOICE, PURCHASE_ORDER
from docledger.sources.batches import NUM_BUCKETS, BucketedHistory
from docledger.sources.changes import ChangeTable
from docledger.sources.scratch import checkpoint
from docledger.streaming.trigger import for_each_batch

# Order numbers are never blank, so this sentinel key can track the global maximum ingestion time.
_CLOCK_ROW_KEY = ""


def alert_duplicate_invoices(
    documents: DataFrame, path: str, buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Return one alert per vendor and invoice number found in two or more distinct files.

    Each batch appends its invoices to the history and upserts alerts for those invoice keys only.
    It reads only the history ``buckets`` that contain those keys.
    """
    spark = documents.sparkSession
    invoices_df = with_invoice_keys(
        filter_by_type(valid_documents(documents), INVOICE)
    ).select(*INVOICE_KEYS, "document_id", "ingested_at")
    history = BucketedHistory(
        spark, f"{path}/sightings", invoices_df.schema, INVOICE_KEYS, buckets
    )
    schema = _find_duplicate_invoices(
        spark.read.schema(invoices_df.schema).parquet()
    ).schema
    alerts_table = ChangeTable(spark, f"{path}/result", schema, INVOICE_KEYS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = checkpoint(_aggregate_first_ingestion_times(batch_df))
        history.record(batch_id, new_df)
        alerts_table.upsert(
            batch_id,
            _find_duplicate_invoices(
                history.matching(new_df, before=batch_id).union(new_df)
            ),
        )

    for_each_batch(invoices_df, process_batch, path)
    return alerts_table.read()


def alert_unbilled_orders(
    documents: DataFrame, path: str, patience: timedelta = timedelta(days=60)
) -> DataFrame:
    """Return one alert per order number not invoiced within ``patience`` of its ingestion.

    Deadlines use event time: one expires once any document with a later ingestion time is seen. A
    late-arriving invoice that was ingested by the deadline retracts the alert. The stored table
    also holds pending orders, with ``is_alert`` set to false.
    """
    arrivals_df = _aggregate_first_arrivals(documents, patience)
    deadline = col("deadline")
    is_clock_row = col("po_number") == _CLOCK_ROW_KEY
    is_billed = coalesce(col("first_invoice_at") <= deadline, lit(False))
    schema = arrivals_df.drop("latest_micros").schema.add("is_alert", "boolean")
    unbilled_table = ChangeTable(
        documents.sparkSession, f"{path}/result", schema, ["po_number"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        clock_row = batch_df.filter(is_clock_row).select("latest_micros").first()
        if clock_row is None:
            return
        is_overdue = unix_micros(deadline) < clock_row.latest_micros
        updates_df = batch_df.filter(~is_clock_row & deadline.isNotNull()).drop(
            "latest_micros"
        )
        pending_df = (
            unbilled_table.read(before=batch_id).filter("NOT is_alert").drop("is_alert")
        )
        overdue_df = pending_df.filter(is_overdue).join(
            updates_df, "po_number", "left_anti"
        )
        upserts_df = overdue_df.union(updates_df.filter(~is_billed)).withColumn(
            "is_alert", is_overdue
        )
        unbilled_table.upsert(
            batch_id, upserts_df, removed=updates_df.filter(is_billed)
        )

    for_each_batch(arrivals_df, process_batch, path)
    return unbilled_table.read().filter("is_alert").drop("is_alert")


def _aggregate_first_arrivals(documents: DataFrame, patience: timedelta) -> DataFrame:
    """Return the first order and invoice times per order number, plus an event-time clock row."""
    is_tracked = is_valid() & (order_key() != _CLOCK_ROW_KEY)
    keys = when(is_tracked, array(lit(_CLOCK_ROW_KEY), order_key())).otherwise(
        lit([_CLOCK_ROW_KEY])
    )

    def min_ingested_at(document_type: str) -> Column:
        return F.min(when(col("document_type") == document_type, col("ingested_at")))

    # Use epoch microseconds so daylight saving time cannot shift a deadline.
    deadline_micros = unix_micros(
        min_ingested_at(PURCHASE_ORDER)
    ) + patience // timedelta(microseconds=1)
    return (
        documents.withColumn("po_number", explode(keys))
        .groupBy("po_number")
        .agg(
            min_ingested_at(PURCHASE_ORDER).alias("order_seen_at"),
            timestamp_micros(deadline_micros).alias("deadline"),
            min_ingested_at(INVOICE).alias("first_invoice_at"),
            F.max(unix_micros("ingested_at")).alias("latest_micros"),
        )
    )


def _aggregate_first_ingestion_times(invoices_df: DataFrame) -> DataFrame:
    by_document = invoices_df.groupBy(*INVOICE_KEYS, "document_id")
    return by_document.agg(F.min("ingested_at").alias("ingested_at"))


def _find_duplicate_invoices(invoices_df: DataFrame) -> DataFrame:
    documents = _aggregate_first_ingestion_times(invoices_df)
    counts_df = documents.groupBy(*INVOICE_KEYS).agg(
        count("*").alias("document_count"), F.min("ingested_at").alias("first_seen_at")
    )
    first_duplicates_df = top_per_key(
        documents, INVOICE_KEYS, ["ingested_at"], 2, "place"
    ).filter("place = 2")
    return counts_df.join(
        first_duplicates_df.selectExpr(
            *INVOICE_KEYS, "ingested_at AS duplicate_seen_at"
        ),
        list(INVOICE_KEYS),
    )
