"""Incremental reconciliation of invoices and purchase orders that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, upper

from docledger.functions.keys import order_key, order_number
from docledger.operators.gold import filter_by_type, valid_documents
from docledger.operators.reconciliation import reconcile
from docledger.schema import INVOICE, PURCHASE_ORDER
from docledger.sources.batches import NUM_BUCKETS, BucketedHistory
from docledger.sources.changes import ChangeTable
from docledger.sources.scratch import scratch_table
from docledger.streaming.trigger import for_each_batch

_NOT_FOUND = "PO_NOT_FOUND"


def maintain_reconciliation(
    documents: DataFrame, path: str, buckets: int = NUM_BUCKETS
) -> DataFrame:
    """The rows of ``gold_invoice_po_reconciliation`` for a stream of ``silver_documents`` rows.

    Each batch joins its new invoices to all orders, and its new orders to the earlier invoices, so
    every pair is formed exactly once. A join of two streams would not do: it cannot take back
    PO_NOT_FOUND, and it would keep all invoices of a blanket order in one task's state.

    A batch reads only those of the history's ``buckets`` that hold its order numbers. Rows that can
    never change are appended to one table, and only those that await an order go to a keyed one.
    """
    spark = documents.sparkSession
    stream_df = filter_by_type(
        valid_documents(documents), INVOICE, PURCHASE_ORDER
    ).select(
        "document_type",
        "document_id",
        "invoice_number",
        order_number().alias("purchase_order_number"),
        order_key(),
        col("seller_name").alias("vendor_name"),
        "currency",
        "total_amount",
    )
    history = BucketedHistory(
        spark, f"{path}/documents", stream_df.schema, ["po_number"], buckets
    )
    empty_df = spark.read.schema(stream_df.schema).parquet()
    empty_result_df = reconcile(empty_df, empty_df)
    settled_table = ChangeTable(spark, f"{path}/settled", empty_result_df.schema)
    pending_table = ChangeTable(
        spark,
        f"{path}/pending",
        _get_pending_matches(empty_result_df).schema,
        ["awaited"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = scratch_table(batch_df)
        history.record(batch_id, new_df)
        matches_df = scratch_table(
            _find_new_matches(new_df, history.matching(new_df, before=batch_id))
        )
        settled_table.append(
            batch_id, matches_df.filter(col("match_status") != _NOT_FOUND)
        )
        order_keys_df = filter_by_type(new_df, PURCHASE_ORDER).select(
            col("po_number").alias("awaited")
        )
        pending_table.append(
            batch_id, _get_pending_matches(matches_df), removed=order_keys_df.distinct()
        )

    for_each_batch(stream_df, process_batch, path)
    return _union_settled_and_pending(settled_table, pending_table)


def read_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`maintain_reconciliation` at ``path`` from any Spark application."""
    return _union_settled_and_pending(
        *[ChangeTable.open(spark, f"{path}/{name}") for name in ("settled", "pending")]
    )


def _union_settled_and_pending(
    settled_table: ChangeTable, pending_table: ChangeTable
) -> DataFrame:
    return settled_table.read().union(pending_table.read().drop("awaited"))


def _get_pending_matches(matches_df: DataFrame) -> DataFrame:
    unmatched_df = matches_df.filter(col("match_status") == _NOT_FOUND)
    return unmatched_df.withColumn("awaited", upper("invoice_po_number"))


def _find_new_matches(new_df: DataFrame, history_df: DataFrame) -> DataFrame:
    history_df = scratch_table(history_df)
    new_invoice_matches_df = reconcile(
        filter_by_type(new_df, INVOICE),
        filter_by_type(history_df.union(new_df), PURCHASE_ORDER),
    )
    prior_invoice_matches_df = reconcile(
        filter_by_type(history_df, INVOICE), filter_by_type(new_df, PURCHASE_ORDER)
    )
    return new_invoice_matches_df.union(
        prior_invoice_matches_df.filter(col("match_status") != _NOT_FOUND)
    )
