"""Run streaming queries with the ``availableNow`` trigger: process available data, then stop."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from docledger.sources.changes import ChangeTable


def run_until_idle(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Process all data that arrived since the last run with this ``checkpoint_path``."""
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None], path: str
) -> None:
    """Call ``process_batch`` at least once per batch with its new or updated rows and batch ID."""
    run_until_idle(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        f"{path}/progress",
    )


def upsert_aggregate(
    aggregate_df: DataFrame, keys: Sequence[str], path: str
) -> DataFrame:
    """Upsert the groups updated by each batch and return the full result table."""
    table = ChangeTable(
        aggregate_df.sparkSession, f"{path}/result", aggregate_df.schema, keys
    )
    for_each_batch(
        aggregate_df, lambda batch_df, batch_id: table.upsert(batch_id, batch_df), path
    )
    return table.read()
