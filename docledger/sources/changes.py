"""Merge-on-read upserts and deletes on plain Parquet, for streaming output.

Each batch writes only its changes, and readers apply them to the latest snapshot.
"""

from collections.abc import Sequence
from itertools import islice, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from docledger.scaling.joins import lookup
from docledger.sources.batches import BatchFolders
from docledger.sources.filesystem import write_with_success_marker

_KEY_METADATA = {"is_key": True}


class ChangeTable:
    """A table with ``schema``, stored at ``path``, that supports upserts and deletes by ``keys``.

    Without keys, the table is append-only and is never compacted into a snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = (),
        batches_per_snapshot: int = 25,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.batches_per_snapshot = batches_per_snapshot
        self._changes = BatchFolders(spark, path, "changes")
        self._snapshots = BatchFolders(spark, path, "snapshot")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "ChangeTable":
        """Open the existing table at ``path``, inferring its schema and keys from its files."""
        latest_batch = next(cls(spark, path, StructType())._changes.complete(), None)
        if latest_batch is None:
            raise FileNotFoundError(f"no batch is stored under {path}")
        schema = (
            spark.read.parquet(latest_batch[1])
            .drop("_adds", "_removes", "_batch")
            .schema
        )
        return cls(
            spark,
            path,
            schema,
            [field.name for field in schema if field.metadata == _KEY_METADATA],
        )

    def upsert(
        self, batch_id: int, df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key, and delete existing rows whose keys are in ``removed``."""
        self._commit(batch_id, _with_change_flags(df, adds=True, removes=True), removed)

    def append(
        self, batch_id: int, df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Delete existing rows whose keys are in ``removed``, and append ``df``."""
        self._commit(
            batch_id, _with_change_flags(df, adds=True, removes=False), removed
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state of the table, or its state prior to batch ID ``before``."""
        snapshot_id, snapshot_folder = next(
            self._snapshots.complete(before), (-1, None)
        )
        deltas = takewhile(
            lambda batch: batch[0] > snapshot_id, self._changes.complete(before)
        )
        delta_folders = [folder for _, folder in deltas]
        folders = (
            [snapshot_folder, *delta_folders] if snapshot_folder else delta_folders
        )
        df = self._scan(folders).filter("_adds")
        if self.keys and len(folders) > 1:
            deletes_df = self._scan(delta_folders).filter("_removes")
            latest_deletes_df = deletes_df.groupBy(*self.keys).agg(
                F.max("_batch").alias("_removed_by")
            )
            df = lookup(df, latest_deletes_df, self.keys).filter(
                "_batch >= coalesce(_removed_by, 0)"
            )
        return df.select(*self.schema.names)

    def superseded_folders(self) -> list[str]:
        """List folders older than the second-latest snapshot, which even replays no longer read."""
        snapshot_ids = [
            batch_id for batch_id, _ in islice(self._snapshots.complete(), 2)
        ]
        cutoff_batch_id = snapshot_ids[1] if len(snapshot_ids) == 2 else 0
        attempts = self._changes.attempts() + self._snapshots.attempts()
        return sorted(
            folder for batch_id, folder in attempts if batch_id < cutoff_batch_id
        )

    def _commit(
        self, batch_id: int, changes_df: DataFrame, removed: DataFrame | None
    ) -> None:
        if removed is not None:
            deletes_df = _with_change_flags(
                removed.select(*self.keys), adds=False, removes=True
            )
            changes_df = changes_df.unionByName(deletes_df, allowMissingColumns=True)
        if self._changes.has(batch_id):
            # A stateful stream commits its state only when the batch's rows are consumed.
            changes_df.write.format("noop").mode("append").save()
            return
        self._store(self._changes, batch_id, changes_df)
        if self.keys and (batch_id + 1) % self.batches_per_snapshot == 0:
            self._store(
                self._snapshots,
                batch_id,
                _with_change_flags(self.read(), adds=True, removes=False),
            )

    def _store(self, folders: BatchFolders, batch_id: int, df: DataFrame) -> None:
        folder = folders.new(batch_id)
        for key in self.keys:
            df = df.withMetadata(key, _KEY_METADATA)
        write_with_success_marker(
            df.withColumn("_batch", lit(batch_id).cast("long")), folder
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        ddl = f"{self.schema.toNullable().toDDL()}, _adds boolean, _removes boolean, _batch long"
        return self.spark.read.schema(ddl).parquet(*folders)


def _with_change_flags(df: DataFrame, adds: bool, removes: bool) -> DataFrame:
    return df.withColumns({"_adds": lit(adds), "_removes": lit(removes)})
