"""Micro-batch storage: each batch gets its own folder, which is only read once committed.

Nothing is overwritten in place, so a batch that is replayed after a failure either finds its
committed folder or writes a new one.
"""

import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from docledger.scaling.joins import lookup
from docledger.sources.filesystem import (
    SUCCESS_MARKER,
    FileSystem,
    write_with_success_marker,
)

NUM_BUCKETS = 32


class BatchFolders:
    """Tracks the ``<kind>-<batch>-<attempt>`` folders under ``path``."""

    def __init__(self, spark: SparkSession, path: str, kind: str) -> None:
        self._files = FileSystem(spark, path)
        self._path = path
        self._kind = kind

    def new(self, batch_id: int) -> str:
        """Return a unique folder path for a new attempt to write the batch."""
        return f"{self._path}/{self._kind}-{batch_id:010d}-{uuid.uuid4().hex}"

    def attempts(self) -> list[tuple[int, str]]:
        """Return ``(batch_id, folder)`` for every attempt, committed or not, newest batch first."""
        names = sorted(self._files.entries(self._path, f"{self._kind}-"), reverse=True)
        return [(int(name.split("-")[1]), f"{self._path}/{name}") for name in names]

    def complete(self, before: int | None = None) -> Iterator[tuple[int, str]]:
        """Yield one ``(batch_id, folder)`` per committed batch, newest first."""
        for batch_id, folder in self.attempts():
            if (before is None or batch_id < before) and self._files.is_marked(folder):
                before = batch_id
                yield batch_id, folder

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        latest_batch_id, _ = next(self.complete(), (-1, None))
        return batch_id <= latest_batch_id


class BucketedHistory:
    """Stores the rows of all batches, hash-partitioned by ``keys`` so lookups can prune buckets.

    The number of ``buckets`` must not change once data has been written to the folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        buckets: int = NUM_BUCKETS,
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._keys = list(keys)
        self._folders = BatchFolders(spark, path, f"buckets{buckets}")
        self._bucket = pmod(xxhash64(*keys), lit(buckets)).alias("bucket")
        if len(self._folders.attempts()) < len(
            FileSystem(spark, path).entries(path, "buckets")
        ):
            raise ValueError(
                f"{path} was written with another number of buckets than {buckets}"
            )

    def record(self, batch_id: int, df: DataFrame) -> None:
        """Write the batch, unless a previous attempt has already committed it."""
        if not self._folders.has(batch_id):
            bucketed_df = df.select("*", self._bucket).hint("rebalance", "bucket")
            write_with_success_marker(
                bucketed_df, self._folders.new(batch_id), partitionBy="bucket"
            )

    def matching(self, df: DataFrame, before: int) -> DataFrame:
        """Return rows from earlier batches whose keys appear in ``df``. Null keys never match."""
        keys_df = df.select(*self._keys).dropna().distinct()
        buckets = keys_df.select(self._bucket).distinct().collect()
        # Include the success marker so the glob matches even if a folder has none of these buckets.
        pattern = (
            "{"
            + ",".join([SUCCESS_MARKER, *[f"bucket={row.bucket}" for row in buckets]])
            + "}"
        )
        folders = [
            f"{folder}/{pattern}" for _, folder in self._folders.complete(before)
        ]
        history_df = self._spark.read.schema(self._schema).parquet(*folders)
        return lookup(history_df, keys_df, self._keys, "left_semi")
