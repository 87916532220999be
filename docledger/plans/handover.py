"""Seed a new version of an append table with rows from the previous one to avoid recomputing them.

A streaming sink cannot delete rows, so the new version is written from the union of two streams:
the carried-over rows, and input rows whose paths the previous version never processed.
"""

from pyspark.sql import DataFrame, SparkSession

from docledger.sources.filesystem import FileSystem, write_with_success_marker
from docledger.sources.folder import UNLIMITED_FILE_AGE

PATH, ID = "source_file_path", "document_id"


class Handover:
    """State carried over to the table version in ``version_dir``.

    Most versions have no handover, in which case streams pass through unchanged.
    """

    def __init__(self, spark: SparkSession, version_dir: str) -> None:
        self.spark = spark
        self.files = FileSystem(spark, version_dir)
        self._carried = f"{version_dir}/carried"
        self._seen = f"{version_dir}/seen"

    def is_prepared(self) -> bool:
        """Return whether :meth:`prepare` completed successfully."""
        return self.files.is_marked(self._seen)

    def prepare(
        self, carried: DataFrame, seen: DataFrame, previous: "Handover"
    ) -> None:
        """Stage the rows to carry over, and record the paths and IDs in ``seen`` or ``previous``."""
        seen_keys = seen.select(PATH, ID)
        if previous.is_prepared():
            seen_keys = seen_keys.union(previous._read_seen()).distinct()
        write_with_success_marker(carried, f"{self._carried}/rows")
        write_with_success_marker(seen_keys, self._seen)

    def unseen(self, stream: DataFrame, join_key: str = PATH) -> DataFrame:
        """Filter out rows whose ``join_key`` (path or ID) appeared in a previous version."""
        if not self.is_prepared():
            return stream
        return stream.join(self._read_seen(), join_key, "left_anti").select(
            *stream.columns
        )

    def seen_paths(self) -> DataFrame | None:
        """Return the paths processed by previous versions, or ``None`` if there is no handover."""
        return self._read_seen().select(PATH) if self.is_prepared() else None

    def with_carried(self, stream: DataFrame, bytes_per_batch: int) -> DataFrame:
        """Union ``stream`` with the carried-over rows, if any."""
        if not self.is_prepared():
            return stream
        reader = self.spark.readStream.schema(stream.schema).options(
            recursiveFileLookup=True,
            maxFileAge=UNLIMITED_FILE_AGE,
            maxBytesPerTrigger=bytes_per_batch,
        )
        return reader.parquet(self._carried).union(stream)

    def release(self) -> None:
        """Delete the rows just staged by :meth:`prepare`. Call once the new version contains them."""
        self.files.remove_folder(f"{self._carried}/rows")

    def _read_seen(self) -> DataFrame:
        return self.spark.read.schema(f"{PATH} string, {ID} string").parquet(self._seen)
