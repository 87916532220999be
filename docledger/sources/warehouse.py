"""Versioned Parquet tables stored under one root and registered in one catalog database.

Each table directory contains numbered versions. Replacing or resetting a table adds a version, so
readers never see a partial write and a failed run leaves the previous version intact. Storage is
the source of truth: the catalog can be rebuilt from it at any time.
"""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docledger.scaling.ranking import first_per_key
from docledger.sources.filesystem import (
    SUCCESS_MARKER,
    FileSystem,
    write_with_success_marker,
)
from docledger.sources.folder import UNLIMITED_FILE_AGE
from docledger.streaming.trigger import run_until_idle

_VERSION_PREFIX = "version-"
_SINK_LOG = "_spark_metadata"


class Warehouse:
    """Manages table storage and catalog registration for one target."""

    def __init__(self, spark: SparkSession, database: str, root: str) -> None:
        self.spark = spark
        self.database = database
        self.files = FileSystem(spark, root)
        self.root = self.files.qualified(root)
        self._written: dict[str, list[str]] = defaultdict(list)
        self._made: set[str] = set()

    def qualified(self, table: str) -> str:
        """Return the database-qualified table name."""
        return f"{self.database}.{table}"

    def folder(self, table: str, version: int) -> str:
        """Return the version directory, containing ``rows`` and, for append tables, ``progress``."""
        return f"{self.root}/{table}/{_VERSION_PREFIX}{version:06d}"

    def open_version(self, table: str, version: int) -> str:
        """Return :meth:`folder`. If missing, create it and track it for cleanup by this instance."""
        version_dir = self.folder(table, version)
        if not self.files.exists(version_dir):
            self.files.make_folder(version_dir)
            self._made.add(version_dir)
        return version_dir

    def versions(self, table: str) -> list[int]:
        """List all versions, including incomplete ones, in ascending order."""
        names = self.files.entries(f"{self.root}/{table}", _VERSION_PREFIX)
        return sorted(int(name.removeprefix(_VERSION_PREFIX)) for name in names)

    def current_version(self, table: str) -> int:
        """Return the latest version that is a committed snapshot or streaming sink, or 0 if none."""
        for version in reversed(self.versions(table)):
            data_dir = self._rows(table, version)
            if self.files.is_marked(data_dir) or self.files.exists(
                f"{data_dir}/{_SINK_LOG}"
            ):
                return version
        return 0

    def changed_at(self, table: str) -> float:
        """Return the last commit time of the current version, or 0 if it has no commits."""
        data_dir = self._rows(table, self.current_version(table))
        commits = self.files.entries(f"{data_dir}/{_SINK_LOG}") | self.files.entries(
            f"{data_dir}/{SUCCESS_MARKER}"
        )
        return max(commits.values(), default=0)

    def superseded_folders(self, table: str) -> list[str]:
        """List the directories of superseded versions, which new readers do not need."""
        current = self.current_version(table)
        return [
            self.folder(table, version)
            for version in self.versions(table)
            if version < current
        ]

    def append(self, table: str, version: int, stream_df: DataFrame) -> None:
        """Append new rows from a stream. Spark's sink log hides files until their batch commits."""
        self._refuse_if_present(table, version, SUCCESS_MARKER)
        writer = stream_df.writeStream.format("parquet").option(
            "path", self._rows(table, version)
        )
        run_until_idle(writer, f"{self.folder(table, version)}/progress")

    def append_unseen(
        self, table: str, version: int, stream_df: DataFrame, key: str
    ) -> None:
        """Append one row per ``key`` not already in the table, making batch replays idempotent.

        Rows are deduplicated before the shuffle, and only the key column of the table is read.
        """
        self._refuse_if_present(table, version, _SINK_LOG)
        data_dir = self._rows(table, version)
        reader = self.spark.read.schema(stream_df.schema)
        if not self.files.is_marked(data_dir):
            write_with_success_marker(reader.parquet(), data_dir, mode="append")

        def append_batch(batch_df: DataFrame, _: int) -> None:
            deduplicated_df = first_per_key(
                batch_df, [key], batch_df.drop(key).columns[:1]
            )
            new_df = deduplicated_df.join(
                reader.parquet(data_dir).select(key), key, "left_anti"
            )
            write_with_success_marker(
                new_df.select(*batch_df.columns), data_dir, mode="append"
            )

        writer = stream_df.writeStream.foreachBatch(append_batch)
        run_until_idle(writer, f"{self.folder(table, version)}/progress")

    def replace(self, table: str, df: DataFrame) -> None:
        """Write ``df`` as the next version of the table."""
        version = max(self.versions(table), default=0) + 1
        version_dir = self.open_version(table, version)
        write_with_success_marker(df, self._rows(table, version))
        self._written[table].append(version_dir)

    def publish(
        self, table: str, df: DataFrame, comment: str, quality: str
    ) -> DataFrame:
        """:meth:`replace` and :meth:`register` a table, and read it back."""
        self.replace(table, df)
        self.register(table, df.schema, comment, quality)
        return self.read(table)

    def retire(self, table: str, versions_to_keep: int) -> None:
        """Delete all but the last ``versions_to_keep`` this instance wrote with :meth:`replace`.

        Versions from other applications are never deleted, only listed by :meth:`superseded_folders`.
        """
        while len(self._written[table]) > max(versions_to_keep, 1):
            self.files.remove_folder(self._written[table].pop(0))

    def purge(self, table: str) -> list[str]:
        """Delete superseded version directories this instance created, and return those left."""
        for version_dir in self._made.intersection(self.superseded_folders(table)):
            self.files.remove_folder(version_dir)
        return self.superseded_folders(table)

    def snapshot(self, table: str) -> DataFrame | None:
        """Read the latest :meth:`replace` snapshot, bypassing the catalog, or ``None`` if absent."""
        version = self.current_version(table)
        return self.spark.read.parquet(self._rows(table, version)) if version else None

    def stored_schema(self, table: str) -> StructType | None:
        """Return the schema of the current version, or ``None`` if no files are committed yet."""
        data_dir = self._rows(table, self.current_version(table))
        if not self.files.exists(data_dir):
            return None
        committed_files = (
            self.spark.read.schema("any int").parquet(data_dir).inputFiles()
        )
        return self.spark.read.parquet(data_dir).schema if committed_files else None

    def register(
        self, table: str, schema: StructType, comment: str, quality: str
    ) -> None:
        """Register the current version in the catalog. Tables are external, so drops keep the data."""
        name = self.qualified(table)
        schema = schema.toNullable()
        location = _quote_sql_string(self._rows(table, self.current_version(table)))
        if self.spark.catalog.tableExists(name):
            if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} is taken by a table or view that belongs to someone else"
                )
            if self.read(table).schema.simpleString() == schema.simpleString():
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
                return
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} "
            f"LOCATION {_quote_sql_string(self.root + '/database')}"
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet LOCATION {location} "
            f"COMMENT {_quote_sql_string(comment)} TBLPROPERTIES ('quality' = {_quote_sql_string(quality)})"
        )

    def read(self, table: str) -> DataFrame:
        """Read a registered table."""
        return self.spark.table(self.qualified(table))

    def stream(self, table: str, bytes_per_batch: int | None = None) -> DataFrame:
        """Read a registered append table as a stream that emits each row once."""
        reader = self.spark.readStream.schema(self.read(table).schema)
        reader = reader.option("maxFileAge", UNLIMITED_FILE_AGE)
        if bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        return reader.parquet(self._rows(table, self.current_version(table)))

    def quality(self, table: str) -> str:
        """Return the ``quality`` property of a registered table."""
        property_df = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.qualified(table)} ('quality')"
        )
        return property_df.first().value

    def _refuse_if_present(self, table: str, version: int, marker: str) -> None:
        """Raise if the two append modes would be mixed, since a sink log hides unlisted files."""
        if self.files.exists(f"{self._rows(table, version)}/{marker}"):
            raise ValueError(
                f"refresh {table} before switching its deduplication on or off"
            )

    def _rows(self, table: str, version: int) -> str:
        return f"{self.folder(table, version)}/rows"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
