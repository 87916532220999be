"""Stream files from a mounted folder, with discovery, tracking and reads done on the executors.

With Spark's file source, the driver lists every file on each run and holds every path in memory.
This module tracks discovered paths in a Parquet table, the listing. New paths are found with an
anti-join against that table, and each of its Parquet files becomes one micro-batch.
"""

import itertools
import math
import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, timestamp_millis

from docledger.sources.filesystem import FileSystem
from docledger.sources.folder import UNLIMITED_FILE_AGE

_LOCAL_FILE_SCHEME = "file:"

# Paths are stored as binary because file names may not be valid UTF-8.
_LISTING_SCHEMA = "path binary"

_NAMES_PER_TASK = 20_000
_LISTING_BATCH_SIZE = 10_000
_BYTES_PER_TASK = 128 << 20
_BYTES_AT_ONCE = 4 << 20


def is_mounted(spark: SparkSession, folder: str) -> bool:
    """Return whether tasks can open the files in ``folder`` directly, without Hadoop."""
    return FileSystem(spark, folder).qualified(folder).startswith(_LOCAL_FILE_SCHEME)


def stream_from_listing(
    spark: SparkSession,
    folder: str,
    listing_path: str,
    extensions: Iterable[str],
    files_per_batch: int | None = None,
    excluded_df: DataFrame | None = None,
) -> DataFrame:
    """Append new paths in ``folder`` to the table at ``listing_path``, and stream the listed files.

    The schema matches ``read_folder``, and older files arrive in earlier batches. Hidden files,
    files that do not match ``extensions`` and paths in ``excluded_df`` are never opened. An
    interrupted run leaves only whole batches in the listing, and the next run rediscovers the rest.
    """
    local_path = (
        FileSystem(spark, folder).qualified(folder).removeprefix(_LOCAL_FILE_SCHEME)
    )
    root = f"{local_path.rstrip('/')}/".encode()
    storage = FileSystem(spark, listing_path)
    staging_dir = f"{listing_path}-{uuid.uuid4().hex}"
    storage.make_folder(listing_path)
    storage.make_folder(staging_dir)
    num_tasks = spark.sparkContext.defaultParallelism
    try:
        seen_df = spark.read.schema(_LISTING_SCHEMA).parquet(listing_path)
        if excluded_df is not None:
            seen_df = seen_df.union(excluded_df.select(excluded_df[0].cast("binary")))
        unseen_df = _find_paths(spark, root, extensions, staging_dir).join(
            seen_df, "path", "left_anti"
        )
        new_df = _stored(
            _with_file_status(unseen_df.repartition(num_tasks), root),
            f"{staging_dir}/new",
        )
        num_files, total_bytes = new_df.agg(count("*"), F.sum("length")).first()
        if num_files:
            batches = _split_into_batches(
                new_df,
                num_files,
                files_per_batch or num_files,
                f"{staging_dir}/batches",
            )
            for batch in batches:
                batch.select("path").coalesce(1).write.parquet(
                    listing_path, mode="append"
                )
            num_tasks = min(
                num_files,
                max(num_tasks, math.ceil(total_bytes / len(batches) / _BYTES_PER_TASK)),
            )
    finally:
        storage.remove_folder(staging_dir)
    reader = spark.readStream.schema(_LISTING_SCHEMA).options(
        maxFileAge=UNLIMITED_FILE_AGE, maxFilesPerTrigger=1
    )
    return _read_file_contents(
        reader.parquet(listing_path).repartition(num_tasks), root
    )


def _stored(df: DataFrame, path: str, **options: int) -> DataFrame:
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _find_paths(
    spark: SparkSession, root: bytes, extensions: Iterable[str], staging_dir: str
) -> DataFrame:
    """Recursively list the matching files under ``root`` on the executors.

    A task that reaches its entry limit returns its unvisited folders for redistribution.
    """
    suffixes = tuple(f".{extension.lower()}" for extension in extensions)

    def walk(folders: list[bytes]) -> Iterator[dict]:
        num_entries = 0
        for folder in folders:
            pending = [folder]
            while pending:
                parent = pending.pop()
                for entry in _scan_visible_entries(root, parent):
                    num_entries += 1
                    if entry.is_dir():
                        pending.append(parent + entry.name + b"/")
                    elif entry.is_file() and _decode_file_name(
                        entry.name
                    ).lower().endswith(suffixes):
                        yield {"path": parent + entry.name, "is_folder": False}
                if num_entries >= _NAMES_PER_TASK:
                    break
            yield from ({"path": path, "is_folder": True} for path in pending)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = walk(batch["path"].to_pylist())
            while chunk := list(itertools.islice(entries, _LISTING_BATCH_SIZE)):
                yield pa.RecordBatch.from_pylist(chunk)

    folders_df = spark.range(1, numPartitions=1).select(lit(b"").alias("path"))
    paths_df = folders_df.limit(0)
    for iteration in itertools.count():
        entries_df = folders_df.mapInArrow(
            list_entries, f"{_LISTING_SCHEMA}, is_folder boolean"
        )
        entries_df = _stored(entries_df, f"{staging_dir}/found-{iteration}")
        paths_df = paths_df.union(entries_df.filter("NOT is_folder").select("path"))
        folders_df = entries_df.filter("is_folder").select("path")
        if folders_df.isEmpty():
            return paths_df
        folders_df = folders_df.repartition(spark.sparkContext.defaultParallelism)


def _scan_visible_entries(root: bytes, parent: bytes) -> Iterator[os.DirEntry]:
    """Yield non-hidden entries. Subfolders deleted mid-scan are skipped; ``root`` must exist."""
    try:
        with os.scandir(root + parent) as entries:
            yield from (
                entry for entry in entries if not entry.name.startswith((b"_", b"."))
            )
    except FileNotFoundError:
        if not parent:
            raise


def _with_file_status(paths_df: DataFrame, root: bytes) -> DataFrame:
    def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path in batch["path"].to_pylist():
                with suppress(FileNotFoundError):
                    status = os.stat(root + path)
                    rows.append(
                        {
                            "path": path,
                            "millis": _mtime_millis(status),
                            "length": status.st_size,
                        }
                    )
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return paths_df.mapInArrow(
        stat_files, f"{_LISTING_SCHEMA}, millis long, length long"
    )


def _split_into_batches(
    df: DataFrame, num_files: int, batch_size: int, path: str
) -> list[DataFrame]:
    """Split ``num_files`` files into batches of at most ``batch_size``, oldest first."""
    if num_files <= batch_size:
        return [df]
    order = ["millis", "path"]
    sorted_df = df.repartitionByRange(
        math.ceil(num_files / batch_size), *order
    ).sortWithinPartitions(order)
    staged_df = _stored(sorted_df, path, maxRecordsPerFile=batch_size)
    part_files = sorted(FileSystem(df.sparkSession, path).entries(path, "part-"))
    reader = df.sparkSession.read.schema(staged_df.schema)
    return [reader.parquet(f"{path}/{name}") for name in part_files]


def _read_file_contents(paths_df: DataFrame, root: bytes) -> DataFrame:
    """Read the contents of each file, skipping files deleted since they were listed."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with suppress(FileNotFoundError), open(
                root + path, "rb", buffering=0
            ) as file:
                mtime_millis, content = (
                    _mtime_millis(os.fstat(file.fileno())),
                    file.read(),
                )
                rows.append(
                    {
                        "path": _decode_file_name(path),
                        "millis": mtime_millis,
                        "content": content,
                    }
                )
                buffered_bytes += len(path) + len(content)
            if buffered_bytes >= _BYTES_AT_ONCE:
                yield pa.RecordBatch.from_pylist(rows)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    return paths_df.mapInArrow(
        read_files, "path string, millis long, content binary"
    ).select(
        "path",
        timestamp_millis("millis").alias("modification_time"),
        octet_length("content").cast("long").alias("length"),
        "content",
    )


def _decode_file_name(name: bytes) -> str:
    return name.decode(errors="backslashreplace")


def _mtime_millis(status: os.stat_result) -> int:
    return status.st_mtime_ns // 1_000_000
