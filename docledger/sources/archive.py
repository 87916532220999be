"""Extract files archived in a table into a folder."""

import os
import posixpath
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_micros

from docledger.sources.filesystem import FileSystem, task_file_system

_MAX_CACHED_FOLDERS = 10_000


def unpack_files(files_df: DataFrame, folder: str) -> None:
    """Write each row of ``files_df`` to its ``path`` under ``folder``, overwriting existing files.

    Writes run on the executors, so ``folder`` must be on shared storage. Paths with a ``..``
    segment are skipped to prevent path traversal. ``modification_time`` is restored on mounted file
    systems; HDFS and object stores use the write time instead.
    """
    storage = FileSystem(files_df.sparkSession, folder)
    storage.make_folder(folder)
    target_uri = storage.qualified(folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target_fs, root = task_file_system(target_uri)
        make_folder = lru_cache(_MAX_CACHED_FOLDERS)(target_fs.create_dir)
        # Write to a hidden temp file first, so that a running job never ingests a partial file.
        temp_name = f".{uuid.uuid4().hex}"
        for batch in batches:
            for relative_path, content, mtime_micros in zip(
                *batch.to_pydict().values()
            ):
                path = f"{root}/{relative_path}"
                parent = posixpath.dirname(path)
                make_folder(parent)
                if isinstance(target_fs, fs.LocalFileSystem):
                    _write_mounted(f"{parent}/{temp_name}", path, content, mtime_micros)
                else:
                    _write_remote(target_fs, f"{parent}/{temp_name}", path, content)
        return iter(())

    safe_df = files_df.filter(~col("path").rlike(r"(^|/)\.\.(/|$)"))
    df = safe_df.select(
        "path", "content", unix_micros("modification_time").alias("micros")
    )
    df.mapInArrow(write_files, "path string").write.format("noop").mode("append").save()


def _write_mounted(
    temp_path: str, path: str, content: bytes, mtime_micros: int
) -> None:
    with open(temp_path.encode(), "wb") as file:
        file.write(content)
    os.utime(file.name, ns=(mtime_micros * 1000, mtime_micros * 1000))
    os.replace(file.name, path.encode())


def _write_remote(
    target_fs: fs.FileSystem, temp_path: str, path: str, content: bytes
) -> None:
    with target_fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    target_fs.move(temp_path, path)
