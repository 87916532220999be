"""Read a watched folder as rows of ``path``, ``modification_time``, ``length`` and ``content``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from docledger.sources.filesystem import FileSystem

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# By default, a stream ignores files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "3650000d"

# On a mounted folder, Hadoop looks for checksum sidecar files and fails on names with a colon.
_NO_CHECKSUM_CONF = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def read_folder(
    spark: SparkSession,
    folder: str,
    extensions: Iterable[str] | None = None,
    *,
    streaming: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read ``folder`` recursively, returning one row per file with a path relative to ``folder``.

    Only files that match ``extensions`` (case-insensitive) are opened. A stream emits each path
    once, regardless of its modification time or later changes to its contents.
    """
    root = FileSystem(spark, folder).qualified(folder).rstrip("/") + "/"
    options = {"recursiveFileLookup": "true", "ignoreMissingFiles": "true"}
    if root.startswith("file:"):
        options |= _NO_CHECKSUM_CONF
    if extensions is not None:
        options["pathGlobFilter"] = _case_insensitive_glob(extensions)
    if streaming:
        options["maxFileAge"] = UNLIMITED_FILE_AGE
        if files_per_batch:
            options["maxFilesPerTrigger"] = str(files_per_batch)
    reader = spark.readStream if streaming else spark.read
    files_df = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**options)
        .load(root)
    )
    return files_df.select(
        substr("path", lit(len(root) + 1)).alias("path"),
        col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )


def _case_insensitive_glob(extensions: Iterable[str]) -> str:
    patterns = ["".join(f"[{c.lower()}{c.upper()}]" for c in ext) for ext in extensions]
    return "*.{" + ",".join(patterns) + "}"
