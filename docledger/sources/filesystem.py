"""File system operations for any storage Spark can access: local, HDFS or an object store."""

from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


class FileSystem:
    """Wraps the Hadoop file system for ``root``. Handles metadata only, never file contents."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path with its scheme, as Spark's file sources report it."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_marked(self, folder: str) -> bool:
        """Return whether :func:`write_with_success_marker` finished writing ``folder``."""
        return self.exists(f"{folder}/{SUCCESS_MARKER}")

    def entries(self, folder: str, prefix: str = "") -> dict[str, float]:
        """Map each name in ``folder`` that starts with ``prefix`` to its modification time.

        Times are in seconds, on the storage system's clock. A missing folder is treated as empty.
        """
        if not self.exists(folder):
            return {}
        status_array = self._hadoop.listStatus(self._path(folder))
        statuses = (status_array[index] for index in range(len(status_array)))
        return {
            name: status.getModificationTime() / 1000
            for status in statuses
            if (name := status.getPath().getName()).startswith(prefix)
        }

    def make_folder(self, path: str) -> None:
        if not self._hadoop.mkdirs(self._path(path)):
            raise OSError(f"cannot create the folder {path}")

    def touch(self, path: str) -> None:
        """Write an empty file."""
        self._hadoop.create(self._path(path), True).close()

    def remove_file(self, path: str) -> None:
        self._hadoop.delete(self._path(path), False)

    def remove_folder(self, folder: str) -> None:
        self._hadoop.delete(self._path(folder), True)

    def remove_at_exit(self, folder: str) -> None:
        """Register the folder for deletion when the application exits."""
        self._hadoop.deleteOnExit(self._path(folder))


def task_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified ``uri`` to a PyArrow file system and path, for use in tasks."""
    if urlsplit(uri).scheme == "file":
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def write_with_success_marker(df: DataFrame, folder: str, **options: str) -> None:
    """Write ``df`` to ``folder`` as Parquet, adding ``_SUCCESS`` once all files are committed."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(folder, **options)
