"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from docledger.session import is_local
from docledger.sources.filesystem import FileSystem


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    In local mode, a temporary folder is used if the setting is missing. On a cluster the setting
    is required, since no local folder is visible to all executors.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="docledger-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty folder in shared scratch space, deleted when the application exits."""
    folder = f"{get_scratch_root(spark)}/scratch-{uuid.uuid4().hex}"
    storage = FileSystem(spark, folder)
    storage.make_folder(folder)
    storage.remove_at_exit(folder)
    return folder


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` so that multiple plan branches can read it without recomputation."""
    get_scratch_root(frame.sparkSession)
    return frame.checkpoint()


def scratch_table(frame: DataFrame) -> DataFrame:
    """Write ``frame`` as Parquet and read it back, giving later plans accurate size statistics.

    A checkpoint inherits the size estimate of its source plan, and in iterative joins that estimate
    compounds until query planning stalls.
    """
    spark = frame.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def partitioned_scratch_table(frame: DataFrame, *partition_cols: str) -> DataFrame:
    """Create a :func:`scratch_table` partitioned by ``partition_cols``, for partition pruning."""
    spark = frame.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    frame.write.partitionBy(*partition_cols).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
