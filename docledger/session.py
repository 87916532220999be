"""Spark session builders: a preconfigured CLI session and isolated per-job sessions."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_JOIN_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Skew is measured in compressed bytes, and rows that share a hot key compress very well.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Documents are far larger in memory than on disk. Raise the estimate to avoid broadcasts.
    "spark.sql.sources.fileCompressionFactor": "10",
    # For the same reason, even a few megabytes of documents are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": str(256 << 10),
}

_APPLICATION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs reuse the same plans across runs, and generated code is only fast after JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column costs more than planning most of these jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_STREAM_DEFAULTS = _JOIN_DEFAULTS | {
    # Documents can arrive arbitrarily late, so state never expires and must be kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Lets successive streams share compiled code and Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, respecting the master and SQL settings from ``spark-submit``."""
    builder = SparkSession.builder.appName("docledger").config(
        map={**_APPLICATION_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    explicit_conf = spark.conf.getAll
    for key, value in {**_JOIN_DEFAULTS, "spark.sql.session.timeZone": "UTC"}.items():
        if key not in explicit_conf:
            spark.conf.set(key, value)
    return spark


def build_stream_session(
    spark: SparkSession, defaults: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a copy of ``spark`` tuned for streaming, leaving the caller's session unchanged.

    The caller's explicit settings take precedence over both the tuning and ``defaults``.
    """
    get_tuning = _single_machine_tuning if is_local(spark) else _cluster_tuning
    tuning_conf = _STREAM_DEFAULTS | get_tuning(spark)
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**tuning_conf, **(defaults or {}), **spark.conf.getAll}.items():
        if inherited_conf.get(key) != value:
            # Application-level configs cannot be set at runtime, and already apply to the copy.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    return session


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def _cluster_tuning(spark: SparkSession) -> dict[str, str]:
    # Even an idle run lists the files of its last batch again, by default in up to 10,000 tasks.
    num_tasks = max(4 * spark.sparkContext.defaultParallelism, 64)
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)}


def _single_machine_tuning(spark: SparkSession) -> dict[str, str]:
    num_cores = str(spark.sparkContext.defaultParallelism)
    return {
        # A stateful stream keeps its initial partition count, and 200 is too many for one machine.
        "spark.sql.shuffle.partitions": num_cores,
        # Listing a batch of n files would otherwise launch n tasks.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores,
        # On a local disk, the default manager spawns shell commands for every file rename.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing."
            "FileSystemBasedCheckpointFileManager"
        ),
    }
