"""Parquet input tables, each stored as a ``<name>.parquet`` file or folder."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from docledger.sources.folder import UNLIMITED_FILE_AGE
from docledger.sources.scratch import create_scratch_dir


@dataclass(frozen=True)
class Dataset:
    """A Parquet table identified by its ``folder`` and ``name``."""

    folder: str
    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return spark.read.parquet(f"{self.folder}/{self.name}.parquet")

    def stream(self, spark: SparkSession, portions: int = 1) -> DataFrame:
        """Read the table as a stream of approximately ``portions`` micro-batches.

        Micro-batches consist of whole files, so a table with too few files is split first.
        """
        df = self.read(spark)
        # The streaming file source only accepts a single file when given as a glob pattern.
        source_path = f"{self.folder}/{{{self.name}.parquet}}"
        if len(df.inputFiles()) < portions:
            source_path = f"{create_scratch_dir(spark)}/portions"
            num_files = portions * spark.sparkContext.defaultParallelism
            writer = df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / num_files)
            )
            writer.parquet(source_path)
            df = spark.read.schema(df.schema).parquet(source_path)
        files_per_batch = max(1, math.ceil(len(df.inputFiles()) / portions))
        reader = spark.readStream.schema(df.schema).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source_path)
