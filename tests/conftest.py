"""Shared fixtures, including a small Spark session configured to expose cluster-only bugs."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from docledger.session import build_session
from tests.builders import write_extracted
from tests.comparison import format_sorted_rows
from tests.crowded import write_dense_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.debug.maxToStringFields": "200",
            "spark.sql.maxMetadataStringLength": "2000",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = spark.conf.getAll
    overridden_keys = set()

    def set_conf(settings: dict[str, str]) -> None:
        overridden_keys.update(settings)
        for key, value in settings.items():
            spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        if key in original_conf:
            spark.conf.set(key, original_conf[key])
        else:
            spark.conf.unset(key)


@pytest.fixture
def scattered(configure) -> None:
    """Disable partition coalescing and automatic broadcast joins to simulate large inputs."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def crowded_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("crowded")
    write_dense_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def report(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Callable:
    """Return a helper that runs a query on extracted rows and formats ``columns`` as text lines."""

    def run_query(query: Callable, rows: list[dict], columns: str) -> list[str]:
        data_dir = tmp_path_factory.mktemp("worked")
        write_extracted(data_dir / "extracted_documents.parquet", *rows)
        return format_sorted_rows(query(spark, str(data_dir)).select(columns.split()))

    return run_query
