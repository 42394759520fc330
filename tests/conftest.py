"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from fitloom.cli import SESSION_SETTINGS
from tests import awkward_tables
from tests.support import LARGE_TABLE_CONFIG

# Thousands of tiny jobs gain nothing from the optimising JIT, UI history or checksums on local checkpoint files.
TEST_SPARK_CONFIG = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC -Xms4g -XX:MetaspaceSize=512m"
        " -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
    ),
    "spark.sql.ui.retainedExecutions": "10",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        **SESSION_SETTINGS,
        **TEST_SPARK_CONFIG,
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = (
        SparkSession.builder.appName("fitloom-tests")
        .master("local[*]")
        .config(map=settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_overrides(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure) -> None:
    configure(LARGE_TABLE_CONFIG)


@pytest.fixture(scope="session")
def samples_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(samples_dir) -> str:
    """Return the directory of the sample tables at scale factor 0.01."""
    return os.path.join(samples_dir, "sf0.01")


@pytest.fixture(scope="session")
def large_sample(samples_dir) -> str:
    """Return the directory of the sample tables at scale factor 0.1."""
    return os.path.join(samples_dir, "sf0.1")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Write small edge-case tables, each split across several files, and return their directory."""
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    """Write empty tables and return their directory."""
    return awkward_tables.write(
        tmp_path_factory.mktemp("empty"), awkward_tables.build_empty_tables(), n_files=1
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_tables(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets. Edge cases run with many partitions."""
    if request.param == "awkward":
        request.getfixturevalue("many_partitions")
    return request.getfixturevalue(request.param)
