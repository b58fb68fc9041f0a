"""Shared Spark session and dataset fixtures."""

import os

import pytest

from tallyfall.session import build_session
from tests.datasets import (
    EXAMPLE,
    to_dataframes,
    generate_dirty_rows,
    write_parquet_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone far from UTC to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The remaining settings reduce the overhead of many tiny queries and writes, and disable Derby's log file.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
            " -Dderby.stream.error.method=java.io.OutputStream.nullOutputStream"
        ),
    }
    # Allow one retry per task, since a cluster would also retry failed tasks.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples():
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_sample(samples):
    """Return the path to a dataset with a few thousand realistic sales."""
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def large_sample(samples):
    """Return the path to a realistic sales dataset that is large enough to test estimates."""
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """Return the path to a small dataset with many nulls, duplicates and ties."""
    return write_parquet_tables(
        tmp_path_factory.mktemp("messy"), generate_dirty_rows(seed=1)
    )


@pytest.fixture(scope="session")
def example(spark):
    """Return a dataset of ten sales whose waterfall can be checked by hand."""
    return to_dataframes(spark, EXAMPLE)


@pytest.fixture
def output(tmp_path):
    """Return a temporary path for a table store."""
    return str(tmp_path / "store")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings, and restore them after the test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
