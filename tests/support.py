"""Test helpers for comparing query results with reference SQL and with each other."""

import datetime
import json
import math
import tempfile
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyfall.schemas import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Collect the rows as tuples, sorted by a key that tolerates floating-point error."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return sorted(map(tuple, result), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    rounded_floats = [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]
    return exact_values, rounded_floats, [value is None for value in row]


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for left, right in zip(actual, expected, strict=True):
        assert all(
            _values_equal(*pair) for pair in zip(left, right, strict=True)
        ), f"{left} differs from {right}"


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that the result matches the SQL statement's column names, types and rows."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, sql)
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} are not {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} are not {expected.schema.types}"
    assert_same_rows(actual, expected)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of rows ``read``, ``shuffled`` and ``written``, populated from the event log on exit."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    row_counts = Counter()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir),
            conf,
            context.hadoopConfiguration(),
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield row_counts
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "events").read_text(encoding="utf-8").splitlines():
            if metrics := json.loads(line).get("Task Metrics"):
                row_counts["read"] += metrics["Input Metrics"]["Records Read"]
                row_counts["shuffled"] += metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                row_counts["written"] += metrics["Output Metrics"]["Records Written"]
                row_counts |= Counter(
                    {
                        "most shuffled to one task": metrics["Shuffle Read Metrics"][
                            "Total Records Read"
                        ]
                    }
                )


def parse_date(text: str) -> datetime.date:
    """Parse ``YYYY-MM-DD`` as a date, or ``YYYY-MM`` as the first day of that month."""
    return datetime.date.fromisoformat(text if text.count("-") == 2 else f"{text}-01")
