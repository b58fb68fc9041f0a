"""Tests for generic DataFrame operators, using NumPy and pandas as reference implementations."""

import datetime
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfall.operators.cleaning import cast_to_schema, find_schema_errors
from tallyfall.operators.profiling import ValueProfiler
from tallyfall.operators.ranking import with_running_totals
from tallyfall.operators.statistics import correlation_matrix, summarise_distribution
from tallyfall.sources.literals import create_local_dataframe
from tests.support import assert_same_rows


@pytest.fixture
def many_slices(configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )


def test_running_totals_accumulate_across_partitions(spark, many_slices):
    rows = [
        ("large" if position % 10 else "small", position, position % 7 - 2)
        for position in range(300)
    ]
    expected = pd.DataFrame(rows, columns=["g", "place", "amount"])
    amounts = expected.groupby("g").amount
    expected = expected.assign(running=amounts.cumsum(), total=amounts.transform("sum"))

    df = create_local_dataframe(spark, rows[::-1], "g string, place int, amount int")
    actual_df = with_running_totals(df, ["g"], ["place"], {"amount": F.col("amount")})
    assert_same_rows(
        actual_df.select(*df.columns, "running_amount", "total_amount"),
        expected.itertuples(index=False),
    )


def test_distribution_matches_numpy(spark, many_slices):
    rng = random.Random(1)
    random_rows = [
        ("spread", rng.randrange(60) / 10, rng.randint(1, 3)) for _ in range(200)
    ]
    rows = [
        *random_rows,
        ("spread", None, 5),
        ("single", 2.5, 1),
        ("flat", 0.1, 3),
        (None, 1.0, 1),
    ]
    values = np.repeat(
        [value for _, value, _ in random_rows],
        [frequency for _, _, frequency in random_rows],
    )

    df = create_local_dataframe(spark, rows, "g string, value double, copies int")
    assert_same_rows(
        summarise_distribution(
            df, ["g"], "value", {"p37": 0.37, "median": 0.5}, F.col("copies")
        ),
        [
            (
                "spread",
                len(values),
                *np.quantile(values, [0, 0.37, 0.5, 1]),
                values.std(ddof=1),
            ),
            ("single", 1, 2.5, 2.5, 2.5, 2.5, None),
            ("flat", 3, 0.1, 0.1, 0.1, 0.1, 0.0),
        ],
    )


def test_correlations_use_pairwise_complete_rows(spark):
    rng = random.Random(2)

    def inject_missing(value):
        return rng.choice([value] * 6 + [None, float("nan")])

    rows = [
        (
            inject_missing(1e6 + x),
            inject_missing(x * x + rng.gauss(0, 900)),
            inject_missing(0.1),
            None,
        )
        for x in range(100)
    ]
    columns = ["far", "curved", "constant", "absent"]
    pdf = pd.DataFrame(rows, columns=columns, dtype=float)
    correlations = pdf[columns[:2]].corr()
    expected = [
        (
            a,
            b,
            int((pdf[a].notna() & pdf[b].notna()).sum()),
            correlations[a][b] if {a, b} <= set(correlations) else None,
        )
        for a in columns
        for b in columns
    ]
    df = create_local_dataframe(
        spark, rows, ", ".join(f"{name} double" for name in columns)
    ).repartition(3)
    assert_same_rows(correlation_matrix(df, columns), expected)


def test_profiler_handles_arbitrary_schemas_and_empty_tables(spark):
    rows = [(9.5, True, datetime.date(2020, 1, 31)), (10.5, True, None)]
    tables = {
        "odd": create_local_dataframe(
            spark, rows, "`unit.price` double, flag boolean, seen date"
        )
    }
    tables["empty"] = create_local_dataframe(spark, [], "note string")
    assert_same_rows(
        ValueProfiler(tables)
        .summary()
        .select("column_name", "row_count", "distinct_count", "min_value", "max_value"),
        [
            ("unit.price", 2, 2, "9.5", "10.5"),
            ("flag", 2, 1, "true", "true"),
            ("seen", 2, 1, "2020-01-31", "2020-01-31"),
            ("note", 0, 0, None, None),
        ],
    )


def test_cast_to_schema_matches_columns_by_name_and_converts_nan_to_null(spark):
    df = create_local_dataframe(
        spark, [("x", float("nan"), 7)], "extra string, price double, units bigint"
    )
    actual_df = cast_to_schema(
        df, StructType.fromDDL("units smallint, price decimal(15,10)")
    )
    assert actual_df.dtypes == [
        ("units", "smallint"),
        ("price", "decimal(15,10)"),
        ("extra", "string"),
    ]
    assert_same_rows(actual_df, [(7, None, "x")])


def test_cast_to_schema_raises_on_overflow(spark, configure):
    configure({"spark.sql.ansi.enabled": "false"})
    with pytest.raises(
        SparkRuntimeException, match="units does not fit smallint: 40000"
    ):
        cast_to_schema(
            create_local_dataframe(spark, [(40_000,)], "units int"),
            StructType.fromDDL("units smallint"),
        ).collect()


def test_find_schema_errors_reports_missing_columns_and_type_mismatches(spark):
    actual = StructType.fromDDL("a bigint, b double")
    declared = StructType.fromDDL("a int, b int, c date")
    assert find_schema_errors(actual, declared) == [
        "column b is double, not int",
        "column c is missing",
    ]
