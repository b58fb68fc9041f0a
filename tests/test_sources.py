"""Round-trip tests for tables in delimited files, a relational database and the catalog."""

import itertools
import os
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType
from tallyfall.schemas import PRICES, PRODUCT_YEAR
from tallyfall.sources.catalog import CatalogDatabase
from tallyfall.sources.delimited import read_delimited, write_delimited
from tallyfall.sources.files import HadoopFolder
from tallyfall.sources.literals import create_local_dataframe
from tests.datasets import to_dataframes
from tests.support import assert_same_rows, get_executed_plan


def test_delimited_round_trip_preserves_special_characters(spark, output):
    # Synthetic values: every short combination of characters that can break delimited parsing.
    special_chars = ["", " ", ",", '"', "\\", "\n", "\r", "\t", "\0", "#", "é", "﻿"]
    values = [
        *map("".join, itertools.product(special_chars, repeat=3)),
        None,
        "NULL",
        "\\N",
        "😀",
        "x" * 100_000,
    ]
    rows = [(value, number, value) for number, value in enumerate(values)] + [
        (None, None, None)
    ] * 2
    df = create_local_dataframe(spark, rows, "first string, number bigint, last string")
    write_delimited(df, output)
    assert_same_rows(
        read_delimited(spark, output, df.schema), [(*row, None) for row in rows]
    )


def test_read_delimited_raises_on_header_mismatch(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_delimited(
            spark, str(tmp_path), StructType.fromDDL("a int, b int")
        ).collect()


@pytest.fixture(scope="module")
def prices(spark):
    typical_rows = [
        (f"P{number}", 2018 + number % 4, "1.0000000001") for number in range(40)
    ]
    edge_case_rows = [
        (" p1 ", None, 0),
        (None, 9999, None),
        ("", -1, "99999.9999999999"),
        typical_rows[0],
    ]
    return to_dataframes(spark, {PRICES: typical_rows + edge_case_rows})[PRICES]


def test_identically_bucketed_catalog_tables_join_without_shuffle(
    spark, prices, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    spark.sql("CREATE DATABASE bucketed")
    database = CatalogDatabase(spark, "bucketed")
    for name in ("listed", "agreed"):
        database.create_table(name, prices, bucket_by=PRODUCT_YEAR, buckets=3)

    assert list(database) == ["agreed", "listed"]
    assert_same_rows(database["listed"], prices)
    assert "Exchange" not in get_executed_plan(
        database["listed"].join(database["agreed"], PRODUCT_YEAR)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        database.create_table("listed", prices)


def test_same_size_rewrite_of_partition_file_changes_stamp(spark, tmp_path):
    file = tmp_path / "table" / "year=2020" / "part"
    file.parent.mkdir(parents=True)
    file.write_text("old")
    os.utime(file, (86_400, 86_400))
    folder = HadoopFolder(spark, tmp_path)
    original_stamp = folder.stamp("table")
    assert folder.stamp("table") == original_stamp
    file.write_text("new")
    assert folder.stamp("table") != original_stamp
