"""Tests for jobs that publish to a catalog database."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyfall.errors import ReconciliationError, SchemaError
from tallyfall.jobs import catalog
from tallyfall.jobs.catalog import customer_ledger, publish_database, replace_tables
from tallyfall.schemas import (
    FORECASTS,
    FREIGHT,
    POST_INVOICE,
    PRICES,
    RAW_TABLES,
    SALE_KEY,
    SALES,
)
from tallyfall.sources.catalog import CatalogDatabase
from tests.datasets import EXAMPLE, to_dataframes
from tests.support import assert_same_rows, get_executed_plan


@pytest.fixture
def database(spark):
    """Create a database with one existing target table and one unrelated table."""
    db = CatalogDatabase.ensure(spark)
    for name in (PRICES, "notes"):
        spark.range(3).write.saveAsTable(f"{db.name}.{name}")
    return db


def test_publish_replaces_only_target_tables_and_is_idempotent(spark, database):
    tables = to_dataframes(
        spark, EXAMPLE | {PRICES: EXAMPLE[PRICES] + [(None, None, None)] * 2}
    )
    first_run = {
        row.table_name: row[1:]
        for row in publish_database(spark, tables, database.name).collect()
    }
    assert first_run[PRICES] == (
        "replaced",
        "product_code|fiscal_year|gross_price",
        "string|int|decimal(15,10)",
        8,
        7,
    )
    assert (first_run["notes"], first_run[SALES][0]) == (
        ("kept", "id", "bigint", 3, 3),
        "created",
    )

    second_run = {
        row.table_name: row[1:]
        for row in publish_database(spark, tables, database.name).collect()
    }
    assert second_run == first_run | {
        name: ("replaced", *first_run[name][1:]) for name in RAW_TABLES
    }
    query = f"SELECT sum(sold_quantity) FROM {database.name}.{SALES} WHERE fiscal_year = 2020"
    assert spark.sql(query).first()[0] == 1_100


def test_missing_source_or_count_mismatch_leaves_tables_unchanged(
    spark, example, database, monkeypatch
):
    def fail_reconciliation(*args):
        raise ReconciliationError

    with pytest.raises(SchemaError, match=FREIGHT):
        publish_database(
            spark,
            {name: table for name, table in example.items() if name != FREIGHT},
            database.name,
        )
    monkeypatch.setattr(catalog, "reconcile_counts", fail_reconciliation)
    with pytest.raises(ReconciliationError):
        replace_tables(spark, database, {PRICES: example[PRICES]})
    assert {name: table.columns for name, table in database.items()} == {
        PRICES: ["id"],
        "notes": ["id"],
    }


def test_ledger_counts_joined_pairs_and_uses_bucketing_and_partition_pruning(
    spark, database, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    rows = {
        SALES: [
            ("2020-08", "A", 7, 10),
            ("2020-08", "A", 7, None),
            ("2020-08", None, 7, 1),
            (None, "A", 7, 1),
        ],
        POST_INVOICE: [
            ("2020-08", "A", " 07", 0.1, 0.05),
            ("2020-08", "A", 7, 0.1, None),
            ("2020-08", None, 7, 1, 1),
        ],
        FORECASTS: [("2020-09", None, 7, None), ("2020-09", "A", None, 1)],
    }
    customer_ledger(spark, to_dataframes(spark, EXAMPLE), database.name)
    summary_df = customer_ledger(spark, to_dataframes(spark, rows), database.name)
    assert_same_rows(
        summary_df,
        [(7, 2020, 3, 0, 3, 4, 1, Decimal("1.5")), (7, 2021, 0, 1, 0, 0, 0, 0)],
    )
    assert "Exchange" not in get_executed_plan(
        database[SALES].join(database[POST_INVOICE], SALE_KEY)
    )
    assert not re.search(
        r"Exchange hashpartitioning\([^)]*product_code", get_executed_plan(summary_df)
    )
    lookup_plan = get_executed_plan(
        database[SALES].where("customer_code = 7 AND fiscal_year = 2020")
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*= 2020.*PushedFilters: \[[^]]*EqualTo\(customer_code,7\)",
        lookup_plan,
    )


@pytest.mark.parametrize("largest", [SALES, POST_INVOICE])
def test_ledger_scales_bucket_count_to_limit_bucket_size(
    spark, database, monkeypatch, largest
):
    monkeypatch.setattr(catalog, "_BUCKET_ROWS", 100, raising=False)
    keys = [("2020-08", f"P{i}", 7) for i in range(1_500)]
    rows = {SALES: keys[:1], FORECASTS: keys[:1], POST_INVOICE: keys[:1], largest: keys}
    sales_count = len(rows[SALES])
    deduction_count = len(rows[POST_INVOICE])
    summary_df = customer_ledger(spark, to_dataframes(spark, rows), database.name)
    assert_same_rows(
        summary_df, [(7, 2020, sales_count, 1, deduction_count, 1, sales_count - 1, 0)]
    )
    partition_ids_df = (
        database[largest]
        .select(*SALE_KEY)
        .distinct()
        .select(F.spark_partition_id().alias("task"))
    )
    assert (
        max(count for _, count in partition_ids_df.groupBy("task").count().collect())
        < 150
    )
