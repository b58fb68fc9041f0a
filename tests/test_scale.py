"""Query plans at scale: broadcasts disabled, skewed keys split, and filters pushed down."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyfall.cli import commands
from tallyfall.operators.joins import cluster_by, join_summary
from tallyfall.operators.lookups import LOOKUPS
from tallyfall.plans.categories import profit_share_ranking, revenue_by_category
from tallyfall.plans.pnl import gross_to_net_bridge, sales_pnl
from tallyfall.schemas import (
    CUSTOMERS,
    FREIGHT,
    POST_INVOICE,
    PRE_INVOICE,
    PRICES,
    PRODUCTS,
    SALES,
)
from tests.datasets import (
    EXAMPLE,
    to_dataframes,
    generate_dirty_rows,
    write_parquet_tables,
)
from tests.support import get_executed_plan


@pytest.fixture(autouse=True)
def as_if_large(configure):
    """Lower the size thresholds so Spark plans the test tables as if they were terabyte-scale."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory):
    """Write dirty, skewed tables: one customer has most sales, half of them for one product and month."""
    rows = generate_dirty_rows(seed=3)
    skewed_sales = [
        ("2021-03", product, 1, units)
        for units in range(6_000)
        for product in ("P1", f"rare{units}")
    ]
    deductions = [
        (*sale[:3], "0.1", "0.05") for sale in skewed_sales if sale[1] != "P1"
    ]
    rows |= {
        SALES: rows[SALES] + skewed_sales,
        POST_INVOICE: rows[POST_INVOICE] + deductions,
    }
    return write_parquet_tables(
        tmp_path_factory.mktemp("lopsided"), rows, rows_per_group=1_000
    )


def test_validation_reports_first_failed_customer_lookup(spark, output):
    keys = [("2021-01", "P1", customer) for customer in (*range(1, 9), None)]
    rows = {
        SALES: [(*key, 1) for key in keys],
        # Customer 8's two distinct rows conflict even though their rates have the same sum.
        POST_INVOICE: [(*key, 0.1, 0.2) for key in keys * 2] + [(*keys[7], 0.2, 0.1)],
        PRE_INVOICE: [(customer, 2021, 0.1) for customer in (1, 3, 4, 5, 6, 7, 8, None)]
        + [(3, 2021, 0.2)],
        CUSTOMERS: [
            (1, "North"),
            (2, "North"),
            (4, None),
            (5, "North"),
            (5, "South"),
            (6, "East"),
            (7, "South"),
        ],
        FREIGHT: [*EXAMPLE[FREIGHT], ("South", 2021, 0.01, 0.04)],
    }
    result = commands()["validated_sales_pnl"](
        spark, to_dataframes(spark, EXAMPLE | rows), output
    )
    assert {
        row.customer_code: (row.status, row.failed_lookup) for row in result.collect()
    } == {
        1: ("ok", None),
        2: ("missing", PRE_INVOICE),
        3: ("conflict", PRE_INVOICE),
        4: ("missing", CUSTOMERS),
        5: ("conflict", CUSTOMERS),
        6: ("missing", FREIGHT),
        7: ("conflict", FREIGHT),
        8: ("conflict", POST_INVOICE),
        None: ("incomplete_row", None),
    }


def test_duplicate_keys_are_counted_without_join_fanout(spark):
    # 1,000 duplicates in each of five tables would join to 10^15 waterfall rows.
    duplicates = {
        name: EXAMPLE[name][:1] * 1_000
        for name in (POST_INVOICE, PRE_INVOICE, CUSTOMERS)
    }
    rows = (
        EXAMPLE
        | duplicates
        | {
            SALES: [("2020-08", "P1", 1, 1)] * 1_000,
            PRICES: [("P1", 2020, "0.1")] * 1_000,
        }
    )
    bridge = gross_to_net_bridge(spark, to_dataframes(spark, rows)).first()
    assert (bridge.pnl_rows, bridge.gross_sales, bridge.post_invoice_discounts) == (
        10**15,
        1e14,
        1.5e13,
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_large_sums_are_correct_or_raise_on_overflow(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})

    def compute_revenue_millions(products: int, copies: int) -> float:
        codes = [f"P{number}" for number in range(products)]
        rows = {
            SALES: [("2020-08", code, 1, 2 * 10**9) for code in codes],
            PRICES: [(code, 2020, 60_000) for code in codes],
            PRODUCTS: [(code, "Alpha") for code in codes],
            CUSTOMERS: [(1, "North")] * copies,
        }
        return (
            revenue_by_category(spark, to_dataframes(spark, rows))
            .first()
            .gross_sales_millions
        )

    assert compute_revenue_millions(products=1, copies=1_000) == 1.2e11
    assert compute_revenue_millions(products=100, copies=1_000) == pytest.approx(
        1.2e13, rel=1e-12
    )
    with pytest.raises(PySparkException, match="too large|cannot be represented"):
        compute_revenue_millions(products=1, copies=10_000)


def test_join_summary_splits_skewed_key(spark):
    key = F.when(F.col("id") < 8_000, 0).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(0, 9_000, numPartitions=6).select(key, "id")
    summary_df = spark.range(100).groupBy(F.floor(F.col("id") / 2).alias("key")).count()
    assert "skew=true" not in get_executed_plan(
        skewed_df.join(summary_df, ["key"], "left")
    )
    assert "skew=true" in get_executed_plan(
        join_summary(skewed_df, summary_df, ["key"])
    )


def test_cluster_by_spreads_skewed_key_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(0, 8_000, numPartitions=16).select(
        F.greatest("id", F.lit(6_000)).alias("key")
    )
    partition_sizes_df = (
        cluster_by(skewed_df, "key").groupBy(F.spark_partition_id()).count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) <= 2_000


def find_file_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


def test_waterfall_scans_sales_once_and_joins_prices_and_costs_in_one_shuffle(
    spark, messy, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    result = sales_pnl(spark, messy)
    plan = spark._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )
    assert (
        len(re.findall(r"\) Exchange\nInput .*sold_quantity", plan)) == len(LOOKUPS) - 1
    )
    assert [
        len(find_file_scans(get_executed_plan(df), SALES))
        for df in (result, revenue_by_category(spark, messy))
    ] == [1, 1]


def test_revenue_prunes_description_and_rate_columns(spark, messy):
    plan = get_executed_plan(revenue_by_category(spark, messy))
    assert find_file_scans(plan, SALES) and not any(
        "customer_name" in scan for scan in find_file_scans(plan, SALES)
    )
    assert "discounts_pct" not in plan


def test_fiscal_year_filter_is_pushed_down_to_both_fact_tables(spark, messy):
    plan = get_executed_plan(profit_share_ranking(spark, messy, fiscal_year=2021))
    for table in (SALES, POST_INVOICE):
        assert find_file_scans(plan, table)
        assert all(
            "GreaterThanOrEqual(date,2020-09-01)" in scan
            for scan in find_file_scans(plan, table)
        )
