"""Jobs that publish tables to a catalog database, where they can be queried by name in plain SQL."""

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfall.functions import each
from tallyfall.functions.money import multiply, sum_of_ticks, to_scaled_integer
from tallyfall.functions.numbers import or_zero, total
from tallyfall.functions.predicates import all_not_null
from tallyfall.jobs.ingest import checked_sources
from tallyfall.operators.cleaning import (
    drop_dimension_columns,
    with_fiscal_year,
    cast_customer_code,
)
from tallyfall.operators.dataset import consolidate_tables, get_partition_columns
from tallyfall.operators.joins import union_all
from tallyfall.operators.reconciliation import count_rows, reconcile_counts
from tallyfall.operators.waterfall import open_raw_tables
from tallyfall.schemas import (
    CUSTOMER_YEAR,
    FORECASTS,
    MONTHLY_TABLES,
    POST_INVOICE,
    SALES,
)
from tallyfall.session import map_concurrently
from tallyfall.sources import PathOrTables
from tallyfall.sources.base import Tables
from tallyfall.sources.catalog import CatalogDatabase
from tallyfall.sources.literals import create_local_dataframe

# Bucket by the full key to avoid skew from large customers. Each bucket is sorted by customer first.
_LEDGER_KEY = ["customer_code", "product_code", "date"]
# One task aggregates and joins an entire bucket. Its memory use scales with row count, not compressed file size.
_BUCKET_ROWS = 500_000
_MIN_BUCKETS = 4


def publish_database(
    spark: SparkSession,
    data: PathOrTables,
    database: str | None = None,
    finance_data: PathOrTables | None = None,
) -> DataFrame:
    """Publish the ten consolidated tables to a catalog database, replacing existing tables with the same names.

    Returns one row per table in the resulting database, with its outcome (``created``, ``replaced`` or ``kept``),
    its column names and types, and its total and distinct row counts.
    """
    tables = consolidate_tables(checked_sources(spark, data, finance_data))
    target = CatalogDatabase.ensure(spark, database)
    existing_tables = set(target)
    replace_tables(spark, target, tables)

    metadata_rows, count_dfs = [], []
    for name, df in target.items():
        outcome = (
            "kept"
            if name not in tables
            else "replaced" if name in existing_tables else "created"
        )
        metadata_rows.append(
            (name, outcome, *map("|".join, zip(*df.dtypes, strict=True)))
        )
        distinct_df = (
            df.select(F.struct("*").alias("row"))
            .groupBy("row")
            .agg(F.count("*").alias("copies"))
        )
        count_exprs = total("copies").alias("row_count"), F.count("*").alias(
            "distinct_rows"
        )
        count_dfs.append(distinct_df.agg(F.lit(name).alias("table_name"), *count_exprs))
    schema = "table_name string, outcome string, column_list string, type_list string"
    return create_local_dataframe(spark, metadata_rows, schema).join(
        union_all(count_dfs), "table_name"
    )


def replace_tables(
    spark: SparkSession,
    target: CatalogDatabase,
    tables: Tables,
    bucket_by: Sequence[str] = (),
    buckets: int = 1,
) -> None:
    """Write to staging tables, then rename them to their final names only after all row counts reconcile."""
    staging_names = {name: f"{name}_{uuid.uuid4().hex[:8]}" for name in tables}
    partition_cols = get_partition_columns(tables)

    def write_staging_table(name: str) -> None:
        target.create_table(
            staging_names[name],
            tables[name],
            bucket_by,
            buckets,
            partition_cols.get(name),
        )

    try:
        map_concurrently(spark, write_staging_table, tables)
        reconcile_counts(tables, {name: target[staging_names[name]] for name in tables})
        for name in tables:
            target.rename_over(staging_names[name], name)
    finally:
        for name in set(staging_names.values()) & set(target):
            target.drop(name)


def customer_ledger(
    spark: SparkSession, data: PathOrTables, database: str | None = None
) -> DataFrame:
    """Write sales, forecasts and post-invoice deductions for customer lookups, and summarise by customer and year.

    The tables are partitioned by fiscal year and sorted by customer for partition pruning and data skipping. They
    are bucketed identically, so sales join to deductions without a shuffle. The bucket count grows with table size
    to keep buckets small.
    """
    source = open_raw_tables(spark, data)
    tables = {
        name: with_fiscal_year(cast_customer_code(drop_dimension_columns(source[name])))
        for name in MONTHLY_TABLES
    }
    desired_buckets = max(
        math.ceil(max(count_rows(tables).values()) / _BUCKET_ROWS), _MIN_BUCKETS
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    target = CatalogDatabase.ensure(spark, database)
    replace_tables(
        spark, target, tables, _LEDGER_KEY, min(desired_buckets, max_buckets)
    )
    return ledger_summary(target)


def ledger_summary(ledger: Tables) -> DataFrame:
    """Summarise row counts, matched sale-deduction pairs and deducted units by customer and fiscal year.

    Both sides are pre-aggregated by the join key, so duplicate keys are counted without causing join fan-out.
    """
    sales_df, forecasts_df, deductions_df = (
        ledger[name].where(all_not_null(*CUSTOMER_YEAR))
        for name in (SALES, FORECASTS, POST_INVOICE)
    )
    sales_agg_df = sales_df.groupBy(*_LEDGER_KEY).agg(
        F.count("*").alias("sales_rows"), F.sum("sold_quantity").alias("units")
    )
    deductions_agg_df = deductions_df.groupBy(*_LEDGER_KEY).agg(
        F.count("*").alias("deduction_rows"),
        F.sum(F.col("discounts_pct") + F.col("other_deductions_pct")).alias("rates"),
    )
    joined_df = with_fiscal_year(
        sales_agg_df.join(deductions_agg_df, _LEDGER_KEY, "full")
    ).withColumns(
        {
            "matched_pairs": F.col("sales_rows") * F.col("deduction_rows"),
            "unmatched_sales": F.when(F.isnull("deduction_rows"), F.col("sales_rows")),
            "deducted": multiply(to_scaled_integer(F.col("rates")), F.col("units")),
        }
    )
    forecast_rows_df = forecasts_df.select(
        *CUSTOMER_YEAR, F.lit(1).alias("forecast_rows")
    )
    return (
        union_all([joined_df, forecast_rows_df])
        .groupBy(*CUSTOMER_YEAR)
        .agg(
            *each(
                total,
                (
                    "sales_rows",
                    "forecast_rows",
                    "deduction_rows",
                    "matched_pairs",
                    "unmatched_sales",
                ),
            ),
            or_zero(sum_of_ticks("deducted", decimals=10))
            .cast("decimal(38,10)")
            .alias("deducted_units"),
        )
    )
