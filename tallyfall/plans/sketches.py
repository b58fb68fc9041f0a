"""Approximate aggregations using fixed-size, mergeable sketches to avoid shuffling every key."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfall.functions.dates import first_day, month_index
from tallyfall.functions.predicates import all_not_null
from tallyfall.operators.joins import union_all
from tallyfall.operators.lookups import get_product_categories
from tallyfall.operators.waterfall import open_raw_tables, get_sales_waterfall
from tallyfall.schemas import (
    MONTHLY_TABLES,
    PRODUCT_CUSTOMER,
    PRODUCTS,
    SALE_KEY,
    SALES,
)
from tallyfall.sources import PathOrTables, open_tables

# 2^14 registers: a standard error of 0.8% in 8 KB.
_HLL_PRECISION = 14

# Limits the count error of a frequent value to about 0.02% of the row count.
_TRACKED_VALUES = 10_000

# Limits the rank error of a quantile to 0.1% of the row count.
_QUANTILE_ACCURACY = 1_000

_KEYS = {
    "product": ["product_code"],
    "customer": ["customer_code"],
    "pair": PRODUCT_CUSTOMER,
    "grain": SALE_KEY,
}
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def approx_key_cardinality(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Estimate distinct counts of products, customers, their pairs and full keys in one scan per monthly table."""
    tables = open_tables(spark, data)

    def estimate_cardinality(key_name: str, columns: list[str]) -> Column:
        key_not_null = all_not_null(*columns)
        sketch = F.hll_sketch_agg(
            F.when(key_not_null, F.xxhash64(*columns)), _HLL_PRECISION
        )
        return F.struct(
            F.lit(key_name).alias("key_name"),
            F.count_if(key_not_null).alias("keyed_rows"),
            F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    estimates = F.array(
        *(estimate_cardinality(name, columns) for name, columns in _KEYS.items())
    ).alias("estimates")
    table_estimates = union_all(
        tables[name].agg(F.lit(name).alias("table_name"), estimates)
        for name in MONTHLY_TABLES
    )
    return table_estimates.select("table_name", F.inline("estimates"))


def approx_frequent_keys(
    spark: SparkSession, data: PathOrTables, min_share: float = 0.005
) -> DataFrame:
    """Find the products and customers that account for at least ``min_share`` of a monthly table's rows.

    The threshold is 90% of ``min_share`` to avoid false negatives from underestimated counts.
    """
    tables = open_raw_tables(spark, data)
    threshold = 0.9 * min_share
    # At most 1 / threshold values can reach the threshold, so this many candidates covers them all.
    max_candidates = math.ceil(1 / threshold)
    max_items_tracked = max(_TRACKED_VALUES, 40 * max_candidates)

    def find_frequent_values(table_name: str, column: str) -> DataFrame:
        most_frequent = F.call_function(
            "approx_top_k",
            F.col(column),
            F.lit(max_candidates),
            F.lit(max_items_tracked),
        )
        return (
            tables[table_name]
            .where(all_not_null(column))
            .agg(F.count("*").alias("rows"), most_frequent.alias("leaders"))
            .select("rows", F.inline("leaders"))
            .where(F.col("count") >= F.col("rows") * threshold)
            .select(
                F.lit(table_name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col("item").cast("string").alias("value_text"),
                F.col("count").alias("estimated_rows"),
            )
        )

    return union_all(
        find_frequent_values(name, column)
        for name in MONTHLY_TABLES
        for column in PRODUCT_CUSTOMER
    )


def approx_margin_quantiles(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of row-level gross margin per category and fiscal year."""
    tables = open_tables(spark, data)
    product_categories = tables[PRODUCTS].select("product_code", "category")
    margins = (
        get_sales_waterfall(tables)
        .join(product_categories, "product_code")
        .where(all_not_null("category", "fiscal_year"))
    )
    estimates = F.percentile_approx(
        "gross_margin_pct", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        margins.groupBy("category", "fiscal_year")
        .agg(
            F.count("gross_margin_pct").alias("margin_rows"),
            estimates.alias("estimates"),
        )
        .where(F.col("margin_rows") > 0)
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("estimates")
    )


def approx_active_customers(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Estimate distinct active customers per category for each month and its trailing 12 months.

    The trailing estimate merges the monthly sketches, so sales are read once and customers are not double-counted.
    """
    tables = open_tables(spark, data)
    purchases = (
        tables[SALES]
        .where(all_not_null(*SALE_KEY) & (F.col("sold_quantity") > 0))
        .select(*SALE_KEY)
    )
    monthly_sketches = (
        purchases.join(get_product_categories(tables[PRODUCTS]), "product_code")
        .groupBy("category", month_index("date").alias("month"))
        .agg(F.hll_sketch_agg("customer_code", _HLL_PRECISION).alias("customers"))
    )
    trailing_year_window = (
        Window.partitionBy("category").orderBy("month").rangeBetween(-11, 0)
    )
    return monthly_sketches.select(
        "category",
        first_day("month").alias("month_start"),
        F.hll_sketch_estimate("customers").alias("month_customers"),
        F.hll_sketch_estimate(
            F.hll_union_agg("customers").over(trailing_year_window)
        ).alias("trailing_year_customers"),
    )
