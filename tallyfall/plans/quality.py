"""Checks for constraints the source databases don't enforce: uniqueness, referential integrity and consistency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfall.functions.numbers import as_double, or_zero, total
from tallyfall.functions.predicates import all_not_null
from tallyfall.operators.cleaning import with_fiscal_year, cast_customer_code
from tallyfall.operators.joins import join_summary, union_all
from tallyfall.operators.lookups import LOOKUPS, lookup_table, get_min_prices
from tallyfall.operators.profiling import COLUMN_KEY, find_duplicate_keys
from tallyfall.operators.totals import aggregate_yearly_quantities
from tallyfall.operators.waterfall import open_raw_tables, get_unpriced_sales
from tallyfall.schemas import (
    DENORMALIZED_CUSTOMER_COLUMNS,
    CUSTOMER_YEAR,
    CUSTOMERS,
    FREIGHT,
    TABLE_KEYS,
    POST_INVOICE,
    PRE_INVOICE,
    PRICES,
    DENORMALIZED_PRODUCT_COLUMNS,
    PRODUCT_YEAR,
    PRODUCTS,
    QUANTITY_COLUMNS,
    SALE_KEY,
    SALES,
    UNIT_COSTS,
)
from tallyfall.sources import PathOrTables
from tallyfall.sources.base import Tables
from tallyfall.sources.literals import create_local_dataframe


def duplicate_keys(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Find duplicate keys. A ``version_count`` of 1 means exact duplicates; a higher count means conflicting rows."""
    tables = open_raw_tables(spark, data)
    return union_all(
        find_duplicate_keys(cast_customer_code(tables[name]), keys).select(
            F.lit(name).alias("table_name"),
            F.concat_ws("|", *(F.col(key).cast("string") for key in keys)).alias(
                "key_text"
            ),
            "row_count",
            "version_count",
        )
        for name, keys in TABLE_KEYS.items()
    )


def lookup_coverage(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Count sales rows with no match and with multiple matches, per lookup table and fiscal year.

    Both sides are aggregated to counts per key instead of joined row by row, so the check stays cheap even
    when duplicate keys would cause join fan-out in the waterfall.
    """
    tables = open_raw_tables(spark, data)
    join_inputs = {name: lookup_table(tables, name) for name in LOOKUPS}
    join_inputs |= {SALES: get_unpriced_sales(tables), PRODUCTS: tables[PRODUCTS]}

    by_sale = with_fiscal_year(
        _count_matches_per_key(join_inputs, SALE_KEY, POST_INVOICE)
    )

    product_counts = (
        join_inputs[PRODUCTS].groupBy("product_code").agg(F.count("*").alias(PRODUCTS))
    )
    by_product = _count_matches_per_key(
        join_inputs, PRODUCT_YEAR, PRICES, UNIT_COSTS
    ).join(product_counts, "product_code", "left")

    customer_counts = (
        join_inputs[CUSTOMERS]
        .groupBy("customer_code", "market")
        .agg(F.count("*").alias("accounts"))
    )
    freight_counts = (
        join_inputs[FREIGHT]
        .groupBy("market", "fiscal_year")
        .agg(F.count("*").alias("rates"))
    )
    by_customer_market = _count_matches_per_key(
        join_inputs, CUSTOMER_YEAR, PRE_INVOICE
    ).join(customer_counts, "customer_code", "left")
    by_customer = (
        join_summary(by_customer_market, freight_counts, ["market", "fiscal_year"])
        .groupBy(*CUSTOMER_YEAR, SALES, PRE_INVOICE)
        .agg(
            F.sum("accounts").alias(CUSTOMERS),
            F.sum(F.col("accounts") * F.col("rates")).alias(FREIGHT),
        )
    )

    matches_per_key = union_all(
        counts.unpivot(["fiscal_year", SALES], lookup_names, "lookup_table", "matches")
        for counts, lookup_names in (
            (by_sale, [POST_INVOICE]),
            (by_product, [PRICES, UNIT_COSTS, PRODUCTS]),
            (by_customer, [PRE_INVOICE, CUSTOMERS, FREIGHT]),
        )
    )
    sales_count = F.col(SALES)
    match_count = or_zero("matches")
    return matches_per_key.groupBy("lookup_table", "fiscal_year").agg(
        total(sales_count).alias("sales_rows"),
        total(F.when(match_count == 0, sales_count)).alias("missed_rows"),
        total(F.when(match_count > 1, sales_count)).alias("multiplied_rows"),
        total(F.when(match_count > 1, sales_count * (match_count - 1))).alias(
            "extra_rows"
        ),
    )


def _count_matches_per_key(
    tables: Tables, keys: list[str], *lookup_names: str
) -> DataFrame:
    """Count sales and lookup rows for each key present in sales, with one count column named after each table."""
    dfs = [
        tables[SALES],
        *(tables[name].where(all_not_null(*keys)) for name in lookup_names),
    ]
    tagged_keys = union_all(
        df.select(*keys, F.lit(index).alias("side")) for index, df in enumerate(dfs)
    )
    count_exprs = (
        F.count_if(F.col("side") == index).alias(name)
        for index, name in enumerate((SALES, *lookup_names))
    )
    return tagged_keys.groupBy(*keys).agg(*count_exprs).where(F.col(SALES) > 0)


def redundant_column_check(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Check whether the fact tables' denormalized columns can be dropped without data loss.

    For each column, counts rows whose value matches a dimension row with the same key, rows whose value
    differs from all such dimension rows, and rows whose key is missing from the dimension.
    """
    tables = open_raw_tables(spark, data)
    dimensions = (
        (tables[PRODUCTS], "product_code", DENORMALIZED_PRODUCT_COLUMNS),
        (
            tables[CUSTOMERS].withColumnRenamed("customer", "customer_name"),
            "customer_code",
            DENORMALIZED_CUSTOMER_COLUMNS,
        ),
    )
    facts = union_all(
        tables[name].withColumn("table_name", F.lit(name)) for name in QUANTITY_COLUMNS
    )
    all_columns = create_local_dataframe(
        spark,
        [
            (name, column)
            for name in QUANTITY_COLUMNS
            for column in DENORMALIZED_PRODUCT_COLUMNS + DENORMALIZED_CUSTOMER_COLUMNS
        ],
        "table_name string, column_name string",
    )
    comparisons = union_all(
        [
            *(
                _compare_denormalized_columns(facts, *dimension)
                for dimension in dimensions
            ),
            all_columns,
        ]
    )
    row_count = F.col("count")
    key_exists = F.isnotnull("listed")
    value_matches = F.isnotnull("agrees")
    return comparisons.groupBy(*COLUMN_KEY).agg(
        total(F.when(value_matches, row_count)).alias("agreeing_rows"),
        total(F.when(key_exists & ~value_matches, row_count)).alias("differing_rows"),
        total(F.when(~key_exists, row_count)).alias("unmatched_rows"),
    )


def _compare_denormalized_columns(
    facts: DataFrame, dimension: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    def unpivot_columns(df: DataFrame, *id_columns: str) -> DataFrame:
        # Wrap the value in a struct to make the join null-safe.
        return df.unpivot(
            [key, *id_columns], list(columns), "column_name", "value"
        ).withColumn("value", F.struct("value"))

    fact_counts = facts.groupBy("table_name", key, *columns).count()
    flagged_counts = join_summary(
        fact_counts,
        dimension.select(key).distinct().withColumn("listed", F.lit(True)),
        [key],
    )
    dimension_values = (
        unpivot_columns(dimension).distinct().withColumn("agrees", F.lit(True))
    )
    return join_summary(
        unpivot_columns(flagged_counts, "table_name", "count", "listed"),
        dimension_values,
        [key, "column_name", "value"],
    )


def orphan_deductions(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Return post-invoice deductions that match no sale, with their raw values and a ``reason`` column."""
    tables = open_raw_tables(spark, data)
    raw_deductions = tables[POST_INVOICE]
    deductions = cast_customer_code(
        raw_deductions.withColumn("raw_customer_code", F.col("customer_code"))
    )
    orphans = join_summary(
        deductions, tables[SALES].select(*SALE_KEY).distinct(), SALE_KEY, "left_anti"
    )
    reason = F.when(all_not_null(*SALE_KEY), "no_sale").otherwise("unusable_key")
    raw_orphans = orphans.withColumns(
        {"reason": reason, "customer_code": F.col("raw_customer_code")}
    )
    return raw_orphans.select(*raw_deductions.columns, "reason")


def misspelt_product_codes(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Find product codes in sales that match the dimension only after normalizing case and trimming spaces.

    Lookups require an exact match, so these sales are missing from the category reports. Each code is returned
    with its matching ``listed_code`` and totals for the dated sales that a correction would recover, valued at
    that product's minimum prices. Ambiguous codes that match multiple dimension codes are excluded.
    """
    tables = open_raw_tables(spark, data)
    normalized_code = F.upper(F.trim("product_code")).alias("folded_code")
    unambiguous_codes = (
        tables[PRODUCTS]
        .groupBy(normalized_code)
        .agg(
            F.min("product_code").alias("listed_code"),
            F.max("product_code").alias("other_code"),
        )
        .where(F.col("listed_code") == F.col("other_code"))
    )
    prices = get_min_prices(tables).withColumnRenamed("product_code", "listed_code")
    return (
        aggregate_yearly_quantities(tables[SALES])
        .withColumn("folded_code", normalized_code)
        .join(unambiguous_codes, "folded_code")
        .where(F.col("product_code") != F.col("listed_code"))
        .join(prices, ["listed_code", "fiscal_year"], "left")
        .groupBy("product_code", "listed_code")
        .agg(
            F.sum("sales_rows").alias("sales_rows"),
            F.sum("sold_quantity").alias("sold_quantity"),
            as_double(total(F.col("sold_quantity") * F.col("gross_price"))).alias(
                "gross_sales"
            ),
        )
    )
