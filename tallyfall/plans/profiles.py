"""Exact profiles of the raw tables, for choosing data types and detecting skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfall.functions.predicates import first_matching_label
from tallyfall.operators.profiling import (
    COLUMN_KEY,
    INTEGER_WIDTHS,
    ValueProfiler,
    fits_integer_width,
)
from tallyfall.operators.waterfall import open_raw_tables
from tallyfall.schemas import (
    CUSTOMERS,
    FREIGHT,
    TABLE_KEYS,
    MARKETS,
    MONTHLY_TABLES,
    PRICES,
    PRODUCT_CUSTOMER,
    PRODUCTS,
    RAW_TABLES,
    UNIT_COSTS,
)
from tallyfall.session import map_concurrently
from tallyfall.sources import PathOrTables, open_with_source_schemas

_VALUE_COUNT_COLUMNS = {
    CUSTOMERS: ["customer", "market", "platform", "channel"],
    MARKETS: ["market", "sub_zone", "region"],
    PRODUCTS: ["division", "segment", "category", "product", "variant"],
    **dict.fromkeys(MONTHLY_TABLES, PRODUCT_CUSTOMER),
    **{name: TABLE_KEYS[name] for name in (FREIGHT, PRICES, UNIT_COSTS)},
}


def _profile_raw_tables(spark: SparkSession, data: PathOrTables) -> DataFrame:
    tables = open_with_source_schemas(spark, data)
    raw_dfs = map_concurrently(spark, lambda name: tables[name], RAW_TABLES)
    return ValueProfiler(dict(zip(RAW_TABLES, raw_dfs, strict=True))).summary()


def profile_tables(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Return the row count, null count, exact distinct count, minimum and maximum of every raw column."""
    null_count = (F.col("row_count") - F.col("value_count")).alias("null_count")
    summary = _profile_raw_tables(spark, data)
    return summary.select(
        *COLUMN_KEY, "row_count", null_count, "distinct_count", "min_value", "max_value"
    )


def value_counts(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Return value frequencies for the descriptive and key columns, ranked within each column."""
    tables = open_raw_tables(spark, data)
    return ValueProfiler(
        {
            name: tables[name].select(*columns)
            for name, columns in _VALUE_COUNT_COLUMNS.items()
        }
    ).frequencies()


def column_sizes(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Compute each raw column's logical size in bytes, before and after dictionary encoding and integer downcasting."""
    data_type = F.col("data_type")
    value_count = F.col("value_count")
    distinct_count = F.col("distinct_count")
    is_string = data_type == "string"
    raw_bytes = (
        F.when(is_string, F.col("text_bytes"))
        .when(data_type.isin("int", "date"), value_count * 4)
        .otherwise(value_count * 8)
    )
    code_width = (
        F.when(distinct_count < 2**7, 1).when(distinct_count < 2**15, 2).otherwise(4)
    )
    integer_width = F.coalesce(
        *(
            F.when(fits_integer_width(width), width)
            for width in INTEGER_WIDTHS.values()
        ),
        F.lit(0),
    )
    compact_bytes = (
        F.when(is_string, F.col("distinct_text_bytes") + value_count * code_width)
        .when(data_type.isin(*INTEGER_WIDTHS), value_count * integer_width)
        .otherwise(raw_bytes)
    )
    return _profile_raw_tables(spark, data).select(
        *COLUMN_KEY, raw_bytes.alias("raw_bytes"), compact_bytes.alias("compact_bytes")
    )


def suggest_types(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Suggest the narrowest safe data type for each raw column.

    String columns containing only digits get an integer type, and those whose values occur at least twice on
    average get ``category``.
    """
    data_type = F.col("data_type")
    value_count = F.col("value_count")
    all_integers = F.col("integer_count") == value_count
    suggested_type = first_matching_label(
        unknown=value_count == 0,
        **{
            name: all_integers & fits_integer_width(width)
            for name, width in INTEGER_WIDTHS.items()
        },
        date=data_type == "date",
        double=data_type.startswith("decimal") | data_type.isin("float", "double"),
        category=F.col("distinct_count") * 2 <= value_count,
        string=F.lit(True),
    )
    return _profile_raw_tables(spark, data).select(
        *COLUMN_KEY,
        value_count,
        "integer_count",
        suggested_type.alias("suggested_type"),
    )
