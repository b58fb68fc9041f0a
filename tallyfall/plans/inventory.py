"""Data exploration: normalized facts, the fiscal calendar, a sales preview and a column index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfall.functions.dates import FISCAL_START_MONTH, fiscal_date, fiscal_year
from tallyfall.operators.cleaning import conform_tables, normalize_fact
from tallyfall.operators.dataset import clean_tables
from tallyfall.operators.joins import union_all
from tallyfall.operators.periods import make_empty_tables
from tallyfall.operators.profiling import describe_tables
from tallyfall.operators.ranking import top_k
from tallyfall.operators.waterfall import open_raw_tables
from tallyfall.schemas import (
    FORECASTS,
    MONTHLY_TABLES,
    QUANTITY_COLUMNS,
    RAW_TABLES,
    SALE_KEY,
    SALES,
)
from tallyfall.sources import PathOrTables, open_with_source_schemas, open_tables


def normalize_facts(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Union the sales and forecast rows, dropping denormalized columns and adding the fiscal year."""
    tables = open_raw_tables(spark, data)
    return union_all(
        normalize_fact(tables[name], QUANTITY_COLUMNS[name])
        .withColumnRenamed(QUANTITY_COLUMNS[name], "quantity")
        .select(F.lit(label).alias("fact"), "*")
        for label, name in (("sales", SALES), ("forecast", FORECASTS))
    )


def fiscal_calendar(
    spark: SparkSession, data: PathOrTables, start_month: int = FISCAL_START_MONTH
) -> DataFrame:
    """Map the distinct dates in each of the three monthly tables to the fiscal calendar."""
    tables = open_tables(spark, data)
    dates = union_all(
        tables[name].select(F.lit(name).alias("table_name"), "date").distinct()
        for name in MONTHLY_TABLES
    )
    return dates.withColumns(
        {
            "month_number": F.month("date"),
            "fiscal_date": fiscal_date("date", start_month),
            "fiscal_year": fiscal_year("date", start_month),
        }
    )


def preview_sales(spark: SparkSession, data: PathOrTables, rows: int = 10) -> DataFrame:
    """Return the first sales rows ordered by date, product, customer and quantity, regardless of storage order."""
    columns = [*SALE_KEY, "sold_quantity"]
    sales = open_raw_tables(spark, data)[SALES].select(*columns)
    return top_k(
        sales, [F.asc_nulls_last(name) for name in columns], rows, "row_position"
    )


def column_name_index(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """List each column name in the cleaned dataset with the tables that contain it. Only source schemas are read."""
    sources = conform_tables(spark, open_with_source_schemas(spark, data), RAW_TABLES)
    column_metadata = describe_tables(clean_tables(make_empty_tables(sources)))
    return column_metadata.groupBy("column_name").agg(
        F.count("*").cast("int").alias("table_count"),
        F.expr("listagg(table_name, ',') WITHIN GROUP (ORDER BY table_name)").alias(
            "table_list"
        ),
    )
