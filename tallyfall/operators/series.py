"""Monthly time series operators. ``month`` columns in this module hold a ``month_index``.

Rows are always aggregated by month before a series is built. Series length is therefore bounded by the number
of months regardless of sales volume, so a series fits safely in one window partition or array.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfall.functions import each
from tallyfall.functions.dates import month_index
from tallyfall.functions.numbers import or_zero
from tallyfall.functions.predicates import all_not_null, first_matching_label
from tallyfall.operators.joins import union_all
from tallyfall.schemas import PRODUCT_CUSTOMER, QUANTITY_COLUMNS, SALES
from tallyfall.sources.base import Tables


def monthly_rows(fact: DataFrame, keys: Sequence[str], quantity: str) -> DataFrame:
    """Select ``keys``, ``month`` and ``quantity`` from a fact table, dropping rows where any is null."""
    valid_df = fact.where(all_not_null("date", *keys, quantity))
    return valid_df.select(*keys, month_index("date").alias("month"), quantity)


def get_latest_sales_month(sales_df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a scalar subquery for the latest sales month with non-null ``keys`` and quantity."""
    return (
        sales_df.where(all_not_null(*keys, "sold_quantity"))
        .agg(month_index(F.max("date")))
        .scalar()
    )


def with_month_bounds(df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Add ``first_month`` and ``last_month`` from the earliest and latest dates in ``dates_df``."""
    bounds = F.struct(
        month_index(F.min("date")).alias("first_month"),
        month_index(F.max("date")).alias("last_month"),
    )
    return df.withColumn("span", dates_df.agg(bounds).scalar()).select(
        *df.columns, "span.*"
    )


def fill_missing_months(
    df: DataFrame,
    by: str,
    value_cols: Sequence[str],
    end_month: Column,
    start_month: Column | None = None,
) -> DataFrame:
    """Add a row for each missing month in each series, with ``value_cols`` set to 0.

    ``df`` must have one row per ``by`` and month, all within the bounds. Each series runs from
    ``start_month`` (by default its own first month) through ``end_month``.
    """
    series_window = Window.partitionBy(by).orderBy("month")
    month = F.col("month")
    fill_from = (
        month
        if start_month is None
        else F.when(F.lag(month).over(series_window).isNull(), start_month).otherwise(
            month
        )
    )
    fill_to = F.coalesce(F.lead(month).over(series_window) - 1, end_month)
    return (
        df.withColumns({"observed": month, "fill_from": fill_from, "fill_to": fill_to})
        .withColumn("month", F.explode(F.sequence("fill_from", "fill_to")))
        .withColumns(
            {
                name: or_zero(F.when(month == F.col("observed"), F.col(name)))
                for name in value_cols
            }
        )
        .select(*df.columns)
    )


def aggregate_monthly_units(sales_df: DataFrame) -> DataFrame:
    """Sum ``units``, net of returns, for each product and month with sales."""
    valid_df = monthly_rows(sales_df, ["product_code"], "sold_quantity")
    return valid_df.groupBy("product_code", "month").agg(
        F.sum("sold_quantity").alias("units")
    )


def build_product_series(sales_df: DataFrame) -> DataFrame:
    """Return zero-filled monthly ``units`` per product, from its first sale to the latest sales month overall."""
    return fill_missing_months(
        aggregate_monthly_units(sales_df),
        "product_code",
        ["units"],
        get_latest_sales_month(sales_df, ["product_code"]),
    )


def build_product_series_arrays(sales_df: DataFrame, min_months: int = 1) -> DataFrame:
    """Return the ``build_product_series`` data as one row per product, with ``first_month`` and a ``units`` array.

    Series shorter than ``min_months`` are excluded.
    """
    sparse_series_df = (
        aggregate_monthly_units(sales_df)
        .groupBy("product_code")
        .agg(
            F.min("month").alias("first_month"),
            F.sort_array(F.collect_list(F.struct("month", "units"))).alias("sold"),
        )
    )

    def pad_with_zeros(entry: Column, index: Column) -> Column:
        next_sales_month = F.coalesce(
            F.get("sold", index + 1)["month"], F.col("last_month") + 1
        )
        padding = F.array_repeat(
            F.lit(0).cast("bigint"), next_sales_month - entry["month"] - 1
        )
        return F.concat(F.array(entry["units"]), padding)

    return (
        sparse_series_df.withColumn(
            "last_month", get_latest_sales_month(sales_df, ["product_code"])
        )
        .where(F.col("last_month") - F.col("first_month") + 1 >= min_months)
        .select(
            "product_code",
            "first_month",
            F.flatten(F.transform("sold", pad_with_zeros)).alias("units"),
        )
    )


def aggregate_sales_and_forecasts(tables: Tables, keys: Sequence[str]) -> DataFrame:
    """Sum sales and forecasts by ``keys`` and month in one shuffle. A side with no rows has a null quantity."""
    combined_df = union_all(
        monthly_rows(tables[fact], keys, quantity)
        for fact, quantity in QUANTITY_COLUMNS.items()
    )
    return combined_df.groupBy(*keys, "month").agg(
        *each(F.sum, QUANTITY_COLUMNS.values())
    )


def align_forecasts_with_actuals(tables: Tables) -> DataFrame:
    """Return actual and forecast units per product, customer and month, through the latest sales month."""
    actual = or_zero("sold_quantity")
    forecast = or_zero("forecast_quantity")
    source_label = first_matching_label(
        sales_only=F.isnull("forecast_quantity"),
        forecast_only=F.isnull("sold_quantity"),
        both=F.lit(True),
    )
    return (
        aggregate_sales_and_forecasts(tables, PRODUCT_CUSTOMER)
        .where(
            F.col("month") <= get_latest_sales_month(tables[SALES], PRODUCT_CUSTOMER)
        )
        .select(
            "month",
            *PRODUCT_CUSTOMER,
            actual.alias("sold_quantity"),
            forecast.alias("forecast_quantity"),
            (forecast - actual).alias("forecast_error"),
            source_label.alias("found_in"),
        )
    )
