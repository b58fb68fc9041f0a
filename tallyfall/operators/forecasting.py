"""Monthly unit forecasts per category, using a linear trend with multiplicative seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfall.functions import each
from tallyfall.functions.dates import MONTHS_PER_YEAR, month_index
from tallyfall.functions.numbers import WIDE_INTEGER, or_zero, ratio
from tallyfall.functions.trend import centred_month, trend_value
from tallyfall.operators.joins import union_all
from tallyfall.operators.series import fill_missing_months, with_month_bounds
from tallyfall.schemas import FORECASTS, SALES
from tallyfall.sources.base import Tables

_QUANTITY_COLUMNS = ("sold_quantity", "planned_quantity")


def aggregate_product_units(tables: Tables) -> DataFrame:
    """Sum ``sold_quantity`` and ``planned_quantity`` per product and month.

    ``sold_quantity`` is null only for groups with no sales rows.
    """
    keys = ("product_code", month_index("date").alias("month"))
    sales = tables[SALES].select(*keys, or_zero("sold_quantity").alias("sold_quantity"))
    plans = tables[FORECASTS].select(
        *keys, F.col("forecast_quantity").alias("planned_quantity")
    )
    return (
        union_all([sales, plans])
        .groupBy("product_code", "month")
        .agg(*each(F.sum, _QUANTITY_COLUMNS))
    )


def build_category_series(
    units: DataFrame, sales: DataFrame, months_ahead: int = 0
) -> DataFrame:
    """Build a gap-free monthly series for each category with at least one dated sale.

    ``units`` is the output of ``aggregate_product_units`` with a ``category`` column added. Each series runs
    from the ``first_month`` of all sales to ``months_ahead`` months after their ``last_month``.
    """
    monthly = units.groupBy("category", "month").agg(*each(F.sum, _QUANTITY_COLUMNS))
    start = F.col("first_month")
    end = F.col("last_month") + months_ahead
    active_categories = (
        with_month_bounds(monthly, sales)
        .where(F.col("month").between(start, end))
        .withColumn(
            "months_sold", F.count("sold_quantity").over(Window.partitionBy("category"))
        )
        .where(F.col("months_sold") > 0)
    )
    return fill_missing_months(
        active_categories.drop("months_sold"), "category", _QUANTITY_COLUMNS, end, start
    )


def with_seasonal_trend_forecast(
    series: DataFrame, train_end: Column, output_col: str
) -> DataFrame:
    """Add a forecast column to the output of ``build_category_series``, fitted on months through ``train_end``.

    The forecast is the least-squares trend times a seasonal index, each floored at 0. The index is the calendar
    month's mean ratio of sales to trend, or 1 if the trend was never positive in that month during training.
    """
    month = F.col("month")
    train_start = F.col("first_month")
    is_training = month <= train_end
    units = F.when(is_training, F.col("sold_quantity").cast(WIDE_INTEGER))
    centred = centred_month(month, train_start, train_end)

    category_window = Window.partitionBy("category")
    sum_y = F.sum(units).over(category_window)
    sum_xy = F.sum(centred * units).over(category_window)
    trend = trend_value(train_end - train_start + 1, sum_y, sum_xy, centred)
    mean_ratio = F.avg(
        F.when(is_training & (F.col("line") > 0), ratio("sold_quantity", "line"))
    )
    seasonal = F.coalesce(
        mean_ratio.over(Window.partitionBy("category", F.pmod(month, MONTHS_PER_YEAR))),
        F.lit(1.0),
    )
    forecast = F.greatest("line", F.lit(0.0)) * F.greatest(seasonal, F.lit(0.0))
    return (
        series.withColumn("line", trend).withColumn(output_col, forecast).drop("line")
    )
