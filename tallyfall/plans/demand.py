"""Time series analysis of product demand."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfall.functions.dates import first_day, fiscal_month
from tallyfall.functions.numbers import WIDE_INTEGER, ratio
from tallyfall.functions.predicates import first_matching_label
from tallyfall.functions.series import segment_by_level_shifts, median_polish
from tallyfall.functions.trend import centred_month, trend_slope
from tallyfall.operators.series import (
    monthly_rows,
    build_product_series_arrays,
    aggregate_monthly_units,
    build_product_series,
)
from tallyfall.operators.waterfall import open_raw_tables
from tallyfall.schemas import PRODUCT_CUSTOMER, SALES
from tallyfall.sources import PathOrTables

# Syntetos-Boylan cut-offs, scaled by 100: average demand interval (ADI) in months, and squared
# coefficient of variation of demand size.
_ADI_CUTOFF_PCT = 132
_CV_SQUARED_CUTOFF_PCT = 49


def product_demand_series(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Return monthly units per product since its first sale, with trailing 12-month and prior-year units."""
    product_window = Window.partitionBy("product_code").orderBy("month")
    prior_year_units = F.lag("units", 12).over(product_window)
    yoy_change = F.col("units") - F.coalesce("units_year_before", F.lit(0))
    return (
        build_product_series(open_raw_tables(spark, data)[SALES])
        .withColumn("units_year_before", prior_year_units)
        .select(
            "product_code",
            first_day("month").alias("month_start"),
            "units",
            F.sum(yoy_change)
            .over(product_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("trailing_year_units"),
            "units_year_before",
        )
    )


def product_demand_patterns(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Classify each product's demand as smooth, erratic, intermittent or lumpy, and compute its monthly trend.

    A product's active period runs from its first to its last month with positive units, net of returns.
    """
    product_window = Window.partitionBy("product_code")
    month = F.col("month")
    units = F.col("units").cast(WIDE_INTEGER)
    first = F.col("first")
    last = F.col("last")
    demand_month = F.when(F.col("units") > 0, month)
    demand = F.when(F.col("units") > 0, units)
    demand_stats = (
        aggregate_monthly_units(open_raw_tables(spark, data)[SALES])
        .withColumns(
            {
                "first": F.min(demand_month).over(product_window),
                "last": F.max(demand_month).over(product_window),
            }
        )
        .where(month.between(first, last))
        .groupBy("product_code", (last - first + 1).alias("life"))
        .agg(
            F.count(demand_month).alias("demands"),
            F.sum(demand).alias("sum"),
            F.sum(demand * demand).alias("squares"),
            F.sum(centred_month(month, first, last) * F.col("units")).alias("moment"),
        )
    )
    span_months = F.col("life")
    demand_count = F.col("demands")
    squared_sum = F.col("sum") * F.col("sum")
    scaled_variance = demand_count * F.col("squares") - squared_sum
    is_frequent = span_months * 100 < demand_count * _ADI_CUTOFF_PCT
    has_low_variation = scaled_variance * 100 < squared_sum * _CV_SQUARED_CUTOFF_PCT
    return demand_stats.select(
        "product_code",
        demand_count.cast("int").alias("demand_months"),
        ratio(span_months, demand_count).alias("mean_interval"),
        ratio(scaled_variance, squared_sum).alias("squared_variation"),
        first_matching_label(
            smooth=is_frequent & has_low_variation,
            erratic=is_frequent,
            intermittent=has_low_variation,
            lumpy=F.lit(True),
        ).alias("demand_pattern"),
        trend_slope(span_months, F.col("moment")).alias("monthly_slope"),
    )


def smoothed_demand_rate(
    spark: SparkSession, data: PathOrTables, alpha: float = 0.1
) -> DataFrame:
    """Estimate the current monthly demand per product and customer using Croston's method.

    Order sizes and intervals between orders are exponentially smoothed with weight ``alpha`` on the latest
    observation. The recursion is unrolled into a weighted sum so it can run as a standard aggregation.
    """
    monthly_demand = (
        monthly_rows(
            open_raw_tables(spark, data)[SALES], PRODUCT_CUSTOMER, "sold_quantity"
        )
        .groupBy(*PRODUCT_CUSTOMER, "month")
        .agg(F.sum("sold_quantity").alias("size"))
        .where(F.col("size") > 0)
    )
    recency_window = Window.partitionBy(*PRODUCT_CUSTOMER).orderBy(F.desc("month"))
    interval = F.col("month") - F.lead("month").over(recency_window)
    weight = F.pow(1 - alpha, F.row_number().over(recency_window) - 1) * F.when(
        interval.isNull(), 1.0
    ).otherwise(alpha)
    return (
        monthly_demand.withColumns(
            {"weight": weight, "interval": F.coalesce(interval, F.lit(1))}
        )
        .groupBy(*PRODUCT_CUSTOMER)
        .agg(
            F.count("*").cast("int").alias("demand_months"),
            first_day(F.max("month")).alias("last_demand_month"),
            F.sum(F.col("weight") * F.col("size")).alias("smoothed_size"),
            F.sum(F.col("weight") * F.col("interval")).alias("smoothed_interval"),
        )
        .withColumn("monthly_rate", ratio("smoothed_size", "smoothed_interval"))
    )


def robust_seasonal_decomposition(
    spark: SparkSession, data: PathOrTables, min_months: int = 24, sweeps: int = 5
) -> DataFrame:
    """Decompose each product's monthly units into a fiscal-year level, a seasonal effect and a remainder.

    Median polish keeps outliers in the remainder, whereas means would let them distort the year and month
    effects. Products with fewer than ``min_months`` of history are excluded.
    """
    eligible_series = build_product_series_arrays(
        open_raw_tables(spark, data)[SALES], min_months
    )
    effects = median_polish(
        F.col("units"), fiscal_month(first_day("first_month")), sweeps
    )
    monthly_effects = eligible_series.withColumn("effects", effects).select(
        "product_code",
        "first_month",
        F.posexplode(F.arrays_zip("units", "effects")).alias("place", "cell"),
    )
    return monthly_effects.select(
        "product_code",
        _month_start_at_offset(F.col("place")).alias("month_start"),
        "cell.units",
        "cell.effects.*",
    ).withColumn(
        "remainder", F.col("units") - F.col("year_level") - F.col("month_effect")
    )


def demand_level_shifts(
    spark: SparkSession,
    data: PathOrTables,
    min_months: int = 6,
    max_error_pct: int = 70,
) -> DataFrame:
    """Split each product's history at sustained shifts in mean demand, using binary segmentation.

    A segment is split at its best change point if both sides have at least ``min_months`` and their combined
    squared error is below ``max_error_pct`` percent of the segment's. Both sides are then split recursively.
    """
    if min_months < 1 or not 0 <= max_error_pct <= 100:
        raise ValueError("min_months must be positive and max_error_pct from 0 to 100")
    segments = segment_by_level_shifts(F.col("units"), min_months, max_error_pct)
    start_offset = F.col("start")
    month_count = F.col("months")
    return (
        build_product_series_arrays(open_raw_tables(spark, data)[SALES])
        .select("product_code", "first_month", F.inline(segments))
        .select(
            "product_code",
            _month_start_at_offset(start_offset).alias("first_month"),
            _month_start_at_offset(start_offset + month_count - 1).alias("last_month"),
            month_count.alias("period_months"),
            ratio("units", month_count).alias("mean_units"),
        )
    )


def _month_start_at_offset(offset: Column) -> Column:
    return first_day(F.col("first_month") + offset)
