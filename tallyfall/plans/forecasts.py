"""Accuracy of the planners' forecast, and comparisons with baseline methods."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfall.functions.dates import MONTHS_PER_YEAR, first_day, fiscal_year
from tallyfall.functions.numbers import or_zero, percent
from tallyfall.functions.predicates import all_not_null, first_matching_label
from tallyfall.operators.forecasting import (
    build_category_series,
    aggregate_product_units,
    with_seasonal_trend_forecast,
)
from tallyfall.operators.lookups import get_product_categories
from tallyfall.operators.series import (
    align_forecasts_with_actuals,
    get_latest_sales_month,
    aggregate_sales_and_forecasts,
)
from tallyfall.operators.waterfall import open_raw_tables
from tallyfall.schemas import PRODUCT_CUSTOMER, PRODUCTS, SALES
from tallyfall.sources import PathOrTables


def forecast_vs_actual(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Return forecast and actual units per month, product and customer, including unmatched rows from either side.

    Forecasts after the latest sales month are excluded because they cannot be evaluated yet.
    """
    aligned = align_forecasts_with_actuals(open_raw_tables(spark, data))
    return aligned.select(first_day("month").alias("month_start"), "*").drop("month")


def forecast_accuracy_by_customer(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Compute absolute forecast error and bias per customer and fiscal year, along with the prior year's error."""
    yearly_totals = (
        forecast_vs_actual(spark, data)
        .groupBy("customer_code", fiscal_year("month_start").alias("fiscal_year"))
        .agg(
            F.sum("sold_quantity").alias("sold_quantity"),
            F.sum("forecast_quantity").alias("forecast_quantity"),
            F.sum("forecast_error").alias("net_error"),
            F.sum(F.abs("forecast_error")).alias("absolute_error"),
        )
    )
    positive_actuals = F.when(F.col("sold_quantity") > 0, F.col("sold_quantity"))
    prior_year_window = (
        Window.partitionBy("customer_code").orderBy("fiscal_year").rangeBetween(-1, -1)
    )
    metrics = yearly_totals.withColumns(
        {
            "error_pct": percent("absolute_error", positive_actuals),
            "bias_pct": percent("net_error", positive_actuals),
        }
    )
    return metrics.withColumn(
        "prior_error_pct", F.first("error_pct").over(prior_year_window)
    )


def forecast_bias_runs(
    spark: SparkSession, data: PathOrTables, min_months: int = 6
) -> DataFrame:
    """Find runs of at least ``min_months`` consecutive months of same-sign forecast error per product and customer."""
    nonzero_errors = align_forecasts_with_actuals(open_raw_tables(spark, data)).where(
        F.col("forecast_error") != 0
    )
    # Gaps and islands: per pair and error direction, month minus row number is constant over consecutive months.
    direction_window = Window.partitionBy(*PRODUCT_CUSTOMER, "too_high").orderBy(
        "month"
    )
    return (
        nonzero_errors.withColumn("too_high", F.col("forecast_error") > 0)
        .withColumn("run", F.col("month") - F.row_number().over(direction_window))
        .groupBy(*PRODUCT_CUSTOMER, "too_high", "run")
        .agg(
            first_day(F.min("month")).alias("first_month"),
            first_day(F.max("month")).alias("last_month"),
            F.count("*").cast("int").alias("run_months"),
            F.when(F.col("too_high"), "over").otherwise("under").alias("direction"),
            F.sum("forecast_error").alias("total_error"),
        )
        .where(F.col("run_months") >= min_months)
        .drop("too_high", "run")
    )


def forecast_backtest(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Compute the mean absolute error of four forecast methods per product over the last 12 months.

    The methods are the planners' forecast, last month's units, a three-month moving average and the same
    month's units last year. Ties are broken in that order. Products need at least two years of history.
    """
    tables = open_raw_tables(spark, data)
    age_months = get_latest_sales_month(tables[SALES], ["product_code"]) - F.col(
        "month"
    )
    monthly = (
        aggregate_sales_and_forecasts(tables, ["product_code"])
        .withColumn("age", age_months)
        .repartition("product_code")
    )

    def build_lag_array(quantity_column: str, month_count: int) -> Column:
        return F.transform(
            F.lit(list(range(month_count))),
            lambda lag: or_zero(F.try_element_at("recent", lag)[quantity_column]),
        )

    map_entry = F.struct("age", F.struct("sold_quantity", "forecast_quantity"))
    series = (
        monthly.groupBy("product_code")
        .agg(
            F.max(F.when(all_not_null("sold_quantity"), F.col("age") + 1)).alias(
                "history"
            ),
            F.map_from_entries(
                F.collect_list(F.when(F.col("age") < 2 * MONTHS_PER_YEAR, map_entry))
            ).alias("recent"),
        )
        .withColumn("sold", build_lag_array("sold_quantity", 2 * MONTHS_PER_YEAR))
        .withColumn("planned", build_lag_array("forecast_quantity", MONTHS_PER_YEAR))
    )

    # Scale predictions by 3 so the three-month average stays an integer and the comparison is exact.
    actuals = F.col("sold")
    scaled_predictors = {
        "plan": lambda lag: 3 * F.col("planned")[lag],
        "last_month": lambda lag: 3 * actuals[lag + 1],
        "three_month": lambda lag: actuals[lag + 1]
        + actuals[lag + 2]
        + actuals[lag + 3],
        "last_year": lambda lag: 3 * actuals[lag + MONTHS_PER_YEAR],
    }

    def sum_absolute_errors(predict: Callable[[Column], Column]) -> Column:
        backtest_lags = F.lit(list(range(MONTHS_PER_YEAR)))
        zero = F.lit(0).cast("bigint")
        return F.aggregate(
            backtest_lags,
            zero,
            lambda acc, lag: acc + F.abs(predict(lag) - 3 * actuals[lag]),
        )

    errors = series.where(F.col("history") >= 2 * MONTHS_PER_YEAR).select(
        "product_code",
        *(
            sum_absolute_errors(predict).alias(method)
            for method, predict in scaled_predictors.items()
        ),
    )
    return errors.select(
        "product_code",
        *(
            (F.col(method) / (3 * MONTHS_PER_YEAR)).alias(f"{method}_error")
            for method in scaled_predictors
        ),
        first_matching_label(
            **{
                method: F.col(method) == F.least(*scaled_predictors)
                for method in scaled_predictors
            }
        ).alias("best_method"),
    )


def forecast_demand(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Forecast each category's units for the last 12 months of data, training on the preceding history.

    The model is a trend with multiplicative seasonality. Predictions are returned alongside actuals and the
    planners' forecast. The result is empty if there are fewer than two years of data.
    """
    tables = open_raw_tables(spark, data)
    product_units = aggregate_product_units(tables).join(
        get_product_categories(tables[PRODUCTS]), "product_code"
    )
    actuals = F.col("sold_quantity")
    last_training_month = F.col("last_month") - MONTHS_PER_YEAR
    series = build_category_series(product_units, tables[SALES]).where(
        last_training_month - F.col("first_month") + 1 >= MONTHS_PER_YEAR
    )
    return (
        with_seasonal_trend_forecast(series, last_training_month, "predicted_quantity")
        .where(F.col("month") > last_training_month)
        .select(
            "category",
            first_day("month").alias("month_start"),
            actuals,
            "planned_quantity",
            "predicted_quantity",
            F.abs(F.col("predicted_quantity") - actuals).alias("model_error"),
            F.abs(F.col("planned_quantity") - actuals).alias("plan_error"),
        )
    )
