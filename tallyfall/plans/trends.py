"""Category trend analysis: year-over-year changes, monthly trends, seasonality and anomalies."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfall.functions.dates import first_day
from tallyfall.functions.numbers import (
    as_double,
    exceeds_rounding_error,
    percent,
    ratio,
    to_millions,
)
from tallyfall.functions.predicates import all_not_null
from tallyfall.functions.trend import centred_month, trend_slope
from tallyfall.operators.categories import category_sums, sum_by_category
from tallyfall.operators.series import fill_missing_months, with_month_bounds
from tallyfall.operators.statistics import correlation_matrix
from tallyfall.operators.totals import aggregate_waterfall
from tallyfall.schemas import PRODUCTS, SALES
from tallyfall.sources import PathOrTables, open_tables
from tallyfall.sources.scratch import materialize

_OUTCOMES = ("gross_sales", "net_sales", "net_profit")


def financial_trends(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Return each category's year-over-year change in manufacturing cost, sales and profit, in millions.

    Changes are null if the immediately preceding fiscal year has no row. A reduced loss counts as growth.
    """
    category_window = Window.partitionBy("category").orderBy("fiscal_year")

    def get_prior_year_value(name: str) -> Column:
        return F.when(
            F.lag("fiscal_year").over(category_window) == F.col("fiscal_year") - 1,
            F.lag(name).over(category_window),
        )

    changes = {
        name: F.col(name) - get_prior_year_value(name)
        for name in ("manufacturing_cost", *_OUTCOMES)
    }
    return category_sums(open_tables(spark, data)).select(
        "category",
        "fiscal_year",
        *(
            to_millions(change).alias(f"{name}_change")
            for name, change in changes.items()
        ),
        percent(changes["net_profit"], F.abs(get_prior_year_value("net_profit"))).alias(
            "net_profit_growth_pct"
        ),
    )


def cost_change_correlation(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Correlate year-over-year changes in manufacturing cost with those in gross sales, net sales and profit."""
    measures = ("manufacturing_cost", *_OUTCOMES)
    trends_df = financial_trends(spark, data).select(
        *(F.col(f"{name}_change").alias(name) for name in measures)
    )
    changes_df = materialize(trends_df.where(all_not_null(*measures)))
    same_sign_counts = (
        F.count_if(F.sign("manufacturing_cost") * F.sign(name) > 0).alias(name)
        for name in _OUTCOMES
    )
    return (
        correlation_matrix(changes_df, measures)
        .where(F.col("column_a") == "manufacturing_cost")
        .withColumnRenamed("column_b", "measure")
        .join(
            changes_df.agg(*same_sign_counts).unpivot(
                [], list(_OUTCOMES), "measure", "same_direction"
            ),
            "measure",
        )
        .select("measure", "pair_count", "same_direction", "correlation")
    )


def sales_trend(
    spark: SparkSession, data: PathOrTables, by: str = "category"
) -> DataFrame:
    """Return gap-filled monthly gross sales per category, with a twelve-month moving average and a linear trend."""
    tables = open_tables(spark, data)
    totals_df = aggregate_waterfall(tables, ["gross_sales"], by=["month"])
    monthly_df = sum_by_category(
        totals_df, tables[PRODUCTS], ["gross_sales"], by, "month"
    )
    first_month = F.col("first_month")
    last_month = F.col("last_month")
    observed_df = with_month_bounds(
        monthly_df.withColumn("sales", F.col("gross_sales").cast("decimal(30,10)")),
        tables[SALES],
    )

    series_window = Window.partitionBy(by)
    trailing_year_sales = F.sum("sales").over(
        series_window.orderBy("month").rowsBetween(-11, 0)
    )
    centred_index = centred_month(F.col("month"), first_month, last_month).cast(
        "decimal(7,0)"
    )
    return fill_missing_months(
        observed_df, by, ["sales"], last_month, first_month
    ).select(
        by,
        first_day("month").alias("month_start"),
        as_double("sales").alias("gross_sales"),
        F.when(
            F.col("month") >= first_month + 11, as_double(trailing_year_sales) / 12
        ).alias("moving_average"),
        trend_slope(
            last_month - first_month + 1,
            F.sum(centred_index * F.col("sales")).over(series_window),
        ).alias("monthly_slope"),
    )


def _compute_trend_ratios(
    spark: SparkSession, data: PathOrTables, by: str
) -> DataFrame:
    trend_df = sales_trend(spark, data, by).where(F.col("moving_average") > 0)
    trend_ratio = ratio("gross_sales", "moving_average")
    return trend_df.withColumns(
        {"month_number": F.month("month_start"), "ratio": trend_ratio}
    )


def seasonal_index(
    spark: SparkSession, data: PathOrTables, by: str = "category"
) -> DataFrame:
    """Return the mean ratio of gross sales to their twelve-month moving average per category and calendar month."""
    return (
        _compute_trend_ratios(spark, data, by)
        .groupBy(by, "month_number")
        .agg(
            F.count("*").cast("int").alias("months_used"),
            F.avg("ratio").alias("seasonal_index"),
        )
    )


def sales_anomalies(
    spark: SparkSession, data: PathOrTables, by: str = "category", z_limit: float = 3.0
) -> DataFrame:
    """Return the months in which a category's sales residual has an absolute z-score above ``z_limit``.

    The residual is gross sales minus expected sales (moving average times seasonal index).
    """
    seasonal_factor = F.avg("ratio").over(Window.partitionBy(by, "month_number"))
    expected_df = _compute_trend_ratios(spark, data, by).withColumn(
        "expected_sales", F.col("moving_average") * seasonal_factor
    )

    series_window = Window.partitionBy(by)
    residual = F.col("gross_sales") - F.col("expected_sales")
    stddev = F.stddev(residual).over(series_window)
    has_variance = exceeds_rounding_error(
        stddev, F.max(F.abs("gross_sales")).over(series_window)
    )
    z_score = F.when(
        has_variance, ratio(residual - F.avg(residual).over(series_window), stddev)
    )
    direction = F.when(F.col("z_score") > 0, "spike").otherwise("drop")
    return (
        expected_df.withColumn("z_score", z_score)
        .where(F.abs("z_score") > z_limit)
        .select(
            by,
            "month_start",
            "gross_sales",
            "expected_sales",
            "z_score",
            direction.alias("direction"),
        )
    )
