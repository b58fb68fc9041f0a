"""Coherent hierarchical forecast of next year's demand by product, category, division, market and region.

Uses a middle-out approach. Categories are large enough to show trend and seasonality, so they are forecast
first. Each category's units are then disaggregated to its products and markets in proportion to recent sales
and the upcoming plan, and every level is aggregated from those same allocations.

The same method is backtested from a year earlier, and each level's errors determine its prediction intervals.
"""

import datetime
from collections import ChainMap

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfall.functions.dates import (
    MONTHS_PER_YEAR,
    date_literal,
    first_day,
    month_index,
)
from tallyfall.functions.numbers import or_zero, ratio
from tallyfall.functions.predicates import all_not_null, first_matching_label
from tallyfall.functions.text import or_unknown
from tallyfall.operators.forecasting import (
    build_category_series,
    aggregate_product_units,
    with_seasonal_trend_forecast,
)
from tallyfall.operators.joins import join_summary, union_all
from tallyfall.operators.lookups import get_min_per_key, get_market_geography
from tallyfall.operators.waterfall import open_raw_tables
from tallyfall.schemas import (
    CUSTOMERS,
    FORECASTS,
    MARKETS,
    PRODUCT_CUSTOMER,
    PRODUCTS,
    SALES,
)
from tallyfall.sources import PathOrTables
from tallyfall.sources.base import Tables
from tallyfall.sources.scratch import materialize

# Hierarchy levels and the key columns that identify their members, finest grain first.
LEVELS = {
    "product": ["division", "category", "product_code"],
    "category": ["division", "category"],
    "division": ["division"],
    "market": ["region", "market"],
    "region": ["region"],
    "total": [],
}
_MEMBER_COLUMNS = [*LEVELS["product"], *LEVELS["market"]]

# Months by which the origin lags the latest sale, for the forecast and for its backtest ("replay").
_RUNS = {"forecast": 0, "replay": MONTHS_PER_YEAR}
_STEPS = range(1, MONTHS_PER_YEAR + 1)

# Monthly exponential decay factor applied to past sales in a product's allocation weight.
_MONTHLY_DECAY = 0.7


def hierarchical_demand_forecast(
    spark: SparkSession,
    data: PathOrTables,
    coverage: float = 0.8,
    plan_months: int = 3,
    as_of: str | None = None,
) -> DataFrame:
    """Forecast units for the twelve months after the latest sale, one row per ``level``, member and month.

    ``forecast_units`` roll up from products to categories, divisions and the total, and from markets to regions
    and the same total. ``lower_units`` and ``upper_units`` bound a prediction interval with nominal ``coverage``;
    they are not additive, and are null with less than fourteen months of sales. The planners' forecast is used for
    the first ``plan_months``. Codes missing from the dimension tables fall under ``unknown``. Demand for unlaunched
    products is allocated to existing products in their category, and a category with no sales is not forecast.

    Sales with a null date, product or quantity are excluded. If ``as_of`` is set to an ISO date such as 2022-08-31,
    later sales are excluded too, so that a mistyped date cannot shift the forecast.
    """
    tables = open_raw_tables(spark, data)
    sales = tables[SALES].where(all_not_null("date", "product_code", "sold_quantity"))
    if as_of:
        sales = sales.where(
            F.col("date") <= date_literal(datetime.date.fromisoformat(as_of))
        )
    tables = ChainMap({SALES: sales}, tables)
    last_month = sales.agg(or_zero(month_index(F.max("date")))).first()[0]
    categories = get_min_per_key(tables[PRODUCTS], ["product_code"], "category")
    member_weights = materialize(
        _aggregate_by_member(
            _pairs_with_hierarchy(tables, categories, last_month, plan_months)
        )
    )

    # Forecast units per unit of weight, by category and step. A member's forecast is the sum of weight * rate.
    rates = _category_forecasts(tables, categories, last_month, plan_months).join(
        member_weights.where(F.col("level") == "category").drop("source"), "category"
    )
    rates = rates.select(
        F.col("category").alias("source"),
        "step",
        *(ratio(run, f"{run}_weight").alias(f"{run}_rate") for run in _RUNS),
    )
    member_forecasts = materialize(
        join_summary(member_weights, rates, ["source"], "inner")
        .groupBy("level", *_MEMBER_COLUMNS, "step")
        .agg(
            *(
                F.sum(F.col(f"{run}_weight") * F.col(f"{run}_rate")).alias(run)
                for run in _RUNS
            ),
            F.sum(F.element_at("last_year", F.col("step"))).alias("replay_outcome"),
        )
    )

    scaled_error = F.abs(or_zero("replay_outcome") - F.col("replay")) / _typical_error(
        F.col("replay")
    )
    widths = member_forecasts.groupBy("level").agg(
        F.percentile_approx(scaled_error, coverage).alias("width")
    )
    units = or_zero("forecast")
    margin = F.col("width") * _typical_error(units)
    width_by_level = widths.agg(
        F.map_from_entries(F.collect_list(F.struct("level", "width")))
    ).scalar()
    return member_forecasts.withColumn(
        "width", F.try_element_at(width_by_level, F.col("level"))
    ).select(
        "level",
        *_MEMBER_COLUMNS,
        first_day(last_month + F.col("step")).alias("month_start"),
        units.alias("forecast_units"),
        F.when(all_not_null("width"), F.greatest(units - margin, F.lit(0.0))).alias(
            "lower_units"
        ),
        (units + margin).alias("upper_units"),
    )


def _typical_error(units: Column) -> Column:
    """Return the error scale: proportional at high volumes, Poisson-like at low ones, and growing with the horizon."""
    return (units + F.sqrt(units) + 1) * F.sqrt(1 + F.col("step") / 4)


def _category_forecasts(
    tables: Tables, categories: DataFrame, last_month: int, plan_months: int
) -> DataFrame:
    """Compute forecast and backtest units per category and step as trend times seasonality, blended with the plan.

    Within the first ``plan_months``, the forecast is averaged with the plan where there is one. The plan is first
    scaled by the ratio of sold to planned units over the year up to the run's origin.
    """
    units = aggregate_product_units(tables).join(categories, "product_code", "left")
    series = build_category_series(
        units.withColumn("category", or_unknown("category")),
        tables[SALES],
        MONTHS_PER_YEAR,
    )
    category_window = Window.partitionBy("category")
    for run, lag in _RUNS.items():
        step = F.col("month") - (last_month - lag)
        sold, planned = (
            F.sum(F.when(step.between(1 - MONTHS_PER_YEAR, 0), F.col(name))).over(
                category_window
            )
            for name in ("sold_quantity", "planned_quantity")
        )
        scaled_plan = F.col("planned_quantity") * ratio(sold, planned)
        blended = F.when(
            (step <= plan_months) & (scaled_plan > 0), (F.col(run) + scaled_plan) / 2
        ).otherwise(F.col(run))
        has_trend = F.col("first_month") < last_month - lag
        series = with_seasonal_trend_forecast(
            series, F.lit(last_month - lag), run
        ).withColumn(run, F.when(has_trend, blended))
    aligned = series.withColumn(
        "replay",
        F.lag("replay", _RUNS["replay"]).over(category_window.orderBy("month")),
    )
    return aligned.where(F.col("month") > last_month).select(
        "category", (F.col("month") - last_month).alias("step"), *_RUNS
    )


def _pairs_with_hierarchy(
    tables: Tables, categories: DataFrame, last_month: int, plan_months: int
) -> DataFrame:
    """Return both runs' weights, last year's monthly sales and the hierarchy columns per product and customer."""
    facts = union_all([tables[SALES], tables[FORECASTS]]).withColumn(
        "ahead", month_index("date") - last_month
    )
    sold = F.col("sold_quantity")
    months_ahead = F.col("ahead")

    def allocation_weight(lag: int) -> Column:
        step = months_ahead + lag
        decayed_sales = sold * F.pow(_MONTHLY_DECAY, -step)
        planned = F.col("forecast_quantity")
        raw_weight = F.sum(
            F.when(step <= 0, decayed_sales).when(step <= plan_months, planned)
        )
        return F.when(raw_weight < 0, 0.0).otherwise(raw_weight)

    pairs = facts.groupBy(*PRODUCT_CUSTOMER).agg(
        *(allocation_weight(lag).alias(f"{run}_weight") for run, lag in _RUNS.items()),
        *(
            F.sum(F.when(months_ahead + MONTHS_PER_YEAR == step, sold)).alias(
                f"sold{step}"
            )
            for step in _STEPS
        ),
    )
    divisions = (
        tables[PRODUCTS]
        .groupBy("category")
        .agg(F.mode("division", deterministic=True).alias("division"))
    )
    return (
        pairs.where(all_not_null("forecast_weight"))
        .join(categories, "product_code", "left")
        .transform(join_summary, divisions, ["category"])
        .join(
            get_min_per_key(tables[CUSTOMERS], ["customer_code"], "market"),
            "customer_code",
            "left",
        )
        .join(get_market_geography(tables[MARKETS]), "market", "left")
        .withColumns({name: or_unknown(name) for name in _MEMBER_COLUMNS})
    )


def _aggregate_by_member(pairs: DataFrame) -> DataFrame:
    """Aggregate product-customer pairs by hierarchy level, member and ``source`` category."""
    level = first_matching_label(
        **{
            name: F.grouping(columns[-1]) == 0 if columns else F.lit(True)
            for name, columns in LEVELS.items()
        }
    )
    return (
        pairs.withColumn("source", F.col("category"))
        .groupingSets(
            [["source", *columns] for columns in LEVELS.values()],
            "source",
            *_MEMBER_COLUMNS,
        )
        .agg(
            level.alias("level"),
            *(F.sum(f"{run}_weight").alias(f"{run}_weight") for run in _RUNS),
            F.array(*(F.sum(f"sold{step}") for step in _STEPS)).alias("last_year"),
        )
    )
