"""Manufacturing cost queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfall.functions.money import sum_of_ticks
from tallyfall.functions.numbers import as_double, or_zero, percent, ratio
from tallyfall.functions.predicates import all_not_null
from tallyfall.operators.lookups import get_product_categories
from tallyfall.operators.ranking import top_k
from tallyfall.operators.statistics import summarise_distribution
from tallyfall.operators.totals import (
    matches,
    aggregate_lookup,
    aggregate_yearly_quantities,
)
from tallyfall.operators.waterfall import open_raw_tables
from tallyfall.schemas import PRICES, PRODUCT_YEAR, PRODUCTS, SALES, UNIT_COSTS
from tallyfall.sources import PathOrTables, open_tables
from tallyfall.sources.base import Tables

_CATEGORY_YEAR = ["category", "cost_year"]
_QUARTILES = {"lower_quartile": 0.25, "median_cost": 0.5, "upper_quartile": 0.75}


def _get_costs_with_category(tables: Tables) -> DataFrame:
    costs_df = tables[UNIT_COSTS].where(all_not_null("cost_year", "manufacturing_cost"))
    return costs_df.join(get_product_categories(tables[PRODUCTS]), "product_code")


def top_unit_costs(spark: SparkSession, data: PathOrTables, k: int = 10) -> DataFrame:
    """Return the top ``k`` category-year pairs by mean unit cost, not weighted by sales volume."""
    mean_cost = F.sum(F.col("manufacturing_cost") * F.col("listings")).cast(
        "decimal(25,10)"
    ) / F.sum("listings")
    mean_costs_df = (
        _get_costs_with_category(open_tables(spark, data))
        .groupBy(*_CATEGORY_YEAR)
        .agg(mean_cost.alias("mean"))
    )
    return top_k(
        mean_costs_df, [F.desc("mean"), *_CATEGORY_YEAR], k, "cost_position"
    ).select(
        "cost_position",
        *_CATEGORY_YEAR,
        as_double("mean").alias("avg_manufacturing_cost")
    )


def unit_cost_distribution(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Return the range, exact quartiles and standard deviation of unit costs per category and year."""
    costs_df = _get_costs_with_category(open_tables(spark, data))
    return summarise_distribution(
        costs_df, _CATEGORY_YEAR, "manufacturing_cost", _QUARTILES, F.col("listings")
    ).withColumnsRenamed(
        {
            "rows": "cost_rows",
            "lowest": "min_cost",
            "highest": "max_cost",
            "stddev": "cost_stddev",
        }
    )


def weighted_manufacturing_margin(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Return manufacturing spend and margin per category and year, weighting unit costs by units sold.

    A sale counts once per combination of matching price, cost and product rows. To avoid join fan-out,
    all four tables are pre-aggregated by key and the sums are scaled by match counts.
    """
    tables = open_raw_tables(spark, data)
    units = F.col("sold_quantity") * F.col("listings")
    price_matches = matches(PRICES)
    cost_matches = matches(UNIT_COSTS)
    totals_df = (
        aggregate_yearly_quantities(tables[SALES])
        .join(aggregate_lookup(tables, PRICES), PRODUCT_YEAR)
        .join(aggregate_lookup(tables, UNIT_COSTS), PRODUCT_YEAR)
        .where(all_not_null("gross_price", "manufacturing_cost"))
        .join(get_product_categories(tables[PRODUCTS]), "product_code")
        .groupBy("category", "fiscal_year")
        .agg(
            F.sum(units * price_matches * cost_matches).alias("sold_quantity"),
            sum_of_ticks(
                F.col("gross_price") * (units * cost_matches), decimals=10
            ).alias("gross"),
            sum_of_ticks(
                F.col("manufacturing_cost") * (units * price_matches), decimals=10
            ).alias("spend"),
        )
    )
    return totals_df.select(
        "category",
        "fiscal_year",
        "sold_quantity",
        as_double("gross").alias("gross_sales"),
        as_double("spend").alias("manufacturing_spend"),
        ratio("spend", "sold_quantity").alias("cost_per_unit"),
        or_zero(percent(F.col("gross") - F.col("spend"), "gross")).alias(
            "manufacturing_gross_margin_pct"
        ),
    )
