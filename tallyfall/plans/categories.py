"""Revenue and profit by product category.

All queries also support prepared datasets, where they aggregate the stored waterfall without joining lookups.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfall.functions.numbers import to_millions
from tallyfall.operators import categories
from tallyfall.operators.categories import (
    HIGH_COST_CATEGORIES,
    MARGINS,
    MIN_LABELLED_SHARE,
)
from tallyfall.operators.periods import filter_by_fiscal_years
from tallyfall.sources import PathOrTables, open_tables

_CHARTED_MEASURES = ["manufacturing_cost_millions", "net_profit_millions", *MARGINS]
_CHARTED_YEARS = (2018, 2019, 2020, 2021, 2022)


def revenue_by_category(
    spark: SparkSession, data: PathOrTables, by: str = "category"
) -> DataFrame:
    """Return gross sales in millions for every fiscal year and category, with 0 where there are no sales."""
    return categories.yearly_millions(open_tables(spark, data), "gross_sales", by)


def profit_by_category(
    spark: SparkSession, data: PathOrTables, by: str = "category"
) -> DataFrame:
    """Return net profit in millions for every fiscal year and category, with 0 where there are no sales."""
    return categories.yearly_millions(open_tables(spark, data), "net_profit", by)


def top_categories_by_revenue(
    spark: SparkSession, data: PathOrTables, k: int = 3, by: str = "category"
) -> DataFrame:
    """Return the top ``k`` categories per fiscal year by rounded gross sales, breaking ties by name."""
    return categories.top_k_per_year(
        revenue_by_category(spark, data, by), "gross_sales_millions", k, by
    )


def top_categories_by_profit(
    spark: SparkSession, data: PathOrTables, k: int = 3, by: str = "category"
) -> DataFrame:
    """Return the top ``k`` categories per fiscal year by rounded net profit, breaking ties by name."""
    return categories.top_k_per_year(
        profit_by_category(spark, data, by), "net_profit_millions", k, by
    )


def top_category_history(
    spark: SparkSession, data: PathOrTables, k: int = 3, by: str = "category"
) -> DataFrame:
    """Return the full yearly revenue history of each category that ranked in the top ``k`` in any year."""
    ranked_df = categories.with_yearly_ranks(
        revenue_by_category(spark, data, by), "gross_sales_millions", by
    )
    best_rank_df = ranked_df.withColumn(
        "best_position", F.min("position").over(Window.partitionBy(by))
    )
    return best_rank_df.where(F.col("best_position") <= k).select(
        by, "fiscal_year", "gross_sales_millions"
    )


def category_financials(
    spark: SparkSession,
    data: PathOrTables,
    by: str = "category",
    weighted: bool = False,
) -> DataFrame:
    """Return manufacturing cost, cost of goods, gross sales, net sales and profit in millions, per category and year.

    Manufacturing cost sums the unit cost once per sale, or unit cost times quantity if ``weighted``.
    """
    return categories.in_millions(
        categories.category_sums(open_tables(spark, data), by, weighted)
    )


def category_margins(
    spark: SparkSession,
    data: PathOrTables,
    by: str = "category",
    weighted: bool = False,
) -> DataFrame:
    """Return ``category_financials`` with four margins and each category's share of yearly profit."""
    return categories.cost_review(
        categories.category_sums(open_tables(spark, data), by, weighted)
    )


def shortlist_margins(
    spark: SparkSession,
    data: PathOrTables,
    shortlist: Sequence[str] = HIGH_COST_CATEGORIES,
) -> DataFrame:
    """Return manufacturing cost, margins and bar chart labels for the ``shortlist`` categories, in list order."""
    return categories.summarise_selected_categories(
        categories.category_sums(open_tables(spark, data)), shortlist
    )


def profit_share_ranking(
    spark: SparkSession, data: PathOrTables, fiscal_year: int = 2021
) -> DataFrame:
    """Rank categories by their share of net profit in ``fiscal_year``, in descending order."""
    tables = filter_by_fiscal_years(open_tables(spark, data), [fiscal_year])
    year_window = Window.partitionBy("fiscal_year")
    return categories.with_profit_share(categories.category_sums(tables)).select(
        "fiscal_year",
        F.row_number()
        .over(year_window.orderBy(F.desc("net_profit_percentage"), "category"))
        .alias("share_position"),
        "category",
        to_millions("net_profit").alias("net_profit_millions"),
        to_millions(F.sum("net_profit").over(year_window)).alias(
            "total_net_profit_millions"
        ),
        "net_profit_percentage",
    )


def profit_distribution(
    spark: SparkSession, data: PathOrTables, min_share: float = MIN_LABELLED_SHARE
) -> DataFrame:
    """Return every category's share of yearly net profit. Shares below ``min_share`` percent get no chart label."""
    tables = open_tables(spark, data)
    return categories.profit_shares(categories.category_sums(tables), tables, min_share)


def cost_profit_correlation(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Compute the correlation between manufacturing cost and net profit across categories and years."""
    return categories.cost_profit_correlation_matrix(
        categories.category_sums(open_tables(spark, data))
    )


def category_year_matrix(
    spark: SparkSession, data: PathOrTables, years: Sequence[int] = _CHARTED_YEARS
) -> DataFrame:
    """Pivot each category's cost, profit and four margins into one ``fy<year>`` column per fiscal year."""
    unpivoted_df = category_margins(spark, data).unpivot(
        ["category", "fiscal_year"], _CHARTED_MEASURES, "measure", "value"
    )
    pivot_exprs = (
        F.max(F.when(F.col("fiscal_year") == year, F.col("value"))).alias(f"fy{year}")
        for year in years
    )
    return unpivoted_df.groupBy("measure", "category").agg(*pivot_exprs)
