"""Jobs that build and publish sets of related reports."""

from pyspark.sql import DataFrame, SparkSession

from tallyfall.operators import categories
from tallyfall.plans.costs import top_unit_costs
from tallyfall.sources import PathOrTables, open_tables
from tallyfall.sources.base import Tables
from tallyfall.sources.scratch import materialize
from tallyfall.sources.store import TableStore

COST_REVIEW = "manufacturing_cost_review"


def manufacturing_cost_review(
    spark: SparkSession, data: PathOrTables, output: str | None = None
) -> DataFrame:
    """Publish and return the manufacturing cost review: totals, four margins and profit share per category and year.

    Also publishes four supporting reports: top unit costs, margins of the highest-cost categories,
    yearly profit distribution and the correlation between cost and profit.
    """
    with TableStore(spark, output).publish() as snapshot:
        snapshot.write_all(cost_review_pack(spark, open_tables(spark, data)))
    return snapshot[COST_REVIEW]


def cost_review_pack(spark: SparkSession, tables: Tables) -> dict[str, DataFrame]:
    """Build the cost review and its four supporting reports, keyed by name, from a single scan of the waterfall."""
    totals_df = materialize(categories.category_sums(tables))
    return {
        COST_REVIEW: categories.cost_review(totals_df),
        "top_unit_costs": top_unit_costs(spark, tables),
        "shortlist_margins": categories.summarise_selected_categories(totals_df),
        "profit_distribution": categories.profit_shares(totals_df, tables),
        "cost_profit_correlation": categories.cost_profit_correlation_matrix(totals_df),
    }
