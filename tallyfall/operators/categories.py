"""Category reports over waterfall totals.

``by`` is the product attribute to group by and defaults to ``category``. It should have low cardinality,
like ``division`` or ``segment``, because each year's values are ranked in a single task.
"""

from collections import UserDict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfall.functions import each
from tallyfall.functions.money import multiply, sum_of_ticks, to_scaled_integer
from tallyfall.functions.numbers import or_zero, percent, to_millions, zero_invalid
from tallyfall.functions.predicates import all_not_null
from tallyfall.functions.text import format_label
from tallyfall.operators.lookups import get_product_categories
from tallyfall.operators.ranking import filter_in_order, percent_of_total
from tallyfall.operators.statistics import correlation_matrix
from tallyfall.operators.totals import (
    matches,
    repeated,
    aggregate_lookup,
    aggregate_waterfall,
)
from tallyfall.schemas import PRODUCT_YEAR, PRODUCTS, UNIT_COSTS
from tallyfall.sources.base import Tables
from tallyfall.sources.scratch import materialize

_SUMMED_MEASURES = ("cost_of_goods", "gross_sales", "net_sales", "net_profit")
AMOUNTS = ("manufacturing_cost", *_SUMMED_MEASURES)
MARGINS = (
    "manufacturing_gross_margin_pct",
    "gross_margin_pct",
    "net_profit_gross_sales_margin_pct",
    "net_profit_net_sales_margin_pct",
)

# Categories with the highest manufacturing cost, in chart order.
HIGH_COST_CATEGORIES = (
    "Studio Notebook",
    "Rugged Notebook",
    "Tower Workstation",
    "Travel Notebook",
    "Compute Modules",
)

# Chart bars up to this value in millions, and slices below this percentage, are too small to label.
MIN_LABELLED_MILLIONS = 0.01
MIN_LABELLED_SHARE = 3.0


class PreaggregatedTables(UserDict):
    """Tables whose waterfall totals are eagerly materialized once and reused across category reports."""

    def __init__(self, tables: Tables):
        super().__init__(tables)
        self.totals = materialize(
            aggregate_waterfall(tables, _SUMMED_MEASURES).drop("is_complete")
        )


def _product_totals(tables: Tables, measures: Sequence[str]) -> DataFrame:
    if isinstance(tables, PreaggregatedTables) and set(measures) <= set(
        _SUMMED_MEASURES
    ):
        return tables.totals
    return aggregate_waterfall(tables, measures)


def densify_sums(
    sums: DataFrame, measure: str, tables: Tables, by: str = "category"
) -> DataFrame:
    """Return a row for every category in the products table and fiscal year in ``sums``, filling gaps with 0."""
    entry = F.when(all_not_null(by), F.struct(by, measure))
    return (
        sums.groupBy("fiscal_year")
        .agg(F.map_from_entries(F.collect_list(entry)).alias("sums"))
        .withColumn("listed", tables[PRODUCTS].agg(F.collect_set(by)).scalar())
        .withColumn(by, F.explode("listed"))
        .select(
            "fiscal_year",
            by,
            or_zero(F.try_element_at("sums", F.col(by))).alias(measure),
        )
    )


def sum_by_category(
    totals: DataFrame,
    products: DataFrame,
    amounts: Sequence[str],
    by: str,
    period: str,
    how: str = "inner",
) -> DataFrame:
    """Compute exact sums per category and non-null period, counting each total once per matching ``products`` row.

    If ``how`` is "left", unmatched products are summed under a null category.
    """
    joined = totals.where(all_not_null(period)).join(
        get_product_categories(products, by), "product_code", how
    )
    weighted_totals = repeated(joined, amounts, F.coalesce("listings", F.lit(1)))
    return weighted_totals.groupBy(by, period).agg(*each(sum_of_ticks, amounts))


def yearly_millions(tables: Tables, measure: str, by: str = "category") -> DataFrame:
    """Return ``<measure>_millions``, to four decimals, for every product category and fiscal year with sales."""
    sums = sum_by_category(
        _product_totals(tables, [measure]),
        tables[PRODUCTS],
        [measure],
        by,
        "fiscal_year",
        "left",
    )
    millions = to_millions(measure, places=4).alias(f"{measure}_millions")
    return densify_sums(sums, measure, tables, by).select("fiscal_year", by, millions)


def with_yearly_ranks(
    yearly_df: DataFrame, value_col: str, by: str = "category"
) -> DataFrame:
    """Add each row's ``position`` within its year, with ties broken by name, and its dense ``rank``."""
    year_window = Window.partitionBy("fiscal_year")
    return yearly_df.withColumns(
        {
            "position": F.row_number().over(year_window.orderBy(F.desc(value_col), by)),
            "rank": F.dense_rank().over(year_window.orderBy(F.desc(value_col))),
        }
    )


def top_k_per_year(
    yearly_df: DataFrame, value_col: str, k: int, by: str = "category"
) -> DataFrame:
    """Return the top ``k`` rows per year. Tied rows share a rank, but no year returns more than ``k`` rows."""
    ranked = with_yearly_ranks(yearly_df, value_col, by)
    return ranked.where(F.col("position") <= k).select(
        "fiscal_year", "rank", by, value_col
    )


def category_sums(
    tables: Tables, by: str = "category", weighted: bool = False
) -> DataFrame:
    """Compute exact sums of the five ``AMOUNTS`` per category and fiscal year with sales.

    By business convention, ``manufacturing_cost`` adds the unit cost once per sale, regardless of quantity;
    ``weighted`` multiplies it by the quantity instead. Unit costs are joined a second time, so a duplicate
    cost key fans out its sales again. Each sum ignores nulls independently.
    """
    totals = _product_totals(tables, _SUMMED_MEASURES).join(
        aggregate_lookup(tables, UNIT_COSTS), PRODUCT_YEAR, "left"
    )
    cost = multiply(
        "manufacturing_cost",
        to_scaled_integer(F.col("sold_quantity" if weighted else "pnl_rows")),
    )
    totals_with_cost = repeated(
        totals, _SUMMED_MEASURES, matches(UNIT_COSTS)
    ).withColumn("manufacturing_cost", cost)
    sums = sum_by_category(
        totals_with_cost, tables[PRODUCTS], AMOUNTS, by, "fiscal_year"
    )
    return sums.withColumns({name: or_zero(name) for name in AMOUNTS})


def in_millions(sums: DataFrame) -> DataFrame:
    """Replace each of the ``AMOUNTS`` with an unrounded ``<name>_millions`` column."""
    scaled = {name: to_millions(name).alias(f"{name}_millions") for name in AMOUNTS}
    return sums.select(*(scaled.get(name, name) for name in sums.columns))


def with_margins(sums: DataFrame) -> DataFrame:
    """Add the four ``MARGINS`` as ratios of sums, using 0 where the denominator is 0.

    Unlike the per-sale metric, a category's ``gross_margin_pct`` is based on gross sales.
    """
    gross = F.col("gross_sales")
    margins = (
        percent(gross - F.col("manufacturing_cost"), gross),
        percent(gross - F.col("cost_of_goods"), gross),
        percent("net_profit", gross),
        percent("net_profit", "net_sales"),
    )
    return sums.withColumns(
        {
            name: zero_invalid(margin)
            for name, margin in zip(MARGINS, margins, strict=True)
        }
    )


def with_profit_share(sums: DataFrame) -> DataFrame:
    """Add ``net_profit_percentage``: the row's share of its year's total profit, or null if that total is 0."""
    return sums.withColumn(
        "net_profit_percentage", percent_of_total("net_profit", by="fiscal_year")
    )


def cost_review(sums: DataFrame) -> DataFrame:
    """Add margins and profit share to the output of ``category_sums``, and convert the amounts to millions."""
    return (
        sums.transform(with_margins).transform(with_profit_share).transform(in_millions)
    )


def summarise_selected_categories(
    sums: DataFrame, categories: Sequence[str] = HIGH_COST_CATEGORIES
) -> DataFrame:
    """Return the manufacturing cost, its chart label and the margins for the given ``categories``."""
    cost = F.col("manufacturing_cost_millions")
    label = F.when(cost > MIN_LABELLED_MILLIONS, format_label(cost))
    selected = filter_in_order(sums, "category", categories, "list_position")
    return in_millions(with_margins(selected)).select(
        "list_position",
        "category",
        "fiscal_year",
        cost,
        *MARGINS,
        label.alias("cost_label"),
    )


def profit_shares(
    sums: DataFrame, tables: Tables, min_share: float = MIN_LABELLED_SHARE
) -> DataFrame:
    """Return every product category's profit share for each year in ``sums``, numbered by ascending profit."""
    year_window = Window.partitionBy("fiscal_year")
    dense_sums = densify_sums(sums, "net_profit", tables)
    # Round off floating-point error so that a share of exactly 3 or 12.345 can't cross a threshold or rounding boundary.
    share = F.round("net_profit_percentage", 10)
    return with_profit_share(dense_sums).select(
        "fiscal_year",
        F.row_number()
        .over(year_window.orderBy("net_profit", "category"))
        .alias("slice_position"),
        "category",
        to_millions("net_profit").alias("net_profit_millions"),
        "net_profit_percentage",
        (share < min_share).alias("is_small"),
        F.when(share >= min_share, format_label(share, "%")).alias("share_label"),
    )


def cost_profit_correlation_matrix(sums: DataFrame) -> DataFrame:
    """Compute the correlation matrix of manufacturing cost and net profit over the rows of ``category_sums``."""
    return correlation_matrix(
        in_millions(sums), ["manufacturing_cost_millions", "net_profit_millions"]
    )
