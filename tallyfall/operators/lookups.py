"""Pricing lookup tables and their joins to sales.

Lookups are left equi-joins: unmatched rows get nulls, null keys never match, and duplicate lookup keys
fan out the sale. ``lookup_coverage`` measures how often each case occurs, and ``validated_sales_pnl``
quarantines the affected sales.
"""

from collections.abc import Mapping
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfall.functions.predicates import all_not_null
from tallyfall.operators.cleaning import cast_customer_code
from tallyfall.operators.joins import (
    fits_broadcast,
    reset_output_partitioning,
    compute_salt_counts,
    salted_left_join,
)
from tallyfall.operators.ranking import top_k_per_group
from tallyfall.schemas import (
    CUSTOMER_YEAR,
    CUSTOMERS,
    FREIGHT,
    POST_INVOICE,
    PRE_INVOICE,
    PRICES,
    PRODUCT_YEAR,
    UNIT_COSTS,
)
from tallyfall.sources.base import Tables


class Lookup(NamedTuple):
    """A lookup table's join keys, value columns for the waterfall, and label columns for reports."""

    keys: list[str]
    values: list[str]
    labels: tuple[str, ...] = ()


# Listed in the order the waterfall uses them.
LOOKUPS = {
    PRICES: Lookup(PRODUCT_YEAR, ["gross_price"]),
    PRE_INVOICE: Lookup(CUSTOMER_YEAR, ["pre_invoice_discount_pct"]),
    # Sorting in this key order improves locality: adjacent rows probe the same entries in later lookups.
    POST_INVOICE: Lookup(
        ["customer_code", "product_code", "date"],
        ["discounts_pct", "other_deductions_pct"],
    ),
    UNIT_COSTS: Lookup(PRODUCT_YEAR, ["manufacturing_cost"]),
    CUSTOMERS: Lookup(["customer_code"], ["market"], ("platform", "channel")),
    FREIGHT: Lookup(["market", "fiscal_year"], ["freight_pct", "other_cost_pct"]),
}

_JOIN_STAGES = (
    (POST_INVOICE,),
    (PRE_INVOICE,),
    (CUSTOMERS, FREIGHT),
    (PRICES, UNIT_COSTS),
)

# Maps each skewed lookup to its ``compute_salt_counts`` expression.
SaltCounts = Mapping[str, Column]
_UNSALTED: SaltCounts = MappingProxyType({})


def lookup_table(tables: Tables, name: str) -> DataFrame:
    """Return a lookup table with its join keys renamed and cast to match sales."""
    keys, values, labels = LOOKUPS[name]
    table = cast_customer_code(tables[name]).withColumnRenamed(
        "cost_year", "fiscal_year"
    )
    return table.select(*keys, *values, *labels)


def compute_lookup_salt_counts(lookups: Tables) -> SaltCounts:
    """Compute salt counts for raw lookups, whose keys may be heavily duplicated. Omits lookups without skew."""
    salt_counts = {
        name: compute_salt_counts(lookup, LOOKUPS[name].keys)
        for name, lookup in lookups.items()
    }
    return {
        name: salt_count
        for name, salt_count in salt_counts.items()
        if salt_count is not None
    }


def join_lookups(
    sales: DataFrame, lookups: Tables, salts: SaltCounts = _UNSALTED
) -> DataFrame:
    """Left-join whichever of the six lookups are provided, scanning sales once.

    Post-invoice deductions are as large as sales, so they are joined first, while rows are still narrow.
    Skewed lookups always go last, so the rows they fan out are not shuffled again.
    """
    for stage in sorted(
        _JOIN_STAGES, key=lambda names: any(name in salts for name in names)
    ):
        sales = (
            join_prices_and_costs(sales, lookups, salts)
            if PRICES in stage
            else _join_named_lookups(sales, lookups, salts, *stage)
        )
    return sales


def join_prices_and_costs(
    df: DataFrame, lookups: Tables, salts: SaltCounts = _UNSALTED
) -> DataFrame:
    """Join the list price and unit cost on product and fiscal year.

    If both lookups are large and neither is skewed, they are joined to each other first. The result is the same,
    but AQE can split a skewed product in a single join, and not in two consecutive joins on the same keys.
    """
    names = (PRICES, UNIT_COSTS)
    if any(
        name not in lookups or name in salts or fits_broadcast(lookups[name])
        for name in names
    ):
        return _join_named_lookups(
            df, lookups, salts, *sorted(names, key=salts.__contains__)
        )
    prices, costs = (lookups[name].where(all_not_null(*PRODUCT_YEAR)) for name in names)
    return df.join(prices.join(costs, PRODUCT_YEAR, "full"), PRODUCT_YEAR, "left")


def join_customer_terms(df: DataFrame, lookups: Tables) -> DataFrame:
    """Join the pre-invoice discount, customer attributes and market freight rates for each customer and year."""
    return _join_named_lookups(df, lookups, _UNSALTED, PRE_INVOICE, CUSTOMERS, FREIGHT)


def _join_named_lookups(
    df: DataFrame, lookups: Tables, salts: SaltCounts, *names: str
) -> DataFrame:
    for name in names:
        if name in lookups:
            df = salted_left_join(
                df, lookups[name], LOOKUPS[name].keys, salts.get(name)
            )
    return df


def get_min_per_key(lookup: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Deduplicate a lookup to the minimum non-null value per non-null key, to prevent join fan-out."""
    min_values = (
        lookup.where(all_not_null(*keys, value_col))
        .groupBy(*keys)
        .agg(F.min(value_col).alias(value_col))
    )
    return reset_output_partitioning(min_values)


def get_min_prices(tables: Tables) -> DataFrame:
    """Return the minimum ``gross_price`` per product and fiscal year."""
    return get_min_per_key(tables[PRICES], PRODUCT_YEAR, "gross_price")


def get_product_categories(products: DataFrame, by: str = "category") -> DataFrame:
    """Return distinct product-category pairs, with each pair's dimension row count as ``listings``."""
    non_null_rows = products.where(all_not_null("product_code", by))
    return reset_output_partitioning(
        non_null_rows.groupBy("product_code", by).agg(F.count("*").alias("listings"))
    )


def get_market_geography(markets: DataFrame) -> DataFrame:
    """Deduplicate to one region and sub-zone per market, keeping the first by name with nulls last."""
    order_by = [F.asc_nulls_last("region"), F.asc_nulls_last("sub_zone")]
    return reset_output_partitioning(
        top_k_per_group(markets, ["market"], order_by, 1).select(
            "market", "sub_zone", "region"
        )
    )
