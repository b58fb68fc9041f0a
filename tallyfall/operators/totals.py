"""Exact waterfall aggregates, computed without building the row-level waterfall.

The waterfall has one row per sale and combination of lookup matches. All measures are linear, so match counts
are sufficient: each table is pre-aggregated by join key, and each join multiplies the sums by its match count.
This avoids join fan-out from duplicate keys, and lets the five smaller lookups join to yearly aggregates
instead of individual sales.

Each aggregate row represents ``pnl_rows`` waterfall rows. Rows are merged only if they have the same null
pattern, so nulls propagate exactly as they do at row level.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfall.functions import each
from tallyfall.functions.dates import month_index
from tallyfall.functions.measures import MEASURES, SUBTOTALS, Rate
from tallyfall.functions.money import (
    FIXED_POINT_SCALE_FACTOR,
    multiply,
    to_scaled_integer,
)
from tallyfall.functions.predicates import all_not_null
from tallyfall.operators.cleaning import with_fiscal_year
from tallyfall.operators.joins import (
    fits_broadcast,
    reset_output_partitioning,
    union_all,
)
from tallyfall.operators.lookups import (
    LOOKUPS,
    join_customer_terms,
    join_prices_and_costs,
    lookup_table,
)
from tallyfall.operators.waterfall import is_waterfall, get_unpriced_sales
from tallyfall.schemas import (
    CUSTOMERS,
    FREIGHT,
    POST_INVOICE,
    PRE_INVOICE,
    PRICES,
    PRODUCT_YEAR,
    SALE_KEY,
    SALES,
    UNIT_COSTS,
)
from tallyfall.sources.base import Tables
from tallyfall.sources.scratch import materialize

_COUNT_COLUMNS = ("pnl_rows", "sold_quantity")
_PRODUCT_YEAR_CUSTOMER = (*PRODUCT_YEAR, "customer_code")


def aggregate_waterfall(
    tables: Tables, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return partial sums of ``pnl_rows``, ``sold_quantity`` and ``measures`` per product, fiscal year and ``by``.

    A group may have several rows. Measures are fixed-point integers (ticks), so ties and break-even results don't
    depend on partitioning; sum them with ``sum_of_ticks``. ``by`` may include ``month``, ``customer_code`` and
    customer attributes. ``is_complete`` flags rows where all measures are non-null. A prepared dataset is
    aggregated directly if it provides all requested measures and grouping columns.
    """
    keys = [*PRODUCT_YEAR, *by]
    if is_waterfall(tables[SALES]) and {*measures, *by} <= {
        *SUBTOTALS,
        "month",
        "customer_code",
    }:
        return _aggregate_stored_waterfall(tables[SALES], measures, keys)

    rates = list(
        dict.fromkeys(rate for name in measures for rate in MEASURES[name].rates)
    )
    sales_df = get_unpriced_sales(tables)
    post_invoice_rates = [rate for rate in rates if rate.lookup == POST_INVOICE]
    totals_df = (
        _with_deductions(sales_df, tables, post_invoice_rates, by)
        if post_invoice_rates
        else _with_deduction_match_counts(sales_df, tables, by)
    )
    totals_df = _with_customer_rates(totals_df, tables, rates, by)
    if "customer_code" not in by:
        totals_df = _merge_totals(
            totals_df,
            [*keys, "is_complete"],
            ["sold_quantity", *(rate.name for rate in rates)],
        )
    return reset_output_partitioning(
        _compute_measures(totals_df, tables, measures).select(
            *keys, "is_complete", *_COUNT_COLUMNS, *measures
        )
    )


def aggregate_yearly_quantities(sales_df: DataFrame) -> DataFrame:
    """Sum ``sold_quantity`` per product and fiscal year, counting non-null quantities as ``sales_rows``."""
    valid_df = with_fiscal_year(
        sales_df.where(all_not_null("date", "product_code", "sold_quantity"))
    )
    return valid_df.groupBy(*PRODUCT_YEAR).agg(
        F.sum("sold_quantity").alias("sold_quantity"), F.count("*").alias("sales_rows")
    )


def aggregate_lookup(
    tables: Tables,
    name: str,
    rates: Sequence[Rate] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate a lookup by join key and ``by`` into a row count and fixed-point sums of ``rates``.

    Read the count with ``matches(name)``. ``rates`` defaults to the lookup's value columns. Rows with a null
    rate are grouped separately and have a null sum. If only the count is requested, unique keys are omitted,
    since a single match and no match both count as 1.
    """
    join_keys, value_cols, _ = LOOKUPS[name]
    rates = (
        [Rate(name, (value_col,)) for value_col in value_cols]
        if rates is None
        else rates
    )
    rate_sums = (
        to_scaled_integer(F.sum(rate.value())).alias(rate.name) for rate in rates
    )
    null_flags = {f"without_{rate.name}": rate.value().isNull() for rate in rates}
    valid_df = (
        lookup_table(tables, name)
        .where(all_not_null(*join_keys))
        .withColumns(null_flags)
    )
    aggregated_df = valid_df.groupBy(*join_keys, *by, *null_flags).agg(
        F.count("*").alias(f"{name}_matches"), *rate_sums
    )
    return reset_output_partitioning(
        aggregated_df.drop(*null_flags)
        if rates or by
        else aggregated_df.where(matches(name) > 1)
    )


def matches(lookup: str) -> Column:
    """Return a row's match count after a join to ``aggregate_lookup``. Unmatched rows count as 1."""
    return F.coalesce(f"{lookup}_matches", F.lit(1))


def repeated(
    totals_df: DataFrame, sum_cols: Sequence[str], multiplier: Column
) -> DataFrame:
    """Scale ``sum_cols`` as if each row occurred ``multiplier`` times."""
    return totals_df.withColumns(
        {name: multiply(name, multiplier) for name in sum_cols}
    )


def _with_deduction_match_counts(
    sales_df: DataFrame, tables: Tables, by: Sequence[str]
) -> DataFrame:
    """Weight sales by their post-invoice match count, for queries that need no post-invoice rate.

    Only duplicate keys affect the result. For a large table they are materialized, so Spark knows how few there
    are before shuffling any sales. Sales are pre-aggregated per customer only when that avoids a row-level
    shuffle in the customer lookup joins.
    """
    duplicate_keys_df = aggregate_lookup(tables, POST_INVOICE, rates=())
    if not fits_broadcast(tables[POST_INVOICE]):
        duplicate_keys_df = materialize(duplicate_keys_df)
    match_count = matches(POST_INVOICE)
    weighted_df = sales_df.join(
        duplicate_keys_df, LOOKUPS[POST_INVOICE].keys, "left"
    ).withColumns(
        {
            "pnl_rows": match_count,
            "sold_quantity": F.col("sold_quantity") * match_count,
            "month": month_index("date"),
        }
    )
    if "month" in by or all(
        fits_broadcast(tables[name]) for name in (PRE_INVOICE, CUSTOMERS)
    ):
        return weighted_df
    return _merge_totals(weighted_df, _PRODUCT_YEAR_CUSTOMER, ["sold_quantity"])


def _with_deductions(
    sales_df: DataFrame, tables: Tables, rates: Sequence[Rate], by: Sequence[str]
) -> DataFrame:
    """Combine sales with their post-invoice deductions. Each output rate column holds quantity times rate.

    Each key yields up to three rows, for combinations with valid rates, missing rates and a null quantity.
    """
    deductions_df = lookup_table(tables, POST_INVOICE).where(all_not_null(*SALE_KEY))
    has_rates = all_not_null(*LOOKUPS[POST_INVOICE].values)
    input_dfs = [
        sales_df.select(*SALE_KEY, "sold_quantity", F.lit(True).alias("is_sale")),
        deductions_df.select(
            *SALE_KEY,
            *(F.when(has_rates, rate.value()).alias(rate.name) for rate in rates),
        ),
    ]
    quantity = F.sum("sold_quantity")
    quantity_count = F.count("sold_quantity")
    match_count = F.greatest(F.count("*") - F.count("is_sale"), F.lit(1))
    rate_count = F.count(rates[0].name)
    agg_exprs = {
        "rated_rows": quantity_count * rate_count,
        "rated_quantity": quantity * rate_count,
        "unrated_rows": quantity_count * (match_count - rate_count),
        "unrated_quantity": quantity * (match_count - rate_count),
        "empty_rows": (F.count("is_sale") - quantity_count) * match_count,
        **{rate.name: quantity * to_scaled_integer(F.sum(rate.name)) for rate in rates},
    }
    per_key_df = (
        union_all(input_dfs)
        .groupBy(*SALE_KEY)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    totals_df = with_fiscal_year(per_key_df).withColumn("month", month_index("date"))
    if "month" not in by:
        totals_df = totals_df.groupBy(*_PRODUCT_YEAR_CUSTOMER).agg(
            *each(F.sum, agg_exprs)
        )

    rate_cols = [rate.name for rate in rates]
    null_rates = [F.lit(None)] * len(rates)
    stack_expr = F.stack(
        F.lit(3),
        *("rated_rows", "rated_quantity", *rate_cols),
        *("unrated_rows", "unrated_quantity", *null_rates),
        *("empty_rows", F.lit(None), *null_rates),
    )
    keys = [name for name in totals_df.columns if name not in agg_exprs]
    return totals_df.select(*keys, stack_expr.alias(*_COUNT_COLUMNS, *rate_cols)).where(
        F.col("pnl_rows") > 0
    )


def _with_customer_rates(
    totals_df: DataFrame, tables: Tables, rates: Sequence[Rate], by: Sequence[str]
) -> DataFrame:
    """Join the customer, pre-invoice and freight lookups.

    A rate sum already includes its own lookup's matches, so only the other lookups' match counts scale it.
    """
    customer_cols = [
        "market",
        *(label for label in LOOKUPS[CUSTOMERS].labels if label in by),
    ]
    lookups = {
        CUSTOMERS: aggregate_lookup(tables, CUSTOMERS, rates=(), by=customer_cols)
    }
    for name in (PRE_INVOICE, FREIGHT):
        lookups[name] = aggregate_lookup(
            tables, name, [rate for rate in rates if rate.lookup == name]
        )

    def compute_fanout(exclude: str | None = None) -> Column:
        return math.prod(matches(name) for name in lookups if name != exclude)

    weighted_sums = {name: F.col(name) * compute_fanout() for name in _COUNT_COLUMNS}
    for rate in rates:
        weight = (
            F.col("sold_quantity") * compute_fanout(rate.lookup)
            if rate.lookup in lookups
            else compute_fanout()
        )
        weighted_sums[rate.name] = multiply(rate.name, weight)
    is_complete = all_not_null("sold_quantity", *(rate.name for rate in rates))
    return join_customer_terms(totals_df, lookups).withColumns(
        {"is_complete": is_complete, **weighted_sums}
    )


def _compute_measures(
    totals_df: DataFrame, tables: Tables, measures: Sequence[str]
) -> DataFrame:
    """Compute measures from quantities and rate-weighted quantities, using aggregated prices and unit costs."""
    quantity = F.col("sold_quantity")
    price = F.col("gross_price") * matches(UNIT_COSTS)
    manufacturing_spend = multiply(
        "manufacturing_cost", to_scaled_integer(quantity * matches(PRICES))
    )
    weighted_sums = {
        name: F.col(name) * matches(PRICES) * matches(UNIT_COSTS)
        for name in _COUNT_COLUMNS
    }
    for name in measures:
        measure = MEASURES[name]
        amount = multiply(
            price,
            measure.combine(
                to_scaled_integer(quantity),
                [F.col(rate.name) for rate in measure.rates],
            ),
        )
        weighted_sums[name] = (
            measure.take(amount, manufacturing_spend)
            if measure.with_unit_cost
            else amount
        )
    needs_unit_cost = any(MEASURES[name].with_unit_cost for name in measures)
    costs_df = aggregate_lookup(
        tables, UNIT_COSTS, rates=None if needs_unit_cost else ()
    )
    lookups = {PRICES: aggregate_lookup(tables, PRICES), UNIT_COSTS: costs_df}
    is_complete = F.col("is_complete") & all_not_null(
        "gross_price", *(["manufacturing_cost"] if needs_unit_cost else [])
    )
    return join_prices_and_costs(totals_df, lookups).withColumns(
        {"is_complete": is_complete, **weighted_sums}
    )


def _aggregate_stored_waterfall(
    waterfall_df: DataFrame, measures: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    decimal_amounts = {name: F.col(name).cast("decimal(26,10)") for name in measures}
    sales_df = waterfall_df.withColumns(
        {"month": month_index("date"), "pnl_rows": F.lit(1), **decimal_amounts}
    )
    scaled_amounts = {
        name: to_scaled_integer(F.col(name)) * FIXED_POINT_SCALE_FACTOR
        for name in measures
    }
    totals_df = _merge_totals(sales_df, keys, ["sold_quantity", *measures])
    return totals_df.withColumns(
        {"is_complete": all_not_null(*measures), **scaled_amounts}
    )


def _merge_totals(
    totals_df: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Sum rows that have the same ``keys`` and the same null pattern in ``sum_cols``."""
    null_mask = sum(
        F.isnull(name).cast("int") * 2**bit for bit, name in enumerate(sum_cols)
    )
    merged_df = totals_df.groupBy(*keys, null_mask.alias("gaps")).agg(
        *each(F.sum, ("pnl_rows", *sum_cols))
    )
    return merged_df.drop("gaps")
