"""Row-level profit-and-loss waterfall. For aggregates, see ``tallyfall.operators.totals``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyfall.errors import SchemaError
from tallyfall.functions.measures import MEASURES, SUBTOTALS
from tallyfall.functions.numbers import percent
from tallyfall.operators.cleaning import normalize_fact
from tallyfall.operators.joins import reset_output_partitioning
from tallyfall.operators.lookups import (
    join_lookups,
    compute_lookup_salt_counts,
    lookup_table,
)
from tallyfall.schemas import SALES
from tallyfall.sources import PathOrTables, open_tables
from tallyfall.sources.base import Tables

# Table name used by jobs that write the waterfall as a standalone table.
WATERFALL = "sales_pnl"

WATERFALL_COLUMNS = (
    "date",
    "fiscal_year",
    "product_code",
    "customer_code",
    "sold_quantity",
    "gross_sales",
    "net_invoice_sales",
    "net_sales",
    "cost_of_goods",
    "gross_margin_pct",
    "net_profit",
)


def is_waterfall(sales_df: DataFrame) -> bool:
    """Return whether a sales table already has all waterfall columns, as in a prepared dataset."""
    return set(WATERFALL_COLUMNS) <= set(sales_df.columns)


def get_raw_sales(tables: Tables) -> DataFrame:
    """Return the raw sales table.

    Raises ``SchemaError`` for a prepared dataset, whose sales have already fanned out on duplicate lookup keys.
    """
    sales_df = tables[SALES]
    if is_waterfall(sales_df):
        raise SchemaError(
            "this needs the raw tables: the sales of a prepared dataset are already priced"
        )
    return sales_df


def open_raw_tables(spark: SparkSession, data: PathOrTables) -> Tables:
    """Open the tables and validate them with ``get_raw_sales``, for queries that count the original sales."""
    tables = open_tables(spark, data)
    get_raw_sales(tables)
    return tables


def get_unpriced_sales(tables: Tables) -> DataFrame:
    """Return normalized raw sales, ready to join to the lookups."""
    return normalize_fact(get_raw_sales(tables))


def with_rates(lookups: Tables, measures: Iterable[str]) -> dict[str, DataFrame]:
    """Add the rates that ``measures`` need to each lookup, so joins carry the rates instead of their source columns."""
    rates = [rate for name in measures for rate in MEASURES[name].rates]
    return {
        name: lookup_df.withColumns(
            {rate.name: rate.value() for rate in rates if rate.lookup == name}
        )
        for name, lookup_df in lookups.items()
    }


def compute_sales_measures(tables: Tables, measures: Iterable[str]) -> DataFrame:
    """Compute ``measures``, returning one row per sale and combination of matches in the required lookups.

    Unused lookups are not joined. Spark cannot prune those joins itself, as duplicate keys would multiply rows.
    """
    measure_exprs = {name: MEASURES[name].amount() for name in measures}
    required_lookups = {
        lookup for name in measure_exprs for lookup in MEASURES[name].lookups
    }
    sales_df = get_unpriced_sales(tables)
    lookups = {name: lookup_table(tables, name) for name in required_lookups}
    joined_df = join_lookups(
        sales_df,
        with_rates(lookups, measure_exprs),
        compute_lookup_salt_counts(lookups),
    )
    return (
        reset_output_partitioning(joined_df)
        .withColumns(measure_exprs)
        .select(*sales_df.columns, *measure_exprs)
    )


def with_gross_margin_pct(waterfall_df: DataFrame) -> DataFrame:
    """Add ``gross_margin_pct``: net profit as a percentage of net sales, or null when net sales are 0."""
    return waterfall_df.withColumn(
        "gross_margin_pct", percent("net_profit", "net_sales")
    )


def get_sales_waterfall(tables: Tables) -> DataFrame:
    """Return the full row-level waterfall, computed from the raw tables or read from a prepared dataset."""
    sales_df = tables[SALES]
    if not is_waterfall(sales_df):
        sales_df = with_gross_margin_pct(compute_sales_measures(tables, SUBTOTALS))
    return sales_df.select(*WATERFALL_COLUMNS)
