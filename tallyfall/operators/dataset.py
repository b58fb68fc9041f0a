"""Builders for the two stored datasets: consolidated tables and tables cleaned for analysis."""

from pyspark.sql import DataFrame

from tallyfall.operators.cleaning import (
    drop_dimension_columns,
    move_to_front,
    normalize_fact,
    split_by_year,
    with_fiscal_year,
    cast_customer_code,
)
from tallyfall.operators.waterfall import get_sales_waterfall
from tallyfall.schemas import (
    CUSTOMERS,
    FORECASTS,
    FREIGHT,
    MARKETS,
    MONTHLY_TABLES,
    POST_INVOICE,
    PRE_INVOICE,
    PRICES,
    PRODUCTS,
    QUANTITY_COLUMNS,
    RAW_TABLES,
    SALES,
    UNIT_COSTS,
)
from tallyfall.sources.base import Tables

# Post-invoice deductions are stored as two tables, split at the end of this calendar year.
DEDUCTIONS_SPLIT_YEAR = 2020
EARLY_DEDUCTIONS = f"{POST_INVOICE}_18_20"
LATE_DEDUCTIONS = f"{POST_INVOICE}_21_22"


def consolidate_tables(tables: Tables) -> dict[str, DataFrame]:
    """Return the ten consolidated tables.

    Drops denormalized columns from the facts and adds ``fiscal_year`` to the facts and post-invoice deductions.
    """
    consolidated = {name: tables[name] for name in RAW_TABLES}
    for name in QUANTITY_COLUMNS:
        consolidated[name] = with_fiscal_year(
            drop_dimension_columns(consolidated[name])
        )
    consolidated[POST_INVOICE] = with_fiscal_year(consolidated[POST_INVOICE])
    return consolidated


def clean_tables(tables: Tables) -> dict[str, DataFrame]:
    """Build the eleven analysis-ready tables from the ten raw or consolidated tables.

    Sales include the waterfall columns, all customer codes are integers, and key columns come first.
    """
    deductions = with_fiscal_year(cast_customer_code(tables[POST_INVOICE]))
    early, late = split_by_year(
        move_to_front(deductions, "date", "fiscal_year"), DEDUCTIONS_SPLIT_YEAR
    )
    return {
        SALES: get_sales_waterfall(tables),
        FORECASTS: normalize_fact(tables[FORECASTS], QUANTITY_COLUMNS[FORECASTS]),
        EARLY_DEDUCTIONS: early,
        LATE_DEDUCTIONS: late,
        PRE_INVOICE: cast_customer_code(tables[PRE_INVOICE]),
        CUSTOMERS: move_to_front(tables[CUSTOMERS], "customer_code"),
        PRODUCTS: move_to_front(tables[PRODUCTS], "product_code", "product"),
        **{name: tables[name] for name in (MARKETS, PRICES, UNIT_COSTS, FREIGHT)},
    }


def get_partition_columns(tables: Tables) -> dict[str, str]:
    """Map each large table to its partition column, ``fiscal_year``, omitting tables without that column."""
    large_tables = (*MONTHLY_TABLES, EARLY_DEDUCTIONS, LATE_DEDUCTIONS)
    return {
        name: "fiscal_year"
        for name in large_tables
        if name in tables and "fiscal_year" in tables[name].columns
    }
