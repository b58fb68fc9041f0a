"""Date and fiscal year filters for the waterfall's input tables, written to allow predicate pushdown."""

import datetime
from collections import ChainMap
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfall.functions import ColumnOrName
from tallyfall.functions.dates import FISCAL_START_MONTH, date_literal, fiscal_year
from tallyfall.schemas import (
    POST_INVOICE,
    PRE_INVOICE,
    PRICES,
    RAW_TABLES,
    SALES,
    UNIT_COSTS,
)
from tallyfall.sources.base import Tables

_YEAR_COLUMNS = {
    PRICES: "fiscal_year",
    PRE_INVOICE: "fiscal_year",
    UNIT_COSTS: "cost_year",
}


def filter_by_date_range(
    tables: Tables,
    start: datetime.date | None,
    end: datetime.date | None,
    include_undated: bool = False,
) -> Tables:
    """Filter sales to an inclusive date range, and lookups to the periods those sales can match.

    Either bound may be None for an open-ended range. ``include_undated`` also keeps sales with a null date.
    """

    def between(value: Column, lower: Column, upper: Column) -> Column:
        return (
            value.isNotNull()
            & (lower.isNull() | (value >= lower))
            & (upper.isNull() | (value <= upper))
        )

    start_day = date_literal(start)
    end_day = date_literal(end)
    in_range = between(F.col("date"), start_day, end_day)
    conditions = {
        name: between(F.col(year), fiscal_year(start_day), fiscal_year(end_day))
        for name, year in _YEAR_COLUMNS.items()
    }
    return _filter_tables(
        tables,
        {
            **conditions,
            POST_INVOICE: in_range,
            SALES: in_range | F.isnull("date") if include_undated else in_range,
        },
    )


def filter_by_fiscal_years(tables: Tables, years: Collection[int]) -> Tables:
    """Filter sales to the given fiscal years, and lookups to the range they span. ``years`` must not be empty."""
    end_exclusive = _get_fiscal_year_start(max(years) + 1)
    filtered = filter_by_date_range(
        tables,
        _get_fiscal_year_start(min(years)),
        end_exclusive and end_exclusive - datetime.timedelta(days=1),
    )
    return _filter_tables(filtered, {SALES: fiscal_year("date").isin(*years)})


def collect_distinct_periods(df: DataFrame, period: ColumnOrName) -> list:
    """Collect the distinct non-null years or months. Their low cardinality makes this safe for the driver."""
    return [row[0] for row in df.select(period).distinct().dropna().collect()]


def make_empty_tables(tables: Tables) -> dict[str, DataFrame]:
    """Return empty copies of the raw tables, for resolving an output schema without reading data."""
    return {name: tables[name].limit(0) for name in tables if name in RAW_TABLES}


def _get_fiscal_year_start(year: int) -> datetime.date | None:
    """Return the first day of a fiscal year, or None (unbounded) if the year is outside Python's date range."""
    return (
        datetime.date(year - 1, FISCAL_START_MONTH, 1)
        if datetime.MINYEAR < year <= datetime.MAXYEAR
        else None
    )


def _filter_tables(tables: Tables, conditions: dict[str, Column]) -> Tables:
    available = set(tables)
    filtered = {
        name: tables[name].where(condition)
        for name, condition in conditions.items()
        if name in available
    }
    return ChainMap(filtered, tables)
