"""Fiscal calendar helpers and calendar month arithmetic."""

import calendar
import datetime
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfall.functions import ColumnOrName, as_column

FISCAL_START_MONTH = 9
MONTHS_PER_YEAR = 12

_EPOCH_YEAR = 1970
_SECONDS_PER_DAY = 86_400


def _months_until_january(start_month: int) -> int:
    if not 1 <= start_month <= 12:
        raise ValueError(f"start_month must be from 1 to 12, not {start_month}")
    return (13 - start_month) % 12


def fiscal_year(
    date_col: ColumnOrName, start_month: int = FISCAL_START_MONTH
) -> Column:
    """Return a date's fiscal year, identified by the calendar year in which it ends."""
    return F.year(F.add_months(date_col, _months_until_january(start_month)))


def fiscal_month(
    date_col: ColumnOrName, start_month: int = FISCAL_START_MONTH
) -> Column:
    """Return a date's fiscal month number, from 1 to 12."""
    return F.month(F.add_months(date_col, _months_until_january(start_month)))


def fiscal_date(
    date_col: ColumnOrName, start_month: int = FISCAL_START_MONTH
) -> Column:
    """Shift a date into the calendar year in which its fiscal year ends.

    Only months from ``start_month`` through December are shifted, so September 2020 and January 2021 share a
    fiscal date. Use the result as a label, never as a key.
    """
    shifted_date = F.add_months(date_col, _months_until_january(start_month))
    return F.when(F.month(date_col) >= start_month, shifted_date).otherwise(
        as_column(date_col)
    )


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_index(date_col: ColumnOrName) -> Column:
    """Return the number of months since January 1970, so consecutive months map to consecutive integers."""
    return (F.year(date_col) - _EPOCH_YEAR) * MONTHS_PER_YEAR + F.month(date_col) - 1


def first_day(index: ColumnOrName) -> Column:
    """Convert a ``month_index`` to the first day of that month."""
    return F.add_months(F.date_from_unix_date(F.lit(0)), as_column(index))


def utc_date(timestamp_col: ColumnOrName) -> Column:
    """Return a timestamp's UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def date_literal(day: datetime.date | None) -> Column:
    """Return a date literal, or a typed null for ``None``. Supports arbitrarily early dates."""
    return F.lit(day and day.isoformat()).cast("date")


def in_periods(col_name: str, periods: Iterable[int | datetime.date]) -> Column:
    """Check whether the value of a year or month column is in ``periods``."""
    return F.col(col_name).isin(
        [date_literal(p) if isinstance(p, datetime.date) else p for p in periods]
    )


def month_end(day: datetime.date) -> datetime.date:
    """Return the last day of a date's month."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])
