"""Least-squares linear trend over consecutive months, computed from exact sums.

Months without sales contribute nothing to either sum, so the series needs no gap filling before fitting.
"""

from pyspark.sql import Column

from tallyfall.functions.numbers import ratio


def centred_month(month: Column, first_month: Column, last_month: Column) -> Column:
    """Return a month's offset from the midpoint of the range, doubled to keep it an integer."""
    return 2 * month - first_month - last_month


def trend_slope(num_months: Column, moment: Column) -> Column:
    """Return the slope per month, or null for a single month. ``moment`` is the sum of ``centred_month * value``."""
    n = num_months.cast("bigint")
    return ratio(moment, n * (n * n - 1)) * 6


def trend_value(
    num_months: Column, value_sum: Column, moment: Column, centred_index: Column
) -> Column:
    """Return the fitted value at a centred month. Its sign is exact if ``value_sum`` and ``moment`` are exact."""
    n = num_months.cast("bigint")
    return ratio(
        value_sum * (n * n - 1) + moment * (3 * centred_index), n * (n * n - 1)
    )
