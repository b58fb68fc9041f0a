"""Exact arithmetic for monetary amounts.

Spark silently reduces the scale of a product whose declared precision exceeds 38 digits, but never drops integer
digits. Amounts that are repeatedly multiplied and summed are therefore held as scaled integers (ticks), in units
of their last decimal place. Prices and rates have scale 10, and their product has scale 20.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfall.functions import ColumnOrName, as_column
from tallyfall.functions.numbers import WIDE_INTEGER, as_double

FIXED_POINT_SCALE_FACTOR = 10**10

# One digit below the maximum precision, so two amounts can be added without reducing the scale.
EXACT_MONEY = "decimal(37,20)"

# Storage type for fixed-point amounts. Also the widest type that can be multiplied by a rate exactly.
FIXED_MONEY = "decimal(22,10)"

_SUM_DECIMALS = 16


def to_scaled_integer(value: Column) -> Column:
    """Convert a number below 10^16 with up to ten decimal places to an integer scaled by 10^10."""
    return (
        _raise_on_overflow(value.cast("decimal(26,10)"), value.isNotNull())
        * FIXED_POINT_SCALE_FACTOR
    ).cast(WIDE_INTEGER)


def multiply(ticks: ColumnOrName, factor: Column) -> Column:
    """Return the exact product. Fails the job if it exceeds 38 digits, regardless of ANSI mode."""
    return _raise_on_overflow(
        as_column(ticks) * factor, F.isnotnull(ticks) & factor.isNotNull()
    )


def sum_of_ticks(ticks: ColumnOrName, decimals: int = 20) -> Column:
    """Sum scaled integers into a decimal amount, rounded once to at most 16 decimal places.

    The sum is exact up to 38 digits (10^18 at scale 20) and falls back to summing doubles beyond that. An amount
    that overflows the result type (10^21 at scale 20) fails the job. Returns null only if there are no non-null
    inputs.
    """
    result_type = f"decimal(37,{min(decimals, _SUM_DECIMALS)})"
    # Rescale using exponent notation, because decimal division would round to six places.
    exact_sum = F.concat(
        F.try_sum(ticks).cast("string"), F.lit(f"E-{decimals}")
    ).try_cast(result_type)
    approx_sum = F.sum(as_double(ticks)) / 10.0**decimals
    return _raise_on_overflow(
        F.coalesce(exact_sum, approx_sum.try_cast(result_type)), approx_sum.isNotNull()
    )


def _raise_on_overflow(result: Column, has_input: Column) -> Column:
    """Fail the job if non-null input produced a null result.

    Without ANSI mode an overflow returns null, which downstream sums would silently skip.
    """
    return F.coalesce(
        result,
        F.when(
            has_input,
            F.raise_error(F.lit("an amount is too large for exact arithmetic")),
        ),
    )


def to_money(amount: Column) -> Column:
    """Round an amount half away from zero to ten decimal places, returning null on overflow."""
    return amount.try_cast(FIXED_MONEY)


def deduct(amount: Column, base: Column, rate: Column) -> Column:
    """Compute ``amount - base * rate`` exactly for fixed-point amounts, rounding once at the end.

    The rate may be the sum of two rates, so one factor's precision is reduced by a digit to keep the product
    exact. If neither factor fits its narrower type, the result would overflow anyway.
    """
    deduction = F.coalesce(
        base * rate.try_cast("decimal(15,10)"), base.try_cast("decimal(21,10)") * rate
    )
    return to_money(amount - deduction.try_cast(EXACT_MONEY))
