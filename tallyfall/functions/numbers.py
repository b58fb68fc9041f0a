"""Sum, ratio and scaling helpers that never raise on division by zero or produce NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfall.functions import ColumnOrName, as_column

# Wide enough for squares and products of 64-bit sums, for comparisons that must be exact.
WIDE_INTEGER = "decimal(38,0)"

_MILLION_DIGITS = 6

# Relative differences this small are treated as floating-point noise.
_RELATIVE_TOLERANCE = 1e-13


def as_double(value: ColumnOrName) -> Column:
    """Cast the value to double."""
    return as_column(value).cast("double")


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return or_zero(F.sum(value))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return normalize_negative_zero(ratio(as_double(numerator) * 100, denominator))


def normalize_negative_zero(value: Column) -> Column:
    """Replace -0.0 with 0.0, leaving other doubles unchanged."""
    return value + 0.0


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), as_column(value))


def zero_invalid(value: ColumnOrName) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return or_zero(finite_or_null(value))


def to_millions(amount: ColumnOrName, places: int | None = None) -> Column:
    """Convert an amount to millions, as a double.

    If ``places`` is given, the amount is rounded half to even before the cast, so decimals round exactly.
    """
    rounded = amount if places is None else F.bround(amount, places - _MILLION_DIGITS)
    return as_double(rounded) / 10**_MILLION_DIGITS


def exceeds_rounding_error(spread: Column, magnitude: Column) -> Column:
    """Check whether ``spread`` exceeds the floating-point tolerance for values of the given magnitude."""
    return spread > F.abs(magnitude) * _RELATIVE_TOLERANCE
