"""Helpers for parsing numbers from strings and formatting values as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from tallyfall.functions import ColumnOrName, as_column

_PADDED_DIGITS = r"\A *0*[0-9]{1,19} *\z"


def parse_code(text: ColumnOrName) -> Column:
    """Parse a code of ASCII digits as a bigint, returning null if it is invalid.

    Leading zeros and surrounding spaces are allowed. Signs, decimal points and tabs are rejected, even though a
    plain cast accepts some of them.
    """
    text = as_column(text)
    return F.when(text.rlike(_PADDED_DIGITS), text.try_cast("bigint"))


def as_text(value: ColumnOrName, data_type: DataType) -> Column:
    """Format a value as a string. Decimals keep their full scale and never use scientific notation."""
    if isinstance(data_type, DecimalType) and data_type.scale > 0:
        return _fixed_places(value, data_type.scale)
    return as_column(value).cast("string")


def format_label(value: ColumnOrName, suffix: str = "") -> Column:
    """Format a chart label with two decimal places, rounded half to even, without thousands separators."""
    return F.concat(_fixed_places(F.bround(value, 2), 2), F.lit(suffix))


def _fixed_places(value: ColumnOrName, places: int) -> Column:
    return F.replace(F.format_number(value, places), F.lit(","))


def or_unknown(col_name: str) -> Column:
    """Replace nulls in a string column with ``unknown``, keeping the column name."""
    return F.coalesce(col_name, F.lit("unknown")).alias(col_name)
