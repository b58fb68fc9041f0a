"""Column expressions composed of built-in Spark functions, which run inside the JVM."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def each(func: Callable[[str], Column], col_names: Iterable[str]) -> list[Column]:
    """Apply a function or aggregate to each column, aliasing the result to the original column name."""
    return [func(name).alias(name) for name in col_names]
