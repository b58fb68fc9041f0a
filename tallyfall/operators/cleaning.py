"""Schema validation, type casting and column pruning for the raw tables."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallyfall.errors import SchemaError
from tallyfall.functions.dates import FISCAL_START_MONTH, fiscal_year
from tallyfall.functions.numbers import finite_or_null
from tallyfall.functions.text import parse_code
from tallyfall.schemas import (
    DENORMALIZED_CUSTOMER_COLUMNS,
    DENORMALIZED_PRODUCT_COLUMNS,
    SCHEMAS,
)
from tallyfall.session import map_concurrently
from tallyfall.sources.base import Tables

# Maps each target type to the source types that may be cast to it.
_ACCEPTED_TYPES = {
    StringType: (StringType, IntegralType),
    IntegralType: (IntegralType,),
    DecimalType: (NumericType,),
    DateType: (DateType, TimestampType, TimestampNTZType),
    TimestampType: (TimestampType,),
}


def find_schema_errors(actual: StructType, expected: StructType) -> list[str]:
    """Return an error for each missing column or incompatible type, ignoring extra columns and column order."""
    errors = []
    for field in expected:
        if field.name not in actual.names:
            errors.append(f"column {field.name} is missing")
        elif not _is_compatible_type(actual[field.name].dataType, field.dataType):
            actual_type = actual[field.name].dataType.simpleString()
            expected_type = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual_type}, not {expected_type}")
    return errors


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    return actual == expected or any(
        isinstance(expected, target) and isinstance(actual, accepted)
        for target, accepted in _ACCEPTED_TYPES.items()
    )


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns by name, followed by any extra columns unchanged.

    An invalid cast fails the job regardless of ANSI mode. NaN and infinities become null.
    """
    cast_columns = (
        _checked_cast(df.schema[field.name], field.dataType) for field in schema
    )
    return df.select(
        *cast_columns, *(f"`{name}`" for name in df.columns if name not in schema.names)
    )


def _checked_cast(field: StructField, target_type: DataType) -> Column:
    value = F.col(field.name)
    if field.dataType == target_type:
        return value
    if isinstance(field.dataType, (FloatType, DoubleType)):
        value = finite_or_null(value)
    cast = value.try_cast(target_type)
    message = F.concat(
        F.lit(f"{field.name} does not fit {target_type.simpleString()}: "),
        value.cast("string"),
    )
    return (
        F.when(value.isNotNull() & cast.isNull(), F.raise_error(message))
        .otherwise(cast)
        .alias(field.name)
    )


def conform_tables(
    spark: SparkSession, source: Tables, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Cast the named tables to their declared schemas, or raise one ``SchemaError`` listing every mismatch."""
    available = set(source)
    present = [name for name in names if name in available]
    tables = dict(
        zip(
            present,
            map_concurrently(spark, lambda name: source[name], present),
            strict=True,
        )
    )
    errors = [f"table {name} is missing" for name in names if name not in available]
    for name, table in tables.items():
        errors += [
            f"{name}: {error}"
            for error in find_schema_errors(table.schema, SCHEMAS[name])
        ]
    if errors:
        raise SchemaError("; ".join(errors))
    return {
        name: cast_to_schema(table, SCHEMAS[name]) for name, table in tables.items()
    }


def with_fiscal_year(df: DataFrame, start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """Add or recompute ``fiscal_year`` from the ``date`` column."""
    return df.withColumn("fiscal_year", fiscal_year("date", start_month))


def cast_customer_code(df: DataFrame) -> DataFrame:
    """Parse ``customer_code`` as an integer (null if invalid). No-op if the column is absent or not a string."""
    if ("customer_code", "string") not in df.dtypes:
        return df
    return df.withColumn("customer_code", parse_code("customer_code"))


def drop_dimension_columns(fact: DataFrame) -> DataFrame:
    """Drop the seven denormalized product and customer columns from a fact table."""
    return fact.drop(*DENORMALIZED_PRODUCT_COLUMNS, *DENORMALIZED_CUSTOMER_COLUMNS)


def move_to_front(df: DataFrame, *columns: str) -> DataFrame:
    """Move ``columns`` to the front, preserving the order of the rest."""
    return df.select(*columns, *(name for name in df.columns if name not in columns))


def normalize_fact(fact: DataFrame, quantity_col: str = "sold_quantity") -> DataFrame:
    """Project a fact table to its date, fiscal year, product and customer codes, and quantity."""
    return fact.select(
        "date",
        fiscal_year("date").alias("fiscal_year"),
        "product_code",
        "customer_code",
        quantity_col,
    )


def split_by_year(df: DataFrame, cutoff_year: int) -> tuple[DataFrame, DataFrame]:
    """Split into rows dated through calendar year ``cutoff_year`` and rows after it, dropping null dates."""
    cutoff_date = F.lit(datetime.date(cutoff_year, 12, 31))
    return df.where(F.col("date") <= cutoff_date), df.where(F.col("date") > cutoff_date)
