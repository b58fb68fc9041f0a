"""Table sources and sinks: Parquet, delimited text, JDBC and the Spark catalog."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallyfall.schemas import SCHEMAS
from tallyfall.sources.base import Tables
from tallyfall.sources.parquet import ParquetFolder
from tallyfall.sources.store import TableStore

# The input to every query and job: a path to a Parquet folder or table store, any other source,
# or a plain dictionary of DataFrames.
PathOrTables = str | Tables


def open_tables(spark: SparkSession, data: PathOrTables) -> Tables:
    """Return the tables in ``data`` by name. A Parquet folder is read with the declared schemas."""
    return _open(spark, data, SCHEMAS)


def open_with_source_schemas(spark: SparkSession, data: PathOrTables) -> Tables:
    """Return the tables in ``data`` with the schemas reported by the source."""
    return _open(spark, data, {})


def _open(
    spark: SparkSession, data: PathOrTables, schemas: Mapping[str, StructType]
) -> Tables:
    if isinstance(data, Mapping):
        return data
    snapshot = TableStore(spark, data).current()
    return snapshot if snapshot.version else ParquetFolder(spark, data, schemas)
