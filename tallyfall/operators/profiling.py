"""Data profiling for arbitrary tables: schemas, sizes, value distributions and duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

from tallyfall.functions.numbers import total
from tallyfall.functions.predicates import all_not_null, any_of
from tallyfall.functions.text import as_text, parse_code
from tallyfall.operators.joins import (
    fits_broadcast,
    reset_output_partitioning,
    union_all,
)
from tallyfall.sources.base import Tables
from tallyfall.sources.literals import create_local_dataframe
from tallyfall.sources.scratch import materialize

COLUMN_KEY = ["table_name", "column_name"]

# Candidate integer types and their widths in bytes, narrowest first.
INTEGER_WIDTHS = {"smallint": 2, "int": 4, "bigint": 8}


def describe_tables(tables: Tables) -> DataFrame:
    """Return one row per column with its 1-based ``column_position`` and ``data_type``, without reading data."""
    return _describe_columns_with_ids(tables).drop("column_id")


def _describe_columns_with_ids(tables: Tables) -> DataFrame:
    columns = [
        (name, field.name, position, field.dataType.simpleString())
        for name, table in tables.items()
        for position, field in enumerate(table.schema, start=1)
    ]
    return create_local_dataframe(
        next(iter(tables.values())).sparkSession,
        [(column_id, *column) for column_id, column in enumerate(columns)],
        "column_id int, table_name string, column_name string, column_position int, data_type string",
    )


def count_nulls(tables: Tables) -> DataFrame:
    """Return the ``describe_tables`` output with each table's ``row_count`` and each column's ``null_count``."""

    def count_table_nulls(name: str, table: DataFrame) -> DataFrame:
        null_counts = F.array(
            *(F.count("*") - F.count(F.col(f"`{column}`")) for column in table.columns)
        )
        return table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            null_counts.alias("nulls"),
        )

    table_stats = union_all(
        count_table_nulls(name, table) for name, table in tables.items()
    )
    null_count = F.element_at("nulls", F.col("column_position"))
    return (
        describe_tables(tables)
        .join(table_stats, "table_name")
        .withColumn("null_count", null_count)
        .drop("nulls")
    )


class ValueProfiler:
    """Computes value counts for every column of the given tables, with one scan per table and a single shuffle.

    Exact distinct counts, ranges, sizes and frequencies are all derived from these counts. Tables are unpivoted
    into one column (slot) per data type, so values compare correctly and only distinct values are formatted
    or parsed. Map-side aggregation collapses skewed values before the shuffle.
    """

    def __init__(self, tables: Tables):
        tables = dict(tables)
        types = dict.fromkeys(
            field.dataType for table in tables.values() for field in table.schema
        )
        self._slots: dict[str, DataType] = {
            f"slot{index}": data_type for index, data_type in enumerate(types)
        }
        self._columns = _describe_columns_with_ids(tables)

        unpivoted, first_id = [], 0
        for table in tables.values():
            unpivoted.append(self._cells(table, first_id))
            first_id += len(table.columns)
        self._tally = (
            union_all(unpivoted)
            .groupBy("column_id", *self._slots)
            .agg(F.count("*").alias("rows"))
        )
        self._has_value = any_of(F.isnotnull(slot) for slot in self._slots)

    def _cells(self, table: DataFrame, first_id: int) -> DataFrame:
        stack_args = [len(table.columns)]
        for column_id, field in enumerate(table.schema, start=first_id):
            stack_args.append(column_id)
            for data_type in self._slots.values():
                matches_type = field.dataType == data_type
                stack_args.append(
                    f"`{field.name}`"
                    if matches_type
                    else f"CAST(NULL AS {data_type.simpleString()})"
                )
        return table.select(
            F.expr(f"stack({', '.join(map(str, stack_args))})").alias(
                "column_id", *self._slots
            )
        )

    def _first_of(self, base_type: type[DataType], cast_to: str) -> Column:
        slots = (
            F.col(slot).cast(cast_to)
            for slot, data_type in self._slots.items()
            if isinstance(data_type, base_type)
        )
        return F.coalesce(*slots, F.lit(None).cast(cast_to))

    def summary(self) -> DataFrame:
        """Return one row per column with counts, min/max, string sizes and the range of its integer-like values."""
        frequency = F.col("rows")
        text = self._first_of(StringType, "string")
        values = self._tally.withColumn(
            "integer",
            F.coalesce(self._first_of(IntegralType, "bigint"), parse_code(text)),
        )
        slot_types = self._slots.items()
        counts = {
            "row_count": F.sum(frequency),
            "value_count": F.sum(F.when(self._has_value, frequency)),
            "distinct_count": F.count_if(self._has_value),
            "integer_count": F.sum(F.when(F.isnotnull("integer"), frequency)),
            "text_bytes": F.sum(F.octet_length(text) * frequency),
            "distinct_text_bytes": F.sum(F.octet_length(text)),
        }
        column_stats = values.groupBy("column_id").agg(
            *(count.alias(name) for name, count in counts.items()),
            F.coalesce(
                *(as_text(F.min(slot), data_type) for slot, data_type in slot_types)
            ).alias("min_value"),
            F.coalesce(
                *(as_text(F.max(slot), data_type) for slot, data_type in slot_types)
            ).alias("max_value"),
            F.min("integer").alias("min_integer"),
            F.max("integer").alias("max_integer"),
        )
        return (
            self._columns.join(column_stats, "column_id", "left")
            .fillna(0, list(counts))
            .drop("column_id")
        )

    def frequencies(self) -> DataFrame:
        """Return ``value_text``, ``row_count`` and dense ``frequency_rank`` for each column and non-null value.

        Only distinct counts are ranked. A column of n rows has at most sqrt(2n) of them, so no task
        has to sort all the values of a column.
        """
        values = self._tally.where(self._has_value)
        rank = F.dense_rank().over(
            Window.partitionBy("column_id").orderBy(F.desc("rows"))
        )
        ranks = (
            values.select("column_id", "rows")
            .distinct()
            .withColumn("frequency_rank", rank)
        )
        value_text = F.coalesce(
            *(as_text(slot, data_type) for slot, data_type in self._slots.items())
        )
        return values.join(
            ranks.join(self._columns, "column_id"), ["column_id", "rows"]
        ).select(
            *COLUMN_KEY,
            value_text.alias("value_text"),
            F.col("rows").alias("row_count"),
            "frequency_rank",
        )


def fits_integer_width(num_bytes: int) -> Column:
    """Check whether the range in a ``ValueProfiler.summary`` row fits a signed integer of ``num_bytes`` bytes."""
    limit = 2 ** (8 * num_bytes - 1)
    return (F.col("min_integer") >= -limit) & (F.col("max_integer") <= limit - 1)


def find_duplicate_keys(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate non-null keys with their ``row_count`` and number of distinct rows (``version_count``).

    For large tables, keys are counted first so that only rows with duplicate keys are compared in full.
    The duplicate keys are materialized to give Spark accurate size statistics when it plans the join.
    """
    candidates = table.where(all_not_null(*keys))
    if not fits_broadcast(table):
        duplicate_keys = materialize(
            candidates.groupBy(*keys).count().where(F.col("count") > 1).select(*keys)
        )
        candidates = reset_output_partitioning(
            candidates.join(duplicate_keys, list(keys), "left_semi")
        )
    versions = candidates.groupBy(*table.columns).count()
    counts = versions.groupBy(*keys).agg(
        total("count").alias("row_count"), F.count("*").alias("version_count")
    )
    return counts.where(F.col("row_count") > 1)
