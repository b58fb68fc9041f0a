"""Top-k, percent-of-total and running total operators that avoid sorting a large group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfall.functions import ColumnOrName
from tallyfall.functions.numbers import or_zero, percent
from tallyfall.sources.scratch import materialize


def top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, rank_col: str = "position"
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, ranked from 1. Each task emits only its local top ``k``."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows per group, ranked from 1. Spark applies the group limit before the shuffle."""
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.where(F.col(rank_col) <= k)


def get_latest_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the latest record per key: the one with the highest values in the ``order_by`` columns."""
    return top_k_per_group(df, keys, [F.desc(name) for name in order_by], 1).select(
        *df.columns
    )


def percent_of_total(measure: str, by: str) -> Column:
    """Return ``measure`` as a percentage of its group total, or null if that is 0. Meant for pre-aggregated data."""
    return percent(measure, F.sum(measure).over(Window.partitionBy(by)))


def filter_in_order(
    df: DataFrame, column: str, values: Sequence[str], position_col: str = "position"
) -> DataFrame:
    """Filter to rows whose ``column`` is in ``values``, adding the value's 1-based position in that list."""
    position = F.array_position(
        F.array(*map(F.lit, values)).cast("array<string>"), F.col(column)
    )
    return df.where(F.col(column).isin(*values)).select(
        position.cast("int").alias(position_col), "*"
    )


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add ``running_<name>`` (inclusive cumulative sum) and ``total_<name>`` per group, for groups of any size.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned, and each
    partition's local cumulative sum is offset by the total of the preceding partitions. The partitioned data is
    materialized first, because range boundaries are sampled and both passes must see the same ones.

    ``order_by`` must be unique within each group, and the ``by`` columns must not be null.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    partition_keys = [*by, "slice"]

    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *partition_keys,
            *(
                or_zero(F.sum(name).over(preceding_window)).alias(f"running_{name}")
                for name in amounts
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in amounts
            ),
        )
    )

    local_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = partitioned.withColumns(
        {
            f"within_{name}": F.sum(amount).over(local_window)
            for name, amount in amounts.items()
        }
    )
    running = {
        f"running_{name}": F.col(f"running_{name}") + F.col(f"within_{name}")
        for name in amounts
    }
    return (
        local_sums.join(offsets, partition_keys)
        .withColumns(running)
        .drop("slice", *(f"within_{name}" for name in amounts))
    )
