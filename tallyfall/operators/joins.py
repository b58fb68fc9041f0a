"""Join helpers that handle data skew.

Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both sides come
directly from a shuffle and nothing downstream depends on the join's partitioning. These helpers preserve
that plan shape. A side is broadcast only when it is known to be small.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfall.functions.predicates import all_not_null

_MAX_PARTITIONS = 2**31 - 1

# Items tracked by the frequency sketch per potentially skewed key, capped at Spark's limit.
_SKETCH_ITEMS_PER_KEY = 16
_MAX_SKETCH_ITEMS = 1_000_000

_FEW_ROWS = 500_000

# The Bloom filter sets three bits of one 64-bit word per key. Once its size is capped, false positives increase.
_BLOOM_KEYS_PER_WORD = 8
_MOST_WORDS = 2_000_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` in bytes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    value = spark.conf.get(key)
    return (
        -1
        if value.startswith("-")
        else spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(value)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return estimate_size_bytes(df) <= _get_conf_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable_by_count(rows: DataFrame, count: int | None = None) -> bool:
    """Return whether a narrow, materialized DataFrame has few enough rows to broadcast.

    Triggers a count unless ``count`` is provided.
    """
    return (rows.count() if count is None else count) <= _FEW_ROWS


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is small enough."""
    return F.broadcast(rows) if is_broadcastable_by_count(rows) else rows


def semi_join(table: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Filter ``table`` to the keys present in ``rows``. Broadcasting ``rows`` applies the filter in the scan stage."""
    return table.join(rows.select(*keys).distinct(), keys, "left_semi").select(
        *table.columns
    )


def prefilter_by_keys(
    table: DataFrame,
    rows: DataFrame,
    keys: list[str],
    persist: Callable[[DataFrame], DataFrame],
    count: int | None = None,
) -> DataFrame:
    """Prefilter ``table`` for a later join without shuffling it, returning a superset of ``semi_join``.

    If the materialized ``rows`` are too large to broadcast, a size-bounded Bloom filter of their keys is used.
    ``persist`` materializes the filter so it is built only once. Triggers a count unless ``count`` is provided.
    """
    count = rows.count() if count is None else count
    if is_broadcastable_by_count(rows, count):
        return semi_join(table, F.broadcast(rows), keys)
    num_words = min(count // _BLOOM_KEYS_PER_WORD + 1, _MOST_WORDS)
    # Cast both sides to a common type so that equal keys hash to the same value.
    key_schema = table.select(*keys).union(rows.select(*keys)).schema
    key_hash = F.xxhash64(*(F.col(key.name).cast(key.dataType) for key in key_schema))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    word_index = F.pmod(F.shiftright(key_hash, 18), num_words)
    mask = reduce(lambda acc, x: acc.bitwiseOR(x), bit_masks)
    bloom_filter = persist(
        rows.groupBy(word_index.alias("filter_word")).agg(
            F.bit_or(mask).alias("filter_bits")
        )
    )
    might_contain = (F.col("filter_word") == word_index) & (
        F.col("filter_bits").bitwiseAND(mask) == mask
    )
    return table.join(F.broadcast(bloom_filter), might_contain, "left_semi")


@dataclass(frozen=True)
class KeyCounts:
    """A table's row count and the approximate counts of its skewed keys. Additive across partitions."""

    rows: int = 0
    crowded: Counter = field(default_factory=Counter)

    def __add__(self, other: "KeyCounts") -> "KeyCounts":
        return KeyCounts(self.rows + other.rows, self.crowded + other.crowded)


def estimate_key_counts(table: DataFrame, key: str) -> KeyCounts:
    """Estimate ``KeyCounts`` for an integer key in a single scan."""
    row_count, skewed_counts = _sketch_keys(table, key).first()
    return KeyCounts(row_count, Counter(dict(skewed_counts)))


def estimate_key_counts_by(
    table: DataFrame, key: str, by: str
) -> dict[object, KeyCounts]:
    """Estimate ``KeyCounts`` for an integer key per value of the low-cardinality column ``by``, in a single scan."""
    sketches = _sketch_keys(table, key, by).collect()
    return {
        group: KeyCounts(row_count, Counter(dict(skewed_counts)))
        for group, row_count, skewed_counts in sketches
    }


def build_skewed_key_predicate(
    tables: Sequence[DataFrame], key: str, known_counts: Sequence[KeyCounts] = ()
) -> Column | None:
    """Build a predicate matching the skewed values of an integer key, or return None if there are none.

    A value, including null, is skewed if its rows exceed half an average shuffle partition in any table.
    Frequencies are sketched without shuffling the keys; ``known_counts`` covers additional tables without
    scanning them. The predicate never evaluates to null and is pushed down to the Parquet scan.
    """
    divisor = _get_skew_threshold_divisor(tables[0].sparkSession)
    sketches = union_all(_sketch_keys(table, key) for table in tables)
    skewed = {
        code for _, skewed_counts in sketches.collect() for code, _ in skewed_counts
    }
    skewed |= {
        code
        for stats in known_counts
        for code, count in stats.crowded.items()
        if count > 1 + stats.rows / divisor
    }
    if not skewed:
        return None
    is_skewed = F.col(key).isin(sorted(skewed - {None}))
    return F.isnull(key) | is_skewed if None in skewed else F.isnotnull(key) & is_skewed


def _get_skew_threshold_divisor(spark: SparkSession) -> int:
    return min(2 * get_shuffle_partitions(spark), _MAX_SKETCH_ITEMS)


def _sketch_keys(table: DataFrame, key: str, *by: str) -> DataFrame:
    divisor = _get_skew_threshold_divisor(table.sparkSession)
    sketch_size = min(divisor * _SKETCH_ITEMS_PER_KEY, _MAX_SKETCH_ITEMS)
    top_k_agg = F.call_function(
        "approx_top_k", F.col(key).cast("long"), F.lit(divisor), F.lit(sketch_size)
    )
    skewed_counts = F.filter(
        "leaders", lambda entry: entry["count"] > 1 + F.col("rows") / divisor
    )
    sketches = table.groupBy(*by).agg(
        F.count("*").alias("rows"), top_k_agg.alias("leaders")
    )
    return sketches.select(*by, "rows", skewed_counts.alias("crowded"))


def compute_salt_counts(lookup: DataFrame, keys: list[str]) -> Column | None:
    """Return an expression for the number of salt buckets per key, or None if no salting is needed.

    Buckets are sized to at most half an average shuffle partition. A sketch of the key hashes finds skewed keys
    without a shuffle; there are at most twice as many as shuffle partitions. A lookup within the AQE skewed
    partition size threshold is not scanned.
    """
    max_bytes = _get_conf_bytes(
        lookup.sparkSession,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
    )
    if estimate_size_bytes(lookup) <= max_bytes:
        return None
    divisor = min(2 * get_shuffle_partitions(lookup.sparkSession), _MAX_SKETCH_ITEMS)
    sketch_size = min(divisor * _SKETCH_ITEMS_PER_KEY, _MAX_SKETCH_ITEMS)
    non_null_rows = lookup.where(all_not_null(*keys))
    key_hash = F.xxhash64(*keys)
    top_k_agg = F.call_function(
        "approx_top_k", key_hash, F.lit(divisor), F.lit(sketch_size)
    )
    row_count, top_hashes = non_null_rows.agg(F.count("*"), top_k_agg).first()
    skew_threshold = 1 + row_count / divisor
    skewed_hashes = [item for item, count in top_hashes if count > skew_threshold]
    if not skewed_hashes:
        return None

    # Length-prefix each part so that the encoded key, unlike a hash, cannot collide.
    key_parts = [F.col(key).cast("string") for key in keys]
    encoded_key = F.concat(
        *(
            F.concat(F.length(part).cast("string"), F.lit(":"), part)
            for part in key_parts
        )
    )
    key_counts = (
        non_null_rows.where(key_hash.isin(skewed_hashes))
        .groupBy(encoded_key)
        .count()
        .collect()
    )
    salt_counts = {
        encoded: math.ceil(count / skew_threshold) for encoded, count in key_counts
    }
    salt_count_map = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )
    return F.when(
        encoded_key.isin(*salt_counts), salt_count_map[encoded_key]
    ).otherwise(1)


def explode_salts(rows: DataFrame, salt_count: Column) -> DataFrame:
    """Replicate each row once per ``salt`` value of its key."""
    return rows.withColumn("salt", F.explode(F.sequence(F.lit(0), salt_count - 1)))


def salted_left_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    salt_count: Column | None = None,
) -> DataFrame:
    """Left-join ``lookup``, salting its skewed keys using the result of ``compute_salt_counts``.

    AQE only handles skew on the left side of a left join. Only rows with a skewed key are replicated, and never
    more times than they have matches. A skewed key always has a match, so replicas that land in an empty salt
    bucket are dropped.
    """
    if salt_count is None:
        return rows.join(lookup, keys, "left")
    # Salt by row position in the file, which distinguishes exact duplicates and is stable across task retries.
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), salt_count).cast("int")
    salted_lookup = lookup.withColumns({"salt": salt, "is_matched": F.lit(True)})
    joined = explode_salts(rows, salt_count).join(
        salted_lookup, [*keys, "salt"], "left"
    )
    return joined.where(F.col("is_matched") | (salt_count == 1)).drop(
        "salt", "is_matched"
    )


def reset_output_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner so the next join or aggregation gets its own shuffle.

    Coalescing to more partitions than exist moves no data and only discards the partitioning metadata.
    """
    return df.coalesce(_MAX_PARTITIONS)


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a DataFrame that was just aggregated by the join keys.

    Without the reset, Spark would run the aggregation and join in one stage, and AQE could not split a
    skewed key in ``rows``.
    """
    return rows.join(reset_output_partitioning(summary), keys, how)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by an aggregation aligns two large tables in one shuffle, with skewed keys partially
    aggregated map-side. It is used in place of a join wherever possible.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def cluster_by(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition and sort by ``keys`` so that each output file covers a narrow key range.

    The input partition ID breaks ties, so a skewed key can span several files, which hash bucketing
    would not allow.
    """
    partitioned = df.withColumn("origin", F.spark_partition_id()).repartitionByRange(
        *keys, "origin"
    )
    return partitioned.drop("origin").sortWithinPartitions(*keys)
