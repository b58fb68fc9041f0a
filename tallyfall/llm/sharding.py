"""Sharding by extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979), using built-in Spark functions.

A bucket holds the rows whose key hash starts with its bit prefix. Only buckets over the byte limit are split, on
the next bit, so rows in all other shards keep their assignment as the corpus grows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfall.errors import ConfigurationError
from tallyfall.functions.numbers import or_zero
from tallyfall.llm.frames import unique_column_name
from tallyfall.operators.joins import join_summary
from tallyfall.operators.ranking import with_running_totals
from tallyfall.sources.scratch import materialize, workspace

MAX_SHARD_BYTES = 16 << 20

_HASH_BITS = 62

# Extra bits examined per pass beyond what uniform buckets would need, so one pass nearly always resolves them all.
_SPARE_BITS = 3


@dataclass(frozen=True)
class _BucketDirectory:
    """Maps each ``slot`` (the first ``depth`` bits of a hash) to its bucket."""

    depth: int
    slots: DataFrame
    overflows: bool


def with_shards(
    df: DataFrame,
    max_bytes: int = MAX_SHARD_BYTES,
    key: str = "doc_id",
    size: Column | None = None,
) -> DataFrame:
    """Add a ``shard`` column: ``b`` plus the bucket's bit prefix. ``size`` defaults to the byte length of ``text``.

    Hashing cannot split rows with the same key, including null. If they exceed ``max_bytes``, they are distributed
    across overflow pages such as ``b0110-3-2``. Every shard therefore fits, except that a single oversized row gets
    its own shard. A null size counts as 0. Other columns pass through, but an existing ``shard`` is replaced.
    """
    if max_bytes < 1:
        raise ConfigurationError("max_bytes must be positive")
    key_hash = F.shiftrightunsigned(F.xxhash64(key), 64 - _HASH_BITS)
    row_bytes = or_zero(F.octet_length("text") if size is None else size).cast("long")
    directories = list(
        _split_buckets(
            df.select(key_hash.alias("hash"), row_bytes.alias("bytes")), max_bytes
        )
    )

    bucket_col, slot_col, match_col = (
        unique_column_name(df, name) for name in ("bucket", "slot", "found")
    )
    bucketed = df.withColumn(
        bucket_col, F.lit(None).cast("struct<name: string, page_rows: bigint>")
    )
    for directory in directories:
        in_slot = _hash_prefix(key_hash, directory.depth) == F.col(slot_col)
        joined = bucketed.join(
            directory.slots.toDF(slot_col, match_col), in_slot, "left"
        )
        bucketed = joined.withColumn(
            bucket_col, F.coalesce(bucket_col, match_col)
        ).drop(slot_col, match_col)

    if any(directory.overflows for directory in directories):
        return _with_pages(
            bucketed, bucket_col, _max_rows_per_shard(row_bytes, max_bytes)
        ).drop(bucket_col)
    return bucketed.withColumn("shard", F.col(bucket_col)["name"]).drop(bucket_col)


def write_shards(
    df: DataFrame,
    path: str,
    max_bytes: int = MAX_SHARD_BYTES,
    key: str = "doc_id",
    size: Column | None = None,
) -> DataFrame:
    """Write each shard from ``with_shards`` as one Parquet file in the new directory ``path``, and read them back."""
    sharded = with_shards(df, max_bytes, key, size)
    sharded.repartition("shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(sharded.schema).parquet(path)


def rows_with_key(shards: DataFrame, value: object, key: str = "doc_id") -> DataFrame:
    """Look up rows by key in written shards. Partition pruning limits the scan to the files of the key's bucket."""
    key_value = F.lit(value).cast(shards.schema[key].dataType)
    hash_path = F.concat(F.lit("b"), F.lpad(F.bin(F.xxhash64(key_value)), 64, "0"))
    return shards.where(
        hash_path.startswith(F.substring_index("shard", "-", 1))
        & F.col(key).eqNullSafe(key_value)
    )


def _hash_prefix(
    bits: Column, depth: Column | int, bit_length: int = _HASH_BITS
) -> Column:
    return F.call_function("shiftright", bits, F.lit(bit_length) - depth)


def _max_rows_per_shard(row_bytes: Column, max_bytes: int) -> Column:
    return F.greatest(F.floor(max_bytes / F.greatest(row_bytes, F.lit(1))), F.lit(1))


def _split_buckets(df: DataFrame, max_bytes: int) -> Iterator[_BucketDirectory]:
    """Split buckets until all fit. Each pass resolves several bits and leaves only oversized buckets for the next."""
    with workspace(df.sparkSession) as checkpoint:
        pending = checkpoint(df)
        n_pending, largest_bytes = pending.agg(F.count("*"), F.sum("bytes")).first()
        depth = -1
        while n_pending:
            max_depth = min(
                depth
                + 1
                + math.ceil(math.log2(max(largest_bytes / max_bytes, 1)))
                + _SPARE_BITS,
                _HASH_BITS,
            )
            cells = checkpoint(_cells(pending, max_depth))
            buckets = checkpoint(
                _shallowest_buckets(cells, depth + 1, max_depth, max_bytes)
            )
            slot_depth, overflows, n_pending, largest_bytes = buckets.agg(
                F.max("depth"),
                F.count("bucket.page_rows") > 0,
                F.count_if(F.isnull("depth")),
                F.max(F.when(F.isnull("depth"), F.col("bytes"))),
            ).first()
            if slot_depth is not None:
                slots = buckets.dropna(subset="depth").select(
                    _hash_prefix(F.col("cell"), slot_depth, max_depth), "bucket"
                )
                yield _BucketDirectory(
                    slot_depth,
                    materialize(slots.toDF("slot", "bucket").distinct()),
                    overflows,
                )
            if n_pending:
                unresolved = buckets.where(F.isnull("depth")).select("cell")
                pending = checkpoint(
                    pending.join(
                        unresolved,
                        _hash_prefix(F.col("hash"), max_depth) == F.col("cell"),
                        "semi",
                    )
                )
            depth = max_depth


def _cells(df: DataFrame, depth: int) -> DataFrame:
    return df.groupBy(_hash_prefix(F.col("hash"), depth).alias("cell")).agg(
        F.sum("bytes").alias("bytes"),
        F.max("bytes").alias("largest"),
        F.count("*").alias("rows"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )


def _shallowest_buckets(
    cells: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return each cell's shallowest enclosing bucket that fits or holds a single key, or null if there is none."""
    depth = F.col("depth")
    prefixes = cells.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    prefixes = prefixes.withColumn(
        "prefix", _hash_prefix(F.col("cell"), depth, max_depth)
    )

    oversized = F.sum("bytes") > max_bytes
    overflows = oversized & (F.sum("rows") > 1)
    page_rows = _max_rows_per_shard(F.max("largest"), max_bytes)
    name = F.concat(F.lit("b"), F.lpad(F.bin("prefix"), depth, "0"))
    buckets = prefixes.groupBy("depth", "prefix").agg(
        (~oversized | (F.min("low") == F.max("high"))).alias("final"),
        F.struct(
            name.alias("name"), F.when(overflows, page_rows).alias("page_rows")
        ).alias("bucket"),
    )
    final_depth = F.when(F.col("final"), depth)
    return (
        join_summary(prefixes, buckets.where("final"), ["depth", "prefix"])
        .groupBy("cell", "bytes")
        .agg(
            F.min(final_depth).alias("depth"),
            F.min_by("bucket", final_depth).alias("bucket"),
        )
    )


def _with_pages(
    bucketed: DataFrame, bucket_col: str, row_capacity: Column
) -> DataFrame:
    """Assign shard names, numbering each overflowing bucket's rows across range partitions rather than in one task.

    A bucket's ``page_rows`` is based on its largest row, while ``row_capacity`` is how many rows of the current row's
    size fit in a shard. Rows are grouped into size classes by how many times ``page_rows`` can be doubled within that
    capacity. Each page holds one class, so it is over half full unless it is the class's last or its rows are empty.
    """
    name = F.col(bucket_col)["name"]
    page_rows = F.col(bucket_col)["page_rows"]
    size_class = F.length(F.bin(F.floor(row_capacity / page_rows))) - 1
    overflow_rows = bucketed.where(page_rows.isNotNull()).select(
        F.struct("*").alias("row"),
        F.concat_ws("-", name, size_class).alias("chain"),
        F.call_function("shiftleft", page_rows, size_class).alias("page_rows"),
        F.monotonically_increasing_id().alias("arrival"),
    )
    numbered = with_running_totals(
        materialize(overflow_rows), ["chain"], ["arrival"], {"rows": F.lit(1)}
    )
    page_col = unique_column_name(bucketed, "page")
    page_idx = F.floor((F.col("running_rows") - 1) / F.col("page_rows"))
    paged = numbered.select(
        "row.*", F.concat_ws("-", "chain", page_idx).alias(page_col)
    )
    paged = paged.withColumn("shard", F.col(page_col)).drop(page_col)
    return (
        bucketed.where(page_rows.isNull()).withColumn("shard", name).unionByName(paged)
    )
