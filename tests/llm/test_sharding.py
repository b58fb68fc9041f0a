"""Tests for sharding by extendible hashing against a recursive pure Python reference."""

import random
from collections import defaultdict
from pathlib import Path

from pyspark.sql import functions as F

from tallyfall.llm.queries import document_shards
from tallyfall.llm.sharding import rows_with_key, with_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    make_documents_from_texts,
    with_extra_columns,
)
from tests.support import assert_same_rows, get_executed_plan


def split(rows: list, max_bytes: int, prefix: str = "") -> dict[int, str]:
    if len(rows) <= 1 or sum(len(row.text) for row in rows) <= max_bytes:
        return {row.doc_id: f"b{prefix}" for row in rows}
    child_buckets = (
        [row for row in rows if f"{row.hashed % 2**64:064b}".startswith(prefix + bit)]
        for bit in "01"
    )
    return split(next(child_buckets), max_bytes, prefix + "0") | split(
        next(child_buckets), max_bytes, prefix + "1"
    )


def test_recursively_splits_only_oversized_buckets(spark):
    rng = random.Random(0)
    texts = ["x" * rng.choice([0, 5, 50, 600, 1_000, 1_001]) for _ in range(300)]
    sharded_df = with_shards(
        make_documents_from_texts(spark, texts).withColumn(
            "hashed", F.xxhash64("doc_id")
        ),
        max_bytes=1_000,
    )
    rows = sharded_df.collect()
    assert {row.doc_id: row.shard for row in rows} == split(rows, 1_000)
    assert not [
        operator
        for operator in ("Python", "Arrow")
        if operator in get_executed_plan(sharded_df)
    ]


def test_hot_or_null_key_overflows_into_pages_within_size_limit(spark):
    rows = (
        [(7, "x" * 30)] * 100
        + [(None, "y" * size) for size in range(60)]
        + list(enumerate(EDGE_CASE_TEXTS, start=10))
    )
    extra_columns = (
        "bucket",
        "slot",
        "found",
        "number",
        "name",
        "row",
        "hash",
        "page",
        "chain",
    )
    docs = with_extra_columns(documents(spark, rows), *extra_columns)
    sharded_rows = with_shards(
        docs.withColumn("shard", F.lit(1)), max_bytes=200
    ).collect()
    sizes_by_shard = defaultdict(list)
    for row in sharded_rows:
        sizes_by_shard[row.shard].append(len((row.text or "").encode()))
    assert all(
        sum(sizes) <= 200 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    assert len({row.shard for row in sharded_rows if row.doc_id == 7}) == 17
    assert_same_rows([row[:2] for row in sharded_rows], rows)
    assert_extra_columns_preserved(sharded_rows, *extra_columns)


def test_oversized_row_does_not_fragment_hot_key_into_small_pages(spark):
    sizes = [5_000, 900, *[10] * 300, *[150] * 8]
    sizes_by_shard = defaultdict(list)
    for row in with_shards(
        documents(spark, [(None, "x" * size) for size in sizes]), max_bytes=1_000
    ).collect():
        sizes_by_shard[row.shard].append(len(row.text))
    assert sorted(map(sum, sizes_by_shard.values())) == [
        440,
        600,
        600,
        640,
        640,
        640,
        640,
        900,
        5_000,
    ]


def test_writes_one_file_per_shard_and_preserves_all_rows(spark, small_sample, output):
    shard_sizes = (
        document_shards(spark, small_sample, output, max_bytes=100_000)
        .groupBy("shard")
        .sum("n_bytes")
        .collect()
    )
    assert len(shard_sizes) > 4 and all(size <= 100_000 for _, size in shard_sizes)
    assert len(list(Path(output).glob("*/*.parquet"))) == len(shard_sizes)
    assert_same_rows(
        spark.read.parquet(output).drop("shard"),
        spark.read.parquet(f"{small_sample}/documents.parquet"),
    )


def test_key_lookup_reads_only_matching_bucket(spark, output):
    sharded_df = write_shards(
        make_documents_from_texts(spark, ["x" * 10] * 40), output, max_bytes=100
    )
    expected_row = sharded_df.where("doc_id = 17").first()
    for file in Path(output).glob("*/*.parquet"):
        if file.parent.name != f"shard={expected_row.shard}":
            # Corrupt the other shards so that the lookup fails if it reads any of them.
            file.write_text("not parquet")
    assert rows_with_key(sharded_df, 17).collect() == [expected_row]


def test_empty_input_produces_no_shards_and_small_input_produces_one(spark, output):
    assert write_shards(make_documents_from_texts(spark, []), output).collect() == []
    assert {
        row.shard
        for row in with_shards(
            make_documents_from_texts(spark, EDGE_CASE_TEXTS)
        ).collect()
    } == {"b"}
