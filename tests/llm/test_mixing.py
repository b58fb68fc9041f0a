"""Tests for source mixing: per-source targets, copy counts and Pareto sampling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyfall.llm.frames import uniform
from tallyfall.llm.mixing import SourceMix, cyclic_weights, named_weights
from tallyfall.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    with_extra_columns,
    split_words,
)


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    # In code point order the weights are B 3, a 1, é 2, null 3. Of 3,000 words, B is capped at 200, then é at 900 (from 1,000).
    sizes = {"B": 100, "a": 850, "é": 450, None: 600}
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    docs = documents(
        spark,
        [(doc_id, "w " * 10, None, source) for doc_id, source in enumerate(sources)],
    )
    rows = source_mix(spark, {"documents": docs}).collect()
    targets = {"B": 200, "a": 700, "é": 900, None: 1_200}
    assert {row.source: row.source_size for row in rows} == sizes
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert {
        source: sum(row.taken for row in rows if row.source == source)
        for source in sizes
    } == targets
    assert max(row.copies for row in rows) == 2


def test_source_totals_are_within_half_a_document_of_target_for_any_partitioning(
    spark, small_sample
):
    docs = spark.read.parquet(f"{small_sample}/documents.parquet")
    rows = sorted(source_mix(spark, small_sample).collect())
    assert [row.copies for row in rows] == [
        row.copies
        for row in sorted(
            source_mix(spark, {"documents": docs.repartition(7)}).collect()
        )
    ]
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )


def test_fractional_copies_are_sampled_by_lowest_pareto_rank(spark):
    expected_copies = {0: 0.1, 1: 0.4, 2: 1.6}
    docs = documents(spark, [(doc_id, "word") for doc_id in range(900)]).withColumn(
        "draw", uniform("doc_id", F.lit(0))
    )
    mix = SourceMix(
        F.lit(1.0), scale=0.7, preference=lambda size: F.pow(4, F.col("doc_id") % 3)
    )
    rows = mix.with_copies(docs).collect()

    def compute_pareto_rank(row) -> float:
        inclusion_prob = expected_copies[row.doc_id % 3] % 1
        return row.draw / (1 - row.draw) / (inclusion_prob / (1 - inclusion_prob))

    sampled_ids = {row.doc_id for row in sorted(rows, key=compute_pareto_rank)[:330]}
    assert all(
        row.copies == int(expected_copies[row.doc_id % 3]) + (row.doc_id in sampled_ids)
        for row in rows
    )
    for group, expected in expected_copies.items():
        assert sum(
            row.copies for row in rows if row.doc_id % 3 == group
        ) / 300 == pytest.approx(expected, abs=0.07)


def test_upsamples_edge_case_rows_unchanged_and_drops_unweighted_sources(spark):
    rows = [(7, text, None, None) for text in EDGE_CASE_TEXTS] + [
        (None, "no id", None, None),
        (1, "unwanted", None, "spam"),
    ]
    extra_columns = ("size", "MIX", "unit", "plan", "copy", "group", "copies")
    docs = with_extra_columns(documents(spark, rows), *extra_columns)
    sampled_df = SourceMix(named_weights({None: 1}), scale=9, max_copies=3).sample(docs)
    sampled_rows = sampled_df.collect()
    assert sampled_df.columns == docs.columns
    assert Counter(row.text for row in sampled_rows) == {
        text: 3 for text in [*EDGE_CASE_TEXTS, "no id"] if split_words(text)
    }
    assert_extra_columns_preserved(sampled_rows, *extra_columns)


def test_empty_input_returns_no_rows(spark):
    assert (
        SourceMix(cyclic_weights(1, 2)).with_copies(documents(spark, [])).collect()
        == []
    )
