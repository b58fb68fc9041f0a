"""Tests for benchmark decontamination against a brute-force containment search."""

import random
import re

import pytest

from tallyfall.errors import ConfigurationError
from tallyfall.llm.decontamination import Decontamination
from tallyfall.llm.queries import benchmark_leaks
from tallyfall.sources.literals import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_sorted_by_id,
    make_documents_from_texts,
    generate_text,
    build_shingles,
    with_extra_columns,
)
from tests.support import get_executed_plan


def benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id bigint, text string")


def bare_shingles(text: str | None) -> set:
    return build_shingles(re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text or ""), 5)


def brute_force_overlaps(texts, items) -> list[list[tuple]]:
    item_sets = [
        (item_id, bare_shingles(item))
        for item_id, item in set(items)
        if item_id is not None
    ]
    overlaps = (
        [
            (item_id, len(item_set & doc_set), len(item_set))
            for item_id, item_set in item_sets
        ]
        for doc_set in map(bare_shingles, texts)
    )
    return [
        sorted(
            (item_id, shared, shared / size)
            for item_id, shared, size in doc_overlaps
            if 2 * shared >= size > 0
        )
        for doc_overlaps in overlaps
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 5_000])
def test_detects_full_partial_and_split_matches_at_any_document_size(
    spark, block_bytes
):
    rng = random.Random(0)
    items = [
        (item_id, generate_text(-1 - item_id, rng.choice([5, 8, 14, 30, 200])))
        for item_id in range(20)
    ]
    texts = []
    for doc_id in range(240):
        words = rng.choice(items)[1].split()
        words = words[: round(len(words) * rng.choice([0.3, 0.55, 0.65, 1, 1]))]
        split_index = rng.choice([0, len(words) // 2])
        filler = generate_text(
            doc_id, rng.choice([0, 10, 100, 1_000]) if doc_id else 30_000
        )
        texts.append(
            " ".join(
                [
                    *words[:split_index],
                    filler,
                    *(f"{word.upper()}!" for word in words[split_index:]),
                ]
            )
        )
    rows = collect_sorted_by_id(
        Decontamination(block_bytes=block_bytes).with_matches(
            make_documents_from_texts(spark, texts), benchmark(spark, items)
        )
    )
    expected = brute_force_overlaps(texts, items)
    assert [list(map(tuple, row.matches)) for row in rows] == expected
    assert 60 < sum(map(bool, expected)) < 200


def test_remove_handles_edge_case_items_and_texts(spark):
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, "an item without any id"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "an item without any id",
        "x marks a longer text",
    ]
    docs = with_extra_columns(
        make_documents_from_texts(spark, texts), "matches", "item_id"
    )
    clean_df = Decontamination().remove(docs, benchmark(spark, items))
    rows = collect_sorted_by_id(clean_df)
    assert [row.text for row in rows] == [
        text
        for text, matches in zip(texts, brute_force_overlaps(texts, items))
        if not matches
    ]
    assert clean_df.columns == docs.columns and "Exchange" not in get_executed_plan(
        clean_df
    )
    assert_extra_columns_preserved(rows, "matches", "item_id")


def test_additional_blocks_materialize_only_matches(spark):
    items = [(item_id, generate_text(-1 - item_id, 12)) for item_id in range(3)]
    all_items_text = " ".join(item for _, item in items)
    clean_texts = [generate_text(seed, 50) for seed in range(10, 30)]
    texts = [
        *EDGE_CASE_TEXTS,
        *clean_texts,
        *[all_items_text] * 30,
        items[0][1],
        items[2][1],
    ]
    docs = with_extra_columns(
        make_documents_from_texts(spark, texts), "digest", "further"
    )
    matches_df = Decontamination(block_bytes=1).with_matches(
        docs, benchmark(spark, items)
    )
    rows = collect_sorted_by_id(matches_df)
    assert [list(map(tuple, row.matches)) for row in rows] == brute_force_overlaps(
        texts, items
    )
    assert spark.read.parquet(*matches_df.inputFiles()).count() == 2
    assert_extra_columns_preserved(rows, "digest", "further")


def test_empty_tables(spark):
    assert Decontamination().remove(
        make_documents_from_texts(spark, EDGE_CASE_TEXTS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_TEXTS)
    assert Decontamination().remove(
        make_documents_from_texts(spark, EDGE_CASE_TEXTS), benchmark(spark, [(1, " ")])
    ).count() == len(EDGE_CASE_TEXTS)
    assert (
        Decontamination()
        .remove(
            make_documents_from_texts(spark, []), benchmark(spark, [(1, "an item")])
        )
        .collect()
        == []
    )


def test_sample_corpus_matches_brute_force(spark, small_sample):
    texts = [
        row.text
        for row in collect_sorted_by_id(
            spark.read.parquet(f"{small_sample}/documents.parquet")
        )
    ]
    expected = brute_force_overlaps(
        texts,
        map(tuple, spark.read.parquet(f"{small_sample}/benchmark.parquet").collect()),
    )
    rows = collect_sorted_by_id(benchmark_leaks(spark, small_sample))
    assert [(row.contaminated, row.item_ids) for row in rows] == [
        (bool(matches), [m[0] for m in matches]) for matches in expected
    ]


def test_rejects_threshold_too_low_for_sample_count():
    with pytest.raises(ConfigurationError):
        Decontamination(threshold=0.01)
