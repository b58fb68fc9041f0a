"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations, pairwise

import duckdb
import pytest

from tallyfall.errors import ConfigurationError
from tallyfall.llm.components import connected_components
from tallyfall.llm.near_duplicates import NearDuplicates
from tallyfall.llm.queries import near_duplicate_groups
from tallyfall.llm.sketch_screen import SketchScreen
from tallyfall.sources.literals import create_local_dataframe
from tallyfall.statements import load_statement
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_sorted_by_id,
    documents,
    replace_random_words,
    make_documents_from_texts,
    generate_text,
    build_shingles,
    with_extra_columns,
    split_words,
)
from tests.support import assert_same_rows


def brute_force_clusters(texts, width: int) -> list[tuple]:
    shingles = [build_shingles(split_words(text), width) for text in texts]
    cluster_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (
            cluster_ids[i] != cluster_ids[j]
            and 100 * len(shingles[i] & shingles[j])
            >= 80 * len(shingles[i] | shingles[j])
            > 0
        ):
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (doc_id, len(shingles[doc_id]), cluster_id, cluster_id == doc_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def make_word_sequence(start: int, stop: int, prefix: str) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_groups_match_brute_force_when_buckets_span_many_tiles(spark):
    base_text = generate_text(1, 150)
    shared_passage = generate_text(2, 70)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(replace_random_words(base_text, seed, 1 + seed % 7) for seed in range(160)),
        *(
            f"{shared_passage} {generate_text(seed, 4 + seed % 20)}"
            for seed in range(100, 160)
        ),
        # A transitive chain with disjoint endpoints, and pairs with Jaccard similarity of exactly 80/100 and 79/99.
        *(make_word_sequence(8 * step, 8 * step + 100, "c") for step in range(30)),
        *(make_word_sequence(0, length, "p") for length in (83, 103)),
        *(make_word_sequence(0, length, "q") for length in (82, 102)),
        *(replace_random_words(generate_text(3, 20_000), seed, 200) for seed in (1, 2)),
        "Just THREE words",
        "just\tthree\nwords ",
    ]
    random.Random(0).shuffle(texts)
    assert_same_rows(
        NearDuplicates(width=4, block_size=8).groups(
            make_documents_from_texts(spark, texts)
        ),
        brute_force_clusters(texts, 4),
    )


def test_merges_dense_clusters_connected_by_one_near_threshold_pair(spark):
    def make_cluster(start: int) -> list[str]:
        suffixes = (
            make_word_sequence(0, size, f"t{start}s{size}x")
            for size in (6, 5, 0, 4, 3, 2)
        )
        return [
            f"{make_word_sequence(start, start + 400, 'w')} {suffix}"
            for suffix in suffixes
        ]

    texts = make_cluster(0) + make_cluster(44)
    assert {row[2] for row in brute_force_clusters(texts, 5)} == {0}
    assert {row[2] for row in brute_force_clusters(texts[:2] + texts[3:], 5)} == {0, 5}
    assert {
        row.component_id
        for row in NearDuplicates()
        .groups(make_documents_from_texts(spark, texts))
        .collect()
    } == {0}


def test_large_group_needs_few_exact_comparisons_per_document(spark, monkeypatch):
    pair_counts = []
    original_confirmed = NearDuplicates._confirmed

    def spy_confirmed(self, pairs, texts):
        pair_counts.append(pairs.count())
        return original_confirmed(self, pairs, texts)

    monkeypatch.setattr(NearDuplicates, "_confirmed", spy_confirmed)
    base_text = generate_text(1, 150)
    deduplicated_df = NearDuplicates().remove(
        make_documents_from_texts(
            spark, [replace_random_words(base_text, seed, 1) for seed in range(1_500)]
        )
    )
    assert [row.doc_id for row in deduplicated_df.collect()] == [0]
    assert sum(pair_counts) <= 4 * 1_500


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    max_bucket_sizes = []
    original_pairs_across = SketchScreen.pairs_across

    def spy_pairs_across(self, members, labels):
        max_bucket_sizes.append(
            max(count for _, count in members.groupBy("bucket").count().collect())
        )
        return original_pairs_across(self, members, labels)

    monkeypatch.setattr(SketchScreen, "pairs_across", spy_pairs_across)
    texts = [
        f"{make_word_sequence(0, 100, 'shared')} {make_word_sequence(0, 14, f'own{doc_id}x')}"
        for doc_id in range(600)
    ]
    texts.append(f"{texts[7]} more")
    duplicates_df = (
        NearDuplicates(block_size=8)
        .groups(make_documents_from_texts(spark, texts))
        .where("NOT kept")
    )
    assert [(row.doc_id, row.component_id) for row in duplicates_df.collect()] == [
        (600, 7)
    ]
    assert max_bucket_sizes[0] <= 40


def test_remove_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 100)
    rows = [
        (5, text),
        (5, text),
        (9, replace_random_words(text, 1, 1)),
        (None, text),
        (None, text),
        (1, None),
        (2, None),
        (3, ""),
    ]
    extra_columns = ("id", "kept", "place", "count", "bytes", "profile")
    docs = with_extra_columns(documents(spark, rows), *extra_columns)
    deduplicated_df = NearDuplicates().remove(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row.doc_id for row in collect_sorted_by_id(deduplicated_df)] == [
        1,
        2,
        3,
        5,
        None,
        None,
    ]
    assert_extra_columns_preserved(deduplicated_df.collect(), *extra_columns)


def test_empty_input_returns_no_rows(spark):
    assert NearDuplicates().remove(make_documents_from_texts(spark, [])).collect() == []


def test_sample_corpus_matches_reference_sql(spark, large_sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{large_sample}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(load_statement("near_duplicate_groups")).fetchall()
    assert_same_rows(near_duplicate_groups(spark, large_sample), expected)


def test_connected_components_of_long_paths_and_star_centred_on_max_id(spark):
    shuffled_nodes = random.Random(0).sample(range(100, 200), 100)
    edges = [
        *pairwise(range(-5, 60)),
        *pairwise(shuffled_nodes),
        *((999, leaf) for leaf in range(300, 350)),
        (700, 700),
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges + edges[:3], "a bigint, b bigint")
    )
    nodes_by_root = {
        -5: range(-4, 60),
        100: range(101, 200),
        300: [*range(301, 350), 999],
    }
    assert_same_rows(
        components_df,
        [(node, root) for root, nodes in nodes_by_root.items() for node in nodes],
    )


def test_rejects_threshold_too_low_for_sample_count():
    with pytest.raises(ConfigurationError):
        NearDuplicates(threshold=0.3)
