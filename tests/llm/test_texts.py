"""Tests for NumPy word splitting, shingling and sketching against pure Python references."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfall.llm import minhash
from tallyfall.llm.frames import labelled_sample
from tallyfall.llm.texts import (
    Ragged,
    map_texts,
    splitmix64,
    intersection_size,
    shingle_sets,
    text_slices,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, build_shingles, split_words

TEXT_FRAGMENTS = ["a", "A", "b", "É", "é", "abcdefgh", "\x00", " ", " ", "\n", " "]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=5,
)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_hashed_shingle_intersections_match_exact_sets(texts, width):
    hashed_sets = shingle_sets(pa.array(["skipped", *texts]).slice(1), width)
    exact_sets = [build_shingles(split_words(text), width) for text in texts]
    for i, left_set in enumerate(exact_sets):
        assert [
            intersection_size(hashed_sets.row(i), hashed_sets.row(j))
            for j in range(len(exact_sets))
        ] == [len(left_set & right_set) for right_set in exact_sets]


def test_slices_respect_limits_without_splitting_texts():
    slices = list(text_slices(pa.array(EDGE_CASE_TEXTS * 3), max_bytes=64, max_rows=4))
    assert pa.concat_arrays(slices).to_pylist() == [
        text or "" for text in EDGE_CASE_TEXTS * 3
    ]
    assert all(
        len(batch) == 1
        or (len(batch) <= 4 and len("".join(batch.to_pylist()).encode()) <= 64)
        for batch in slices
    )


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    # The 0xFF byte is deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    decoded = map_texts("text", lambda texts: pa.array(texts.to_pylist()), "string")
    assert invalid_df.select(decoded).first()[0] == "a\ufffdb"


@pytest.mark.parametrize("similarity", [0.7, 0.8, 0.95])
def test_odd_sketch_estimates_are_unbiased_with_expected_stddev(similarity):
    n_exclusive = round(100 * (1 - similarity))
    unions = splitmix64(np.arange(400 * 200)).reshape(400, 200)
    left, right = (
        minhash.odd_sketches(
            minhash.minhash_samples(
                Ragged.of_sizes(hashes.ravel(), [200 - n_exclusive] * 400), 512
            )
        )
        for hashes in (unions[:, n_exclusive:], unions[:, :-n_exclusive])
    )
    estimates = minhash.estimated_similarity(
        minhash.hamming_distances(left, right), 512
    )
    assert estimates.diagonal().mean() == pytest.approx(similarity, abs=0.005)
    assert estimates.diagonal().std() == pytest.approx(
        minhash.similarity_stddev(similarity, 512), rel=0.15
    )
    assert np.triu(estimates, 1).max() < 0.4


def test_whole_set_sketches_give_tight_lower_bound_on_symmetric_difference():
    spans = [(0, 0), (0, 1), (0, 120), (5, 140), (0, 3_000), (200, 3_100), (100, 4_300)]
    exact_sets = [set(range(*span)) for span in spans]
    hashed_sets = Ragged.of_sizes(
        splitmix64(np.concatenate([np.arange(*span) for span in spans])),
        list(map(len, exact_sets)),
    )
    sketches = minhash.whole_set_sketches(hashed_sets)
    left, right = np.divmod(np.arange(len(spans) ** 2), len(spans))
    bounds = minhash.symmetric_difference_lower_bounds(
        [sketches.row(row).tobytes() for row in range(len(spans))], left, right
    )
    for i, j, bound in zip(left, right, bounds, strict=True):
        diff_size = len(exact_sets[i] ^ exact_sets[j])
        assert bound <= diff_size and (
            bound >= 0.9 * diff_size or diff_size > len(exact_sets[i] & exact_sets[j])
        )


def test_labelled_sample_respects_size_limit_and_supports_class_balancing(spark):
    rows = [
        (doc_id, "text", "rare" if doc_id < 30 else "common") for doc_id in range(2_000)
    ]
    docs = documents(
        spark, [*rows, rows[0], (None, "no id", "rare"), (-1, "no label", None)]
    )
    assert 70 <= labelled_sample(docs, docs, "lang", 100).count() <= 100
    counts = dict(
        labelled_sample(docs, docs, "lang", 100, balanced=True)
        .groupBy("label")
        .count()
        .collect()
    )
    assert (
        counts.keys() == {"rare", "common"}
        and counts["rare"] == 30
        and 30 <= counts["common"] <= 70
    )
