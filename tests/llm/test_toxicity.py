"""Tests for toxicity features, boosted trees, calibration and the learned lexicon. The toxic words are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyfall.llm.boosting import CalibratedTrees, IsotonicCurve
from tallyfall.llm.lexicon import Lexicon, normalize_words
from tallyfall.llm.queries import toxicity_scores
from tallyfall.llm.toxicity import FEATURES, ToxicityClassifier, dense_features
from tallyfall.sources import open_tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_sorted_by_id,
    replace_random_words,
    labels,
    make_documents_from_texts,
    generate_text,
    with_extra_columns,
)

TOXIC_WORDS = ["zorp", "wuzzgox", "grixy", "fyzzwhop"]


def abusive(seed: int, words: int = 60) -> str:
    return " ".join(
        [
            generate_text(seed, words),
            *random.Random(seed).choices(TOXIC_WORDS, k=2 + words // 60),
        ]
    )


def test_dense_features_match_hand_computed_values():
    lexicon = Lexicon(
        normalize_words(pa.array(["zorp"])).hashes().values.view(np.int64),
        np.array([0.5]),
    )
    texts = ["You Z0RP!! sooo b a d and so on zorp", "you", ""]
    toxic_features, clean_features, empty_features = (
        dict(zip(FEATURES, row, strict=True))
        for row in dense_features(pa.array(texts), lexicon)
    )
    assert toxic_features == pytest.approx(
        {
            **dict.fromkeys(["strong_density", "weak_density"], 0.2),
            **dict.fromkeys(["weight_density", "second_person_density"], 0.1),
            **dict.fromkeys(
                ["masked_letter_rate", "stretched_letter_rate", "spaced_letter_rate"],
                0.1,
            ),
            **dict.fromkeys(["exclamation_share", "punctuation_share"], 2 / 36),
            "strong_hits": 2,
            "highest_weight": 0.5,
            "densest_passage": 1,
            "hits_near_second_person": 1,
            "capital_share": 4 / 36,
            "words": 10,
        }
    )
    assert {name for name, value in clean_features.items() if value} == {
        "second_person_density",
        "words",
    }
    assert not any(empty_features.values())


def test_isotonic_regression_pools_violators_and_ties():
    curve = IsotonicCurve.fit(
        np.array([1, 2, 3, 4, 4, 6.0]), np.array([0, 1, 0, 0, 0, 1], bool)
    )
    assert curve(np.array([0, 1, 2, 4, 5, 9])) == pytest.approx(
        [0, 0, 0.25, 0.25, 0.625, 1]
    )


def test_trees_learn_feature_interaction_and_return_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((8_000, 3))
    true_probs = np.where((features[:, 0] > 0.5) & (features[:, 1] < 0.6), 0.8, 0.1)
    model = CalibratedTrees.fit(
        features[:6_000],
        (rng.random(8_000) < true_probs)[:6_000],
        np.arange(6_000) % 4,
        20,
        3,
    )
    assert (
        np.abs(model.probabilities(features[6_000:]) - true_probs[6_000:]).mean() < 0.04
    )


def test_lexicon_learns_toxic_words_but_not_benign_words_from_near_duplicates(spark):
    base_text = generate_text(999, 80)
    toxic_train = [
        *map(abusive, range(40)),
        *(
            f"{replace_random_words(base_text, seed, 1)} zorp grixy"
            for seed in range(40)
        ),
    ]
    clean_train = [
        generate_text(seed, 60) for seed in range(100, 300)
    ] + EDGE_CASE_TEXTS
    labels_df = labels(spark, "toxic", [1] * 80 + [0] * 209 + [None])
    model = ToxicityClassifier.fit(
        make_documents_from_texts(spark, toxic_train + clean_train), labels_df
    )

    clean_test = [
        base_text,
        generate_text(500, 100_000),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    toxic_test = [
        abusive(501),
        abusive(502, 100_000),
        generate_text(503, 60) + " Z0RP! gr1xy, wuzzg0x",
    ]
    docs = with_extra_columns(
        make_documents_from_texts(spark, clean_test + toxic_test),
        "score",
        "label",
        "fold",
    )
    rows = collect_sorted_by_id(model.remove(docs))
    assert [row.doc_id for row in rows] == list(range(len(clean_test)))
    assert_extra_columns_preserved(rows, "score", "label", "fold")


@pytest.mark.parametrize("known", [[], [0]])
def test_scores_are_zero_without_toxic_training_examples(spark, known):
    model = ToxicityClassifier.fit(
        make_documents_from_texts(spark, ["text"] * len(known)),
        labels(spark, "toxic", known),
    )
    assert {
        row.score
        for row in model.apply(
            make_documents_from_texts(spark, EDGE_CASE_TEXTS)
        ).collect()
    } == {0}
    assert model.apply(make_documents_from_texts(spark, [])).collect() == []


def test_held_out_recall_without_label_leakage(spark, large_sample):
    tables = open_tables(spark, large_sample)
    predictions = toxicity_scores(spark, large_sample).toPandas().sort_values("doc_id")
    held_out = predictions[predictions.held_out].merge(tables["labels"].toPandas())
    recall_by_class = (
        (held_out.predicted == held_out.toxic).groupby(held_out.toxic).mean()
    )
    assert recall_by_class[0] >= 0.97 and recall_by_class[1] >= 0.7

    is_held_out = F.col("doc_id").isin(held_out.doc_id.tolist())
    flipped_labels = tables["labels"].withColumn(
        "toxic", F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    rescored_rows = collect_sorted_by_id(
        toxicity_scores(
            spark,
            {"documents": tables["documents"].repartition(3), "labels": flipped_labels},
        )
    )
    assert [row.score for row in rescored_rows] == predictions.score.tolist()
