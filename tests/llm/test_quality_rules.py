"""Tests for text statistics against a pure Python reference, and for the quality rules learned from them."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tallyfall.llm.decision_lists import Condition, DecisionList, Rule
from tallyfall.llm.quality_rules import REPORTED_COUNTS, QualityRules
from tallyfall.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_sorted_by_id,
    labels,
    make_documents_from_texts,
    generate_text,
    with_extra_columns,
    split_words,
)
from tests.support import get_executed_plan


def counts_of(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference_on_edge_case_and_long_texts(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "A ", "b\n", "#", "\n", " ", "é\t"], k=length))
        for length in range(80)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(1, 30_000),
        "same " * 30_000,
    ]
    rows = collect_sorted_by_id(
        QualityRules().apply(
            with_extra_columns(
                make_documents_from_texts(spark, texts), "statistics", "kept", "n_words"
            )
        )
    )
    assert [tuple(row[name] for name in REPORTED_COUNTS) for row in rows] == list(
        map(counts_of, texts)
    )
    assert_extra_columns_preserved(rows, "statistics")


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(n_distinct: int, n_repeated: int) -> str:
        return " ".join([*map(str, range(n_distinct)), *["x"] * n_repeated])

    rows = collect_sorted_by_id(
        QualityRules().apply(
            make_documents_from_texts(
                spark,
                [
                    make_text(49, 0),
                    make_text(50, 0),
                    make_text(30, 30),
                    make_text(30, 31),
                ],
            )
        )
    )
    assert [(row.base_failed, row.kept) for row in rows] == [
        (True, False),
        (False, True),
        (False, True),
        (True, False),
    ]


def test_learns_conjunction_and_second_rule_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6_000) for name in ("a", "b", "c", "noise")}
    is_low_quality = ((features["a"] > 0.6) & (features["b"] <= 0.4)) | (
        features["c"] > 0.9
    )
    model = DecisionList.learn(features, ~is_low_quality ^ (rng.random(6_000) < 0.02))
    rule_masks = [rule.covers(features) for rule in model.rules]
    predictions = np.select(
        rule_masks, [rule.verdict for rule in model.rules], model.default
    )
    assert model.default and len(model.rules) <= 6
    assert (predictions == ~is_low_quality).mean() > 0.99


def test_first_matching_rule_takes_precedence(spark):
    rules = DecisionList(
        (
            Rule((Condition("n", True, 1),), True),
            Rule((Condition("n", True, 0),), False),
        ),
        True,
    )
    features = {"n": F.col("id")}
    rows = (
        spark.range(3).select(rules.verdict(features), rules.reason(features)).collect()
    )
    assert list(map(tuple, rows)) == [(True, None), (False, "n > 0"), (True, "n > 1")]
    assert str(rules) == "if n > 1: True\nif n > 0: False\nelse: True"


def test_learned_rules_classify_unlabelled_documents_without_python_udfs(spark):
    transforms = [str, str, str.upper, lambda text: text.replace(" ", "## ")]
    texts = [transforms[doc_id % 4](generate_text(doc_id, 80)) for doc_id in range(120)]
    labels_df = labels(
        spark, "quality", [int(doc_id % 4 < 2) for doc_id in range(80)] + [None]
    )
    predictions_df = quality_verdicts(
        spark,
        {"documents": make_documents_from_texts(spark, texts), "labels": labels_df},
    )
    assert [row.kept for row in collect_sorted_by_id(predictions_df)] == [
        doc_id % 4 < 2 for doc_id in range(120)
    ]
    assert not [
        operator
        for operator in ("Python", "Arrow", "Exchange")
        if operator in get_executed_plan(predictions_df)
    ]


def test_empty_training_set_learns_no_rules(spark):
    rules = QualityRules().fit(
        make_documents_from_texts(spark, []), labels(spark, "quality", [])
    )
    assert (
        rules == QualityRules()
        and rules.apply(make_documents_from_texts(spark, [])).collect() == []
    )
