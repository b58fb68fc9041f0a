"""Tests for byte network gradients and language identification. The small test languages are synthetic."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfall.llm.byte_network import ByteNetwork
from tallyfall.llm.language import LanguageIdentifier
from tallyfall.llm.queries import document_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_sorted_by_id,
    documents,
    make_documents_from_texts,
    generate_text,
    with_extra_columns,
)

ALPHABETS = {"aa": "aeilmnrst", "bb": "aeouzkwrt", "cc": "аеиклмнор"}


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (seed, generate_text(seed, 40, ALPHABETS[lang]), lang)
        for seed, lang in enumerate(list(ALPHABETS) * 20)
    ]
    edge_case_rows = [
        (100, None, "zz"),
        (101, "123", "zz"),
        (102, "no label", None),
        (None, "no id", "zz"),
        rows[0],
    ]
    return LanguageIdentifier.fit(documents(spark, rows + edge_case_rows), steps=100)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(param.astype(float) for param in vars(ByteNetwork.untrained(3, rng)).values())
    )
    windows = rng.integers(256, size=(6, 20), dtype=np.uint8)
    targets = np.arange(6) % 3

    def compute_loss(**overrides) -> float:
        return -np.log(
            replace(network, **overrides).probabilities(windows)[np.arange(6), targets]
        ).mean()

    for (name, weights), gradient in zip(
        vars(network).items(), network.gradients(windows, targets), strict=True
    ):
        step = (
            1e-7
            * rng.normal(size=weights.shape)
            * (weights != 0 if name == "filters" else 1)
        )
        loss_delta = (
            compute_loss(**{name: weights + step})
            - compute_loss(**{name: weights - step})
        ) / 2
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_long_text_is_scored_without_truncation(spark, identifier):
    mixed_text = (
        generate_text(1, 25_000, ALPHABETS["aa"])
        + " "
        + generate_text(2, 75_000, ALPHABETS["bb"])
    )
    rows = collect_sorted_by_id(
        identifier.apply(
            make_documents_from_texts(
                spark, [mixed_text, generate_text(3, 8, ALPHABETS["cc"]).upper()]
            )
        )
    )
    assert [row.lang_pred for row in rows] == ["bb", "cc"]
    assert rows[0].score == pytest.approx(0.75, abs=0.03)


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    texts = [*EDGE_CASE_TEXTS, "😀 €", "ß"]
    rows = collect_sorted_by_id(
        identifier.apply(
            with_extra_columns(
                make_documents_from_texts(spark, texts),
                "identified",
                "score",
                "lang_pred",
            )
        )
    )
    assert identifier.languages == tuple(ALPHABETS)
    for text, row in zip(texts, rows, strict=True):
        if any(char.isalpha() for char in text or ""):
            assert row.lang_pred in ALPHABETS and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert_extra_columns_preserved(rows, "identified")


def test_empty_training_set_predicts_undetermined(spark):
    untrained = LanguageIdentifier.fit(make_documents_from_texts(spark, []))
    assert {
        row.lang_pred
        for row in untrained.apply(
            make_documents_from_texts(spark, EDGE_CASE_TEXTS)
        ).collect()
    } == {"und"}
    assert untrained.apply(make_documents_from_texts(spark, [])).collect() == []


def test_held_out_accuracy_without_label_leakage(spark, large_sample):
    docs = spark.read.parquet(f"{large_sample}/documents.parquet")
    masked_lang = F.when(F.expr("crc32(string(doc_id)) % 4 = 2"), "hidden").otherwise(
        F.col("lang")
    )
    predictions = (
        document_languages(spark, {"documents": docs.withColumn("lang", masked_lang)})
        .join(docs, "doc_id")
        .toPandas()
    )
    assert "hidden" not in set(predictions.lang_pred)
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.98
