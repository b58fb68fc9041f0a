"""Tests for the k-nearest-neighbour quality classifier against a brute-force cosine search and held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyfall.llm.quality_neighbours import NeighbourClassifier
from tallyfall.llm.queries import quality_scores
from tallyfall.sources import open_tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_sorted_by_id,
    labels,
    make_documents_from_texts,
    generate_text,
    with_extra_columns,
)


def test_blockwise_scores_match_brute_force_knn(spark):
    train_docs = make_documents_from_texts(
        spark, [generate_text(seed, 20 + seed) for seed in range(100)]
    )
    model = NeighbourClassifier.fit(
        train_docs, labels(spark, "quality", [1, 0] * 50), dimensions=16, neighbours=5
    )
    texts = pa.array([generate_text(seed, seed // 10) for seed in range(200, 500)])
    similarities = model.embed(texts).astype(float) @ model.vectors.T
    neighbour_indices = np.argsort(-similarities, axis=1)[:, :5]
    weights = (
        np.take_along_axis(similarities, neighbour_indices, axis=1) ** model.sharpness
    )
    assert model.scores(texts) == pytest.approx(
        (weights * model.labels[neighbour_indices]).sum(1) / weights.sum(1), abs=1e-4
    )


def test_includes_all_tied_neighbours_and_scores_edge_case_texts(spark):
    docs = with_extra_columns(
        make_documents_from_texts(
            spark,
            [generate_text(1, 50)] * 4 + [*EDGE_CASE_TEXTS, generate_text(2, 100_000)],
        ),
        "label",
        "score",
    )
    model = NeighbourClassifier.fit(
        docs, labels(spark, "quality", [1, 0, 1, 1, 0, None]), neighbours=1
    )
    rows = collect_sorted_by_id(model.apply(docs))
    assert [row.score for row in rows[:6]] == pytest.approx(
        [0.75] * 4 + [0, 0], abs=1e-4
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert_extra_columns_preserved(rows, "label")


def test_empty_training_set_predicts_neutral_score(spark):
    model = NeighbourClassifier.fit(
        make_documents_from_texts(spark, []), labels(spark, "quality", [])
    )
    assert {
        row.score
        for row in model.apply(
            make_documents_from_texts(spark, EDGE_CASE_TEXTS)
        ).collect()
    } == {0.5}
    assert model.apply(make_documents_from_texts(spark, [])).collect() == []


def test_held_out_recall_without_label_leakage(spark, large_sample):
    tables = open_tables(spark, large_sample)
    predictions = quality_scores(spark, large_sample).toPandas().sort_values("doc_id")
    held_out = predictions[predictions.held_out].merge(tables["labels"].toPandas())
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9

    is_held_out = F.col("doc_id").isin(held_out.doc_id.tolist())
    flipped_labels = tables["labels"].withColumn(
        "quality", F.when(is_held_out, 1 - F.col("quality")).otherwise(F.col("quality"))
    )
    rescored_rows = collect_sorted_by_id(
        quality_scores(
            spark, {"documents": tables["documents"], "labels": flipped_labels}
        )
    )
    assert [row.score for row in rescored_rows] == predictions.score.tolist()
