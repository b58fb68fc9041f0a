"""End-to-end tests for the five pipeline stages, using a synthetic corpus with a test case for each stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tallyfall.sources.literals import create_local_dataframe
from tallyfall.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    labels,
    generate_text,
    with_extra_columns,
    split_words,
)

BENCHMARK_ITEM = generate_text(-1, 20)
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 60)} zorp grixy" for doc_id in (*range(20), 200)
}
CLEAN_DOCS = {
    doc_id: generate_text(doc_id, 60 + doc_id) for doc_id in range(20, 100)
} | dict(enumerate(EDGE_CASE_TEXTS, start=100))
DUPLICATE_DOCS = {201: CLEAN_DOCS[99], 202: replace_random_words(CLEAN_DOCS[98], 1, 1)}
CONTAMINATED_DOCS = {203: f"{generate_text(203, 20_000)} {BENCHMARK_ITEM}"}


def make_input_tables(spark, rows):
    return {
        "documents": with_extra_columns(
            documents(spark, rows), "score", "kept", "matches", "size"
        ),
        "labels": labels(spark, "toxic", [1] * 20 + [0] * 60),
        "benchmark": create_local_dataframe(
            spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
        ),
    }


@pytest.mark.usefixtures("tokenizer_folder")
def test_each_stage_removes_only_expected_documents(spark):
    texts = TOXIC_DOCS | CLEAN_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
    rows = [
        (doc_id, text, None, [None, "web"][doc_id % 2])
        for doc_id, text in texts.items()
    ]
    tables = make_input_tables(spark, [*rows, rows[30]])
    docs, counts_by_stage = tables["documents"], {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == tables["documents"].dtypes
        docs = materialize(stage(spark, docs, tables))
        counts_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )

    assert (
        counts_by_stage["toxicity"].keys()
        == (CLEAN_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS).keys()
    )
    assert counts_by_stage["near_duplicates"] == dict.fromkeys(
        CLEAN_DOCS | CONTAMINATED_DOCS, 1
    )
    assert counts_by_stage["decontamination"] == dict.fromkeys(CLEAN_DOCS, 1)
    word_counts = {
        doc_id: len(split_words(text)) for doc_id, text in CLEAN_DOCS.items()
    }
    sampled_word_count = sum(
        word_counts[doc_id] * copies
        for doc_id, copies in counts_by_stage["mixing"].items()
    )
    assert (
        sampled_word_count == pytest.approx(1.5 * sum(word_counts.values()), rel=0.01)
        and max(counts_by_stage["mixing"].values()) == 2
    )
    assert counts_by_stage["token_output"] == counts_by_stage["mixing"]


@pytest.mark.usefixtures("tokenizer_folder")
def test_pipeline_handles_empty_corpus(spark, output):
    result = corpus_pipeline.run(spark, make_input_tables(spark, []), output)
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.collect() == []
    )
