"""Tests for the encoder against `tokenizers`, the wavelet matrix against NumPy, and token shard round trips."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyfall.llm import tokenizing
from tallyfall.llm.queries import TOKENIZER_NAME, token_checksums, write_checked_tokens
from tallyfall.llm.token_shards import TokenShards
from tallyfall.llm.tokenizing import Encoder
from tallyfall.llm.wavelet import WaveletMatrix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_documents_from_texts,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_same_rows

TEXT_FRAGMENTS = [
    *"asé漢😀1.!'   \n\n\t\r\x0b\x1c\x00\x85\xa0  　",
    "'ll",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_folder):
    return f"{tokenizer_folder}/{TOKENIZER_NAME}"


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_piecewise_encoding_matches_reference_tokenizer(encoder, encode, texts):
    assert encoder.encode(pa.array(texts)).to_arrow().to_pylist() == list(
        map(encode, texts)
    )


@pytest.mark.parametrize(
    "texts", [["\n\n", "a"], ["", "b\n\n", "", "a", ""], [""], ["a"]]
)
def test_trailing_whitespace_is_encoded_independently_of_next_text(
    encoder, encode, texts
):
    assert encoder.encode(pa.array(texts)).to_arrow().to_pylist() == list(
        map(encode, texts)
    )


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "word_bpe_49k.json"])
def test_token_ids_match_reference_with_full_cache_across_tokenizer_types(
    tokenizer_folder, monkeypatch, name
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 5_000)
    tokenizer_json = Path(tokenizer_folder, name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for text in (generate_text(seed % 4, 100) for seed in range(8)):
        assert (
            encoder.encode(pa.array([text])).row(0).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 70_000])
@pytest.mark.parametrize("alphabet", [1, 2, 256, 300])
def test_wavelet_matrix_queries_match_numpy(length, alphabet):
    ids = np.random.default_rng(0).permutation(np.arange(length) % alphabet) * 333 + 5
    original = WaveletMatrix.build(ids)
    matrix = WaveletMatrix.from_bytes(
        length,
        original.alphabet.tobytes(),
        original.planes.tobytes(),
        original.ranks.tobytes(),
    )
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in (*ids[:3], *ids[-1:], 6):
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert matrix.count(token) == (ids == token).sum()
        assert matrix.count(token, 100, 512) == (ids[100:512] == token).sum()


def test_shards_round_trip_edge_case_rows_in_order_and_support_token_queries(
    spark, encode, tokenizer_file, output
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(seed, 60) for seed in range(60)),
    ]
    rows = [(None, "no id"), *[(-5, "repeated row")] * 3, *enumerate(texts)]
    docs = with_extra_columns(documents(spark, rows[::-1]), "tie", "origin", "run")
    shards = TokenShards.write(
        docs, output, tokenizer_file, end_id=2, shard_tokens=1_000
    )
    expected = [
        (doc_id, token) for doc_id, text in rows for token in [*encode(text), 2]
    ]
    ids = [token for _, token in expected]

    actual_rows = shards.documents().orderBy("start").collect()
    assert [
        (row.doc_id, token)
        for row in actual_rows
        for token in np.frombuffer(row.ids, "<u4")
    ] == expected
    assert [row.start for row in actual_rows] == np.cumsum(
        [0, *(row.n_tokens for row in actual_rows[:-1])]
    ).tolist()
    assert_same_rows(
        shards.tokens(len(ids) - 2_500, len(ids) + 9), list(enumerate(ids))[-2_500:]
    )
    assert_same_rows(
        shards.counts([2, 13, 50_000]),
        [(token, ids.count(token)) for token in (2, 13, 50_000)],
    )
    assert_same_rows(
        shards.occurrences(2),
        [
            (doc_id, position)
            for position, (doc_id, token) in enumerate(expected)
            if token == 2
        ],
    )

    files = list(Path(output).glob("*.parquet"))
    assert len(files) > 8 and {pq.read_metadata(file).num_rows for file in files} == {1}
    assert max(file.stat().st_size for file in files) < 1.5 * max(
        row.n_tokens for row in actual_rows
    )


def test_sample_corpus_checksums_match_reference(spark, encode, small_sample):
    expected, start = [], 0
    for row in collect_sorted_by_id(
        spark.read.parquet(f"{small_sample}/documents.parquet")
    ):
        ids = np.array([*encode(row.text), 2], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert_same_rows(token_checksums(spark, small_sample), expected)


def test_empty_input_produces_no_shards(spark, tokenizer_file):
    assert (
        write_checked_tokens(
            make_documents_from_texts(spark, []), tokenizer_file=tokenizer_file
        ).collect()
        == []
    )
