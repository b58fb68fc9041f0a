"""A weighted lexicon of words and stems, learned from document-level labels."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfall.llm.texts import (
    BARE_WORD_BYTES,
    Ragged,
    Words,
    map_texts,
    find_sorted_positions,
    text_bytes,
)

# Stem lengths in bytes. A word's terms are the word itself and each of these prefixes that is shorter than it.
STEM_BYTES = (5, 7)

# Character substitutions commonly used to evade word filters.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@", b"oieasta")

# A candidate term needs this minimum count in positive documents and this minimum lift over negative ones.
_MIN_COUNT = 2
_MIN_LIFT = 6

_REWEIGHT_ITERATIONS = 4
_MIN_WEIGHT = 0.005
_FILTER_SLOTS = 1 << 18


def normalize_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase words, stripping punctuation and decoding leetspeak."""
    raw = text_bytes(pc.utf8_lower(texts))
    decoded = np.frombuffer(raw.values.tobytes().translate(_LEETSPEAK_TABLE), np.uint8)
    return Words.split(Ragged(decoded, raw.bounds), BARE_WORD_BYTES)


def _term_hashes_by_kind(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield term hashes and a mask of the words long enough to have that term, for full words and each stem length."""
    for stem_length in (0, *STEM_BYTES):
        yield words.hashes(stem_length).values.view(
            np.int64
        ), words.lengths > stem_length


def _document_terms(texts: pa.Array) -> Ragged:
    """Return the terms of each text's deduplicated words, so a stem counts once per distinct word form."""
    words = normalize_words(texts)
    terms, present = map(
        np.column_stack, zip(*_term_hashes_by_kind(words), strict=True)
    )
    is_first = np.zeros(len(terms), bool)
    is_first[np.unique(terms[:, 0] + words.starts.owners, return_index=True)[1]] = True
    return Ragged(terms.ravel(), words.starts.bounds * terms.shape[1]).where(
        (present & is_first[:, None]).ravel()
    )


@dataclass(frozen=True)
class Lexicon:
    """Sorted term hashes, each weighted by its typical share of the credit for a positive document."""

    terms: np.ndarray
    weights: np.ndarray

    def weigh(self, words: Words) -> np.ndarray:
        """Return the sum of term weights for each word."""
        prefilter = np.zeros(_FILTER_SLOTS, bool)
        prefilter[self.terms & (_FILTER_SLOTS - 1)] = True
        totals = np.zeros(len(words.lengths))
        for hashes, present in _term_hashes_by_kind(words):
            word_idx = np.flatnonzero(prefilter[hashes & (_FILTER_SLOTS - 1)] & present)
            term_idx = find_sorted_positions(self.terms, hashes[word_idx])
            totals[word_idx[term_idx >= 0]] += self.weights[term_idx[term_idx >= 0]]
        return totals


def learn_lexicons(
    sample: DataFrame, folds: int, max_terms: int
) -> tuple[Lexicon, list[Lexicon]]:
    """Fit a lexicon on a bounded sample of ``doc_id, text, marked, fold``, plus one with each fold held out.

    ``marked`` is true for positive documents. Terms are counted in Spark; only the top ``max_terms`` candidates
    and their per-document occurrences are collected to the driver.
    """
    num_positive, num_negative = sample.agg(
        F.count_if("marked"), F.count_if(~F.col("marked"))
    ).first()
    term_hashes = map_texts(
        "text", lambda texts: _document_terms(texts).to_arrow(), "array<bigint>"
    )
    pos_count = F.col("inside")
    neg_count = F.col("outside")
    candidates = (
        sample.select("marked", F.explode(term_hashes).alias("term"))
        .groupBy("term")
        .agg(
            F.count_if("marked").alias("inside"),
            F.count_if(~F.col("marked")).alias("outside"),
        )
        .where(_is_candidate_term(pos_count, neg_count, num_positive, num_negative))
        .orderBy(F.desc(pos_count * pos_count / (pos_count + neg_count)), "term")
        .limit(max_terms)
    )
    terms = np.array(sorted(row.term for row in candidates.collect()), np.int64)

    def encode_terms(texts: pa.Array) -> pa.Array:
        hashes = _document_terms(texts)
        term_idx = find_sorted_positions(terms, hashes.values).astype(np.int32)
        return Ragged(term_idx, hashes.bounds).where(term_idx >= 0).to_arrow()

    encoded = sample.select(
        "doc_id",
        "marked",
        "fold",
        map_texts("text", encode_terms, "array<int>").alias("held"),
    )
    table = encoded.toArrow().sort_by(
        [("doc_id", "ascending"), ("marked", "ascending")]
    )
    term_lists = table["held"].combine_chunks()
    doc_terms = Ragged.of_sizes(
        term_lists.flatten().to_numpy(), term_lists.value_lengths().to_numpy()
    )
    labels = table["marked"].to_numpy()
    fold = table["fold"].to_numpy()
    full, *per_fold = (
        _fit_term_weights(terms, doc_terms, labels, fold != held_out)
        for held_out in range(-1, folds)
    )
    return full, per_fold


def _is_candidate_term(pos_count, neg_count, num_positive: int, num_negative: int):
    return (pos_count >= _MIN_COUNT) & (
        pos_count * num_negative >= _MIN_LIFT * neg_count * num_positive
    )


def _fit_term_weights(
    terms: np.ndarray, doc_terms: Ragged, labels: np.ndarray, is_train: np.ndarray
) -> Lexicon:
    """Iteratively reweight terms by splitting one unit of credit per positive document in proportion to weight.

    Terms that explain many documents dominate, while benign words from a heavily duplicated document decay.
    """
    row_idx = doc_terms.owners
    pos_mask = (is_train & labels)[row_idx]
    neg_mask = (is_train & ~labels)[row_idx]
    pos_count, neg_count = (
        np.bincount(doc_terms.values[mask], minlength=len(terms))
        for mask in (pos_mask, neg_mask)
    )
    normalizer = pos_count + _MIN_LIFT * neg_count + 2
    weights = (
        _is_candidate_term(
            pos_count, neg_count, (is_train & labels).sum(), (is_train & ~labels).sum()
        )
        * (pos_count / normalizer) ** 2
    )
    doc_idx = row_idx[pos_mask]
    term_idx = doc_terms.values[pos_mask]
    for _ in range(_REWEIGHT_ITERATIONS):
        doc_totals = (
            np.bincount(doc_idx, weights[term_idx], len(doc_terms)) + _MIN_WEIGHT
        )
        weights = (
            np.bincount(term_idx, weights[term_idx] / doc_totals[doc_idx], len(terms))
            / normalizer
        )
    return Lexicon(terms[weights >= _MIN_WEIGHT], weights[weights >= _MIN_WEIGHT])
