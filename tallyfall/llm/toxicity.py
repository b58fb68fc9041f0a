"""Toxicity classification using calibrated gradient-boosted trees on dense document-level features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfall.llm.boosting import CalibratedTrees
from tallyfall.llm.frames import labelled_sample, unique_column_name
from tallyfall.llm.lexicon import Lexicon, learn_lexicons, normalize_words
from tallyfall.llm.texts import (
    Ragged,
    binary_as_rows,
    map_texts,
    rows_as_binary,
    text_bytes,
)
from tallyfall.operators.joins import union_all
from tallyfall.sources.scratch import materialized

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu toi ton tes vous votre tú tus usted"

FEATURES = (
    "strong_density",
    "weak_density",
    "weight_density",
    "strong_hits",
    "highest_weight",
    "densest_passage",
    "hits_near_second_person",
    "second_person_density",
    "capital_share",
    "exclamation_share",
    "punctuation_share",
    "masked_letter_rate",
    "stretched_letter_rate",
    "spaced_letter_rate",
    "words",
)

_STRONG_WEIGHT = 0.05
_PASSAGE_WORDS = 64
_NEAR_WORDS = 5
_FOLDS = 4

_LOWER, _UPPER, _EXCLAMATION, _PUNCTUATION, _MASK = (1 << bit for bit in range(5))
_BYTE_KINDS = bytes(
    _LOWER * char.islower()
    | _UPPER * char.isupper()
    | _EXCLAMATION * (char in "!?")
    | _PUNCTUATION * (char.isprintable() and not char.isalnum() and char != " ")
    | _MASK * (char in "0123456789@$*#!")
    for char in map(chr, range(128))
).ljust(256, b"\0")


def dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Compute the ``FEATURES`` of each text. All features are 0 for empty text."""
    words = normalize_words(texts)
    hashes = words.hashes()
    per_word = 1 / np.maximum(hashes.sizes, 1)
    weights = lexicon.weigh(words)
    strong_hits = hashes.count(weights >= _STRONG_WEIGHT)

    # Leave a gap in word positions between texts so that no window spans two of them.
    positions = Ragged(
        np.arange(len(weights)) + _PASSAGE_WORDS * hashes.owners, hashes.bounds
    )
    hits = positions.where(weights > 0)
    hit_weights = weights[weights > 0]
    prefix_sums = np.concatenate([[0], np.cumsum(hit_weights)])
    passage_weights = (
        prefix_sums[np.searchsorted(hits.values, hits.values + _PASSAGE_WORDS)]
        - prefix_sums[:-1]
    )
    pronouns = positions.where(
        np.isin(
            hashes.values, normalize_words(pa.array([SECOND_PERSON])).hashes().values
        )
    )
    window_starts = np.searchsorted(pronouns.values, hits.values - _NEAR_WORDS)
    window_ends = np.searchsorted(pronouns.values, hits.values + _NEAR_WORDS, "right")

    raw = text_bytes(texts)
    flags = np.frombuffer(raw.values.tobytes().translate(_BYTE_KINDS), np.uint8)
    is_letter = flags & (_LOWER | _UPPER) > 0
    per_byte = 1 / np.maximum(raw.sizes, 1)
    is_repeat = is_letter & (raw.values == np.roll(raw.values, 1))
    is_single_char = words.lengths == 1
    features = {
        "strong_density": strong_hits * per_word,
        "weak_density": hits.sizes * per_word,
        "weight_density": hits.reduce(np.add, hit_weights) * per_word,
        "strong_hits": strong_hits,
        "highest_weight": hits.reduce(np.maximum, hit_weights),
        "densest_passage": hits.reduce(np.maximum, passage_weights).round(6),
        "hits_near_second_person": hits.count(window_ends > window_starts),
        "second_person_density": pronouns.sizes * per_word,
        "capital_share": raw.count(flags & _UPPER > 0) * per_byte,
        "exclamation_share": raw.count(flags & _EXCLAMATION > 0) * per_byte,
        "punctuation_share": raw.count(flags & _PUNCTUATION > 0) * per_byte,
        "masked_letter_rate": _count_triples(
            raw, is_letter, flags & _MASK > 0, is_letter
        )
        * per_word,
        "stretched_letter_rate": _count_triples(raw, is_letter, is_repeat, is_repeat)
        * per_word,
        "spaced_letter_rate": _count_triples(
            hashes, is_single_char, is_single_char, is_single_char
        )
        * per_word,
        "words": hashes.sizes,
    }
    return np.column_stack([features[name] for name in FEATURES]).astype(float)


def _count_triples(
    rows: Ragged,
    first_mask: np.ndarray,
    second_mask: np.ndarray,
    third_mask: np.ndarray,
) -> np.ndarray:
    """Count, per row, the triples of consecutive values that match the three masks in order."""
    starts = np.flatnonzero(first_mask[:-2] & second_mask[1:-1] & third_mask[2:])
    row_indices = np.searchsorted(rows.bounds, starts, "right") - 1
    return np.bincount(
        row_indices[starts + 2 < rows.bounds[row_indices + 1]], minlength=len(rows)
    )


@dataclass(frozen=True)
class ToxicityClassifier:
    """A learned lexicon and the trees trained on its features. ``trees`` is None if there was no labelled data."""

    lexicon: Lexicon
    trees: CalibratedTrees | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        max_rows: int = 16_000,
        max_terms: int = 8_000,
        n_trees: int = 40,
        depth: int = 3,
    ) -> "ToxicityClassifier":
        """Fit on at most ``max_rows`` labelled documents; label 1 means toxic.

        The lexicon is learned from the same sample, so it covers abusive terms in the sample's languages. The trees
        are trained on features from out-of-fold lexicons to match inference on unseen text. Duplicate texts are
        assigned to the same fold.
        """
        sample = labelled_sample(docs, labels, label_col, max_rows).select(
            "doc_id",
            "text",
            (F.col("label") == 1).alias("marked"),
            F.pmod(F.xxhash64("text"), _FOLDS).alias("fold"),
        )
        with materialized(docs.sparkSession, sample) as sample:
            lexicon, oof_lexicons = learn_lexicons(sample, _FOLDS, max_terms)

            def featurize_fold(fold: int) -> DataFrame:
                oof_lexicon = oof_lexicons[fold]
                features = map_texts(
                    "text",
                    lambda texts: rows_as_binary(dense_features(texts, oof_lexicon)),
                    "binary",
                )
                fold_docs = sample.where(F.col("fold") == fold)
                return fold_docs.select(
                    "doc_id", "marked", "fold", features.alias("features")
                )

            rows = sorted(union_all(map(featurize_fold, range(_FOLDS))).collect())
        if not rows:
            return cls(lexicon, None)
        _, is_toxic, folds, features = zip(*rows, strict=True)
        matrix = binary_as_rows(features, float, len(FEATURES))
        return cls(
            lexicon,
            CalibratedTrees.fit(
                matrix, np.array(is_toxic), np.array(folds), n_trees, depth
            ),
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return (
            self.trees.probabilities(dense_features(texts, self.lexicon))
            if self.trees
            else np.zeros(len(texts))
        )

    def apply(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace ``output_col`` with the probability that ``text`` is toxic.

        Null text is treated as empty, and identical texts get the same score. All scores are 0 if the classifier
        was fitted without labelled data.
        """
        return docs.withColumn(
            output_col,
            map_texts("text", lambda texts: pa.array(self.scores(texts)), "double"),
        )

    def remove(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter out toxic documents, returning the rows that score below ``threshold`` unchanged."""
        score_col = unique_column_name(docs, "score")
        return (
            self.apply(docs, score_col)
            .where(F.col(score_col) < threshold)
            .drop(score_col)
        )
