"""A k-nearest-neighbours quality classifier over latent semantic analysis (LSA) embeddings."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfall.llm.frames import labelled_sample
from tallyfall.llm.texts import (
    Ragged,
    Words,
    binary_as_rows,
    map_texts,
    rows_as_binary,
    shingles,
    text_bytes,
)

# A word's shape is a bitmask of the byte classes it contains.
_BYTE_CLASSES = (
    bytes(range(ord("a"), ord("z") + 1)),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_CLASS_BITS = bytes(
    sum(1 << bit for bit, chars in enumerate(_BYTE_CLASSES) if code in chars)
    for code in range(256)
)

_WORD_TERMS = 512
_SHAPE_TERMS = 1 << len(_BYTE_CLASSES)
_LENGTH_TERMS = 24
_REPEAT_TERMS = 2
_SIZE_TERMS = 8
_TERMS = _WORD_TERMS + _SHAPE_TERMS + _LENGTH_TERMS + _REPEAT_TERMS + _SIZE_TERMS

_BLOCK_ROWS = 128
_TIE_TOLERANCE = 1e-6


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's relative term frequencies.

    The features are hashed words, word shapes, word lengths, distinct and repeated word trigrams, and the order of
    magnitude of the text's length. The vector therefore reflects a text's form as much as its topic.
    """
    raw_bytes = text_bytes(texts)
    words = Words.split(raw_bytes)
    hashes = words.hashes()
    text_idx = hashes.owners
    word_counts = hashes.sizes
    classes = np.frombuffer(raw_bytes.values.tobytes().translate(_CLASS_BITS), np.uint8)
    shapes = Ragged(classes, np.append(words.starts.values, len(classes))).reduce(
        np.bitwise_or, classes
    )

    def compute_frequencies(terms: np.ndarray, n_terms: int) -> np.ndarray:
        counts = np.bincount(
            text_idx * n_terms + terms, minlength=len(texts) * n_terms
        ).reshape(len(texts), n_terms)
        return counts / np.maximum(word_counts, 1)[:, None]

    trigrams = shingles(hashes, 3)
    n_distinct = trigrams.distinct().sizes
    feature_blocks = [
        compute_frequencies(
            hashes.values.view(np.int64) & (_WORD_TERMS - 1), _WORD_TERMS
        ),
        compute_frequencies(shapes, _SHAPE_TERMS),
        compute_frequencies(
            np.minimum(words.lengths, _LENGTH_TERMS) - 1, _LENGTH_TERMS
        ),
        np.column_stack([n_distinct, trigrams.sizes - n_distinct])
        / np.maximum(trigrams.sizes, 1)[:, None],
        np.eye(_SIZE_TERMS)[
            np.minimum(np.log2(word_counts + 1).astype(int), _SIZE_TERMS - 1)
        ]
        / _SIZE_TERMS,
    ]
    return np.sqrt(np.hstack(feature_blocks), dtype=np.float32)


@dataclass(frozen=True)
class NeighbourClassifier:
    """Holds the labelled documents as unit vectors, and the ``projection`` from term frequencies to that space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_rows: int = 8192,
        dimensions: int = 64,
        neighbours: int = 9,
        sharpness: float = 16.0,
    ) -> "NeighbourClassifier":
        """Fit on at most ``max_rows`` labelled documents, which limits how much data is collected and broadcast.

        The embedding space is spanned by the leading singular vectors of their TF-IDF matrix. Each neighbour's vote
        is weighted by its cosine similarity raised to the power ``sharpness``.
        """
        features = map_texts(
            "text", lambda texts: rows_as_binary(term_frequencies(texts)), "binary"
        )
        rows = sorted(
            labelled_sample(docs, labels, label, max_rows)
            .select("doc_id", "label", features)
            .collect()
        )
        frequencies = binary_as_rows([row[2] for row in rows], np.float32, _TERMS)
        idf = 1 + np.log(
            (1 + len(rows)) / (1 + np.count_nonzero(frequencies, axis=0)),
            dtype=np.float32,
        )
        tfidf = _l2_normalize_rows(frequencies * idf)
        _, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(float))
        projection = (
            idf[:, None] * eigenvectors[:, ::-1][:, : min(dimensions, len(rows))]
        ).astype(np.float32)
        is_positive = np.array([row.label == 1 for row in rows], bool)
        return cls(
            projection,
            _l2_normalize_rows(frequencies @ projection),
            is_positive,
            neighbours,
            sharpness,
        )

    def apply(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace ``output_col`` with the weighted fraction of label 1 among each ``text``'s neighbours.

        Documents tied with the k-th neighbour also vote. Null text is treated as empty. If no labelled document has
        positive similarity, the score is the smoothed prior of label 1, which is 0.5 for an empty training set.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        return docs.withColumn(
            output_col,
            map_texts(
                "text", lambda texts: pa.array(model.value.scores(texts)), "double"
            ),
        )

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return the L2-normalized embedding of each text."""
        return _l2_normalize_rows(term_frequencies(texts) @ self.projection)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score texts one block at a time, using exact cosine similarity to every labelled document."""
        scores = np.full(len(texts), (self.labels.sum() + 1) / (len(self.labels) + 2))
        if not len(self.labels):
            return scores
        kth = max(len(self.labels) - self.neighbours, 0)
        vectors = self.embed(texts)
        for start in range(0, len(texts), _BLOCK_ROWS):
            cosines = vectors[start : start + _BLOCK_ROWS] @ self.vectors.T
            cutoff = np.maximum(
                np.partition(cosines, kth, axis=1)[:, kth] - _TIE_TOLERANCE,
                _TIE_TOLERANCE,
            )
            row, neighbour = np.divmod(
                np.flatnonzero(cosines >= cutoff[:, None]), len(self.labels)
            )
            weights = cosines[row, neighbour].astype(float) ** self.sharpness
            total, positive = (
                np.bincount(row, w, len(cosines))
                for w in (weights, weights * self.labels[neighbour])
            )
            np.divide(
                positive,
                total,
                out=scores[start : start + _BLOCK_ROWS],
                where=total > 0,
            )
        return scores


def _l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.float32(1e-12)
    )
