"""Language identification using a byte-level convolutional network over sliding windows of the full text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfall.llm.byte_network import FILTER_WIDTHS, ByteNetwork
from tallyfall.llm.frames import labelled_sample, unique_column_name
from tallyfall.llm.texts import (
    Ragged,
    binary_as_rows,
    map_texts,
    concat_ranges,
    rows_as_binary,
    text_bytes,
)

UNDETERMINED = "und"
WINDOW_BYTES = 128

# Use the minimum window overlap that lets each convolution filter see every byte n-gram.
_STRIDE = WINDOW_BYTES - max(FILTER_WIDTHS) + 1
_LETTER = r"\p{L}"
_LETTER_BYTES = bytes(code > 127 or chr(code).isalpha() for code in range(256))


def text_windows(texts: pa.Array) -> tuple[np.ndarray, Ragged]:
    """Return fixed-length, space-padded windows of the lowercased texts, and their letter byte counts grouped by text.

    Windows with no letter bytes carry no language signal and are dropped.
    """
    raw = text_bytes(pc.utf8_lower(texts))
    counts = -(-raw.sizes // _STRIDE)
    text_idx = np.repeat(np.arange(len(raw)), counts)
    starts = raw.bounds[text_idx] + _STRIDE * concat_ranges(
        np.zeros_like(counts), counts
    )
    windows = sliding_window_view(np.pad(raw.values, (0, WINDOW_BYTES)), WINDOW_BYTES)[
        starts
    ]
    windows[np.arange(WINDOW_BYTES) >= (raw.bounds[text_idx + 1] - starts)[:, None]] = (
        ord(" ")
    )
    letter_counts = (
        np.frombuffer(windows.tobytes().translate(_LETTER_BYTES), bool)
        .reshape(windows.shape)
        .sum(axis=1)
    )
    return windows[letter_counts > 0], Ragged.of_sizes(letter_counts, counts).where(
        letter_counts > 0
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier over the learned ``languages``. Without labelled training data it has no languages or network."""

    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        label: str = "lang",
        max_rows: int = 12_000,
        windows_per_text: int = 4,
        steps: int = 800,
    ) -> "LanguageIdentifier":
        """Train on a class-balanced sample of at most ``max_rows`` labelled documents that contain a letter.

        Only up to ``windows_per_text`` evenly spaced windows per document are collected to the driver.
        """

        def sample_windows(texts: pa.Array) -> pa.Array:
            windows, letter_counts = text_windows(texts)
            counts = np.minimum(letter_counts.sizes, windows_per_text)
            ordinals = Ragged.of_sizes(
                concat_ranges(np.zeros_like(counts), counts), counts
            )
            row = ordinals.owners
            idx = letter_counts.bounds[row] + (
                2 * ordinals.values + 1
            ) * letter_counts.sizes[row] // (2 * counts[row])
            return pa.ListArray.from_arrays(
                ordinals.bounds.astype(np.int32), rows_as_binary(windows[idx])
            )

        sample = labelled_sample(docs, docs, label, max_rows, balanced=True).where(
            F.col("text").rlike(_LETTER)
        )
        windows_df = sample.select(
            F.col("label").cast("string"),
            map_texts("text", sample_windows, "array<binary>"),
        )
        examples = sorted(
            (language, bytes(window))
            for language, sampled in windows_df.collect()
            for window in sampled
        )
        if not examples:
            return cls()
        languages, targets = np.unique(
            [language for language, _ in examples], return_inverse=True
        )
        windows = binary_as_rows(
            [window for _, window in examples], np.uint8, WINDOW_BYTES
        )
        return cls(
            tuple(languages.tolist()),
            ByteNetwork.train(windows, targets, len(languages), steps),
        )

    def apply(
        self, docs: DataFrame, language_col: str = "lang_pred", score_col: str = "score"
    ) -> DataFrame:
        """Add or replace two columns: the predicted language of each ``text`` and its probability.

        The probability is averaged over all windows, weighted by letter byte count. Ties go to the first language
        in code point order. The result is ``und`` with a score of 0 if the text is null or has no letters, or if
        no languages were learned.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        result_col = unique_column_name(docs, "identified")
        result = map_texts(
            "text",
            lambda texts: model.value.identify(texts),
            "struct<language: string, score: double>",
        )
        output_cols = {
            language_col: F.col(result_col)["language"],
            score_col: F.col(result_col)["score"],
        }
        return (
            docs.withColumn(result_col, result)
            .withColumns(output_cols)
            .drop(result_col)
        )

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Predict the ``language`` and ``score`` for a batch of texts."""
        votes = np.zeros((len(texts), 1 + len(self.languages)))
        if self.network:
            windows, weights = text_windows(texts)
            np.add.at(
                votes[:, 1:],
                weights.owners,
                self.network.probabilities(windows) * weights.values[:, None],
            )
            votes *= pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )[:, None]
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            votes.argmax(axis=1)
        )
        scores = votes.max(axis=1) / np.maximum(votes.sum(axis=1), np.finfo(float).tiny)
        return pa.StructArray.from_arrays([predictions, scores], ["language", "score"])
