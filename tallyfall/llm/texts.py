"""Utilities for processing texts inside Spark tasks as flat NumPy arrays of bytes and word hashes.

Tasks process each batch in slices, so memory usage scales with the slice size or the longest text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfall.llm.workers import ship_library

# Words are delimited by ASCII whitespace. Spark uses the regex and NumPy uses the equivalent byte lookup table.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_BYTES = ~np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))

# Alphanumeric and non-ASCII bytes, for extracting words without surrounding punctuation.
BARE_WORD_BYTES = np.array([code > 127 or chr(code).isalnum() for code in range(256)])

_SLICE_BYTES = 1 << 19
_SLICE_ROWS = 1024
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in one flat array: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def reduce(self, ufunc: np.ufunc, operands: np.ndarray, dtype=None) -> np.ndarray:
        """Reduce ``operands``, which is aligned with ``values``, to one result per row. Empty rows yield 0."""
        result = np.zeros(len(self), dtype or operands.dtype)
        non_empty = np.flatnonzero(self.sizes)
        result[non_empty] = ufunc.reduceat(
            operands, self.bounds[non_empty], dtype=dtype
        )
        return result

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by ``mask`` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter each row to the values selected by ``mask``."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def distinct(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = Ragged(self.values.copy(), self.bounds)
        for index in range(len(self)):
            sorted_rows.row(index).sort()
        is_first = np.ones(len(sorted_rows.values), bool)
        is_first[1:] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.bounds[:-1][self.sizes > 0]] = True
        return sorted_rows.where(is_first)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def find_sorted_positions(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a deterministic pseudorandom permutation of the 64-bit integers."""
    mixed = values.astype(np.uint64) + _GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(31))


def text_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of each text's UTF-8 bytes. ``texts`` must not contain nulls."""
    _, offsets, data = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(offsets, offset_dtype)[
        texts.offset : texts.offset + len(texts) + 1
    ].astype(np.int64)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def text_slices(
    texts: pa.Array, max_bytes: int = _SLICE_BYTES, max_rows: int = _SLICE_ROWS
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, treating null as empty. A text over ``max_bytes`` gets its own slice."""
    texts = texts.fill_null("") if texts.null_count else texts
    bounds = text_bytes(texts).bounds
    start = 0
    while start < len(texts):
        rows_within_limit = (
            int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1 - start
        )
        n_rows = min(max(rows_within_limit, 1), max_rows)
        yield texts.slice(start, n_rows)
        start += n_rows


def map_texts(
    text: Column | str, function: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``function`` to the ``text_slices`` of each batch in an Arrow UDF, returning one result per text.

    Invalid UTF-8 bytes are read as replacement characters.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(text_slice) for text_slice in text_slices(texts)]
        )

    ship_library()
    return F.arrow_udf(process_batch, result_type)(F.make_valid_utf8(text))


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as start offsets into ``data`` (grouped by text) and byte lengths."""

    data: np.ndarray
    starts: Ragged
    lengths: np.ndarray

    @classmethod
    def split(cls, texts: Ragged, word_bytes: np.ndarray = WORD_BYTES) -> "Words":
        """Split texts into contiguous runs of ``word_bytes``, lowercasing ASCII letters."""
        lowered = texts.values.tobytes().lower()
        in_word = np.frombuffer(lowered.translate(word_bytes.tobytes()), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            np.frombuffer(lowered, np.uint8),
            Ragged(starts, np.searchsorted(starts, texts.bounds)),
            ends - starts,
        )

    def hashes(self, prefix: int | None = None) -> Ragged:
        """Return a 64-bit hash of each word, or of its first ``prefix`` bytes. Words are read in 8-byte chunks."""
        starts = self.starts.values
        lengths = np.minimum(self.lengths, prefix) if prefix else self.lengths
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        head = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = splitmix64(head + lengths.astype(np.uint64) * _GOLDEN_GAMMA)

        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        offsets = Ragged.of_sizes(
            8 * concat_ranges(np.ones_like(n_tail_chunks), n_tail_chunks), n_tail_chunks
        )
        word = long_words[offsets.owners]
        tail = (
            chunks[starts[word] + offsets.values]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word] - offsets.values, 8)]
        )
        hashes[long_words] += offsets.reduce(
            np.add, splitmix64(tail ^ splitmix64(offsets.values))
        )
        return Ragged(hashes, self.starts.bounds)


def shingles(words: Ragged, width: int) -> Ragged:
    """Return a 64-bit hash of each window of ``width`` word hashes.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    padded_sizes = words.sizes + width - 1
    row_starts = np.cumsum(padded_sizes) - padded_sizes
    padded = np.zeros(padded_sizes.sum() + width, np.uint64)
    padded[concat_ranges(row_starts, words.sizes)] = words.values
    combined = np.zeros(padded_sizes.sum(), np.uint64)
    for offset, factor in enumerate(splitmix64(np.arange(width)) | np.uint64(1)):
        combined += padded[offset : offset + len(combined)] * factor
    counts = np.maximum(words.sizes - width + 1, words.sizes > 0)
    return Ragged.of_sizes(
        splitmix64(combined[concat_ranges(row_starts, counts)]), counts
    )


def shingle_sets(
    texts: pa.Array, width: int, word_bytes: np.ndarray = WORD_BYTES
) -> Ragged:
    """Return the sorted, distinct shingles of each text."""
    return shingles(
        Words.split(text_bytes(texts), word_bytes).hashes(), width
    ).distinct()


def intersection_size(first: np.ndarray, second: np.ndarray) -> int:
    """Return the size of the intersection of two sorted sets."""
    return int(np.count_nonzero(find_sorted_positions(second, first) >= 0))


def rows_as_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as one binary value, which is much cheaper for Spark to transfer than an array."""
    row_bytes = matrix.shape[1] * matrix.itemsize
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * row_bytes
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def binary_as_rows(values: list[bytes], dtype, width: int) -> np.ndarray:
    """Deserialize the output of ``rows_as_binary`` into a matrix."""
    return np.frombuffer(b"".join(values), dtype).reshape(len(values), width)
