"""Wavelet matrix (Claude, Navarro and Ordonez, 2015): a sequence stored as bit planes and queried without decoding."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Number of 64-bit words per block. The rank directory stores one count per block.
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)

# Codes are partitioned in chunks of this size so that the indices fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of token ids, each encoded as its index in ``alphabet``.

    Plane 0 holds the most significant bit of every code. Each later plane holds the next bit, after stably partitioning
    the codes by the previous plane's bit, zeros first. ``ranks`` counts a plane's set bits before each block.
    The alphabet is sorted by descending frequency, which keeps the upper planes sparse and easy to compress.
    """

    length: int
    alphabet: np.ndarray
    planes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        counts = np.zeros(ids.max(initial=0) + 1, np.int64)
        np.add.at(counts, ids, 1)
        alphabet = np.argsort(-counts, kind="stable")[
            : np.count_nonzero(counts)
        ].astype("<u4")
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes = id_to_code[ids]

        n_levels, n_blocks = _shape(len(ids), len(alphabet))
        planes = np.zeros((n_levels, n_blocks, _BLOCK_WORDS), "<u8")
        for level, plane in enumerate(planes):
            is_set = codes & (1 << n_levels - 1 - level) != 0
            packed = np.packbits(is_set, bitorder="little")
            plane.reshape(-1).view(np.uint8)[: len(packed)] = packed
            codes = np.concatenate(
                [
                    codes[chunk].take(indices)
                    for chunk, indices in _stable_partition_by_bit(is_set)
                ]
            )
        ranks = np.pad(
            np.bitwise_count(planes).sum(axis=2).cumsum(axis=1), ((0, 0), (1, 0))
        )
        return cls(len(ids), alphabet, planes, ranks.astype("<u4"))

    @classmethod
    def from_bytes(
        cls, length: int, alphabet: bytes, planes: bytes, ranks: bytes
    ) -> "WaveletMatrix":
        """Deserialize a matrix from the little-endian bytes of its three arrays."""
        ids = np.frombuffer(alphabet, "<u4")
        n_levels, n_blocks = _shape(length, len(ids))
        bits = np.frombuffer(planes, "<u8").reshape(n_levels, n_blocks, _BLOCK_WORDS)
        return cls(
            length,
            ids,
            bits,
            np.frombuffer(ranks, "<u4").reshape(n_levels, n_blocks + 1),
        )

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting each stable partition, starting from the last plane."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for bit, plane in enumerate(self.planes[::-1]):
            is_set = np.unpackbits(
                plane.view(np.uint8), count=self.length, bitorder="little"
            ).view(bool)
            partitioned, codes = codes, np.empty_like(codes)
            partitioned[self.length - np.count_nonzero(is_set) :] |= 1 << bit
            for chunk, indices in _stable_partition_by_bit(is_set):
                codes[chunk][indices], partitioned = (
                    partitioned[: len(indices)],
                    partitioned[len(indices) :],
                )
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at ``positions``, which must be in bounds."""
        codes = np.zeros(len(positions), int)
        for level, plane in enumerate(self.planes):
            bits = (
                plane.reshape(-1).view(np.uint8)[positions >> 3] >> (positions & 7)
            ) & 1
            codes = 2 * codes + bits
            positions = self._descend(level, bits, positions)
        return self.alphabet[codes]

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of ``token`` in ``[start, stop)``."""
        _, range_start, range_stop = self._final_range(
            token, start, self.length if stop is None else stop
        )
        return range_stop - range_start

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        code, range_start, range_stop = self._final_range(token, 0, self.length)
        positions = np.arange(range_start, range_stop)
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            bit = code >> shift & 1
            positions = self._select(level, bit, positions - bit * self._zeros(level))
        return positions

    def _final_range(self, token: int, start: int, stop: int) -> tuple[int, int, int]:
        """Return a token's code and the range that its occurrences in ``[start, stop)`` map to after the last plane.

        The range is empty if the token is absent.
        """
        codes = np.flatnonzero(self.alphabet == token)
        if not len(codes):
            return 0, 0, 0
        bounds = np.clip([start, max(start, stop)], 0, self.length)
        for level in range(len(self.planes)):
            bounds = self._descend(
                level, codes[0] >> (len(self.planes) - 1 - level) & 1, bounds
            )
        return int(codes[0]), *bounds.tolist()

    def _zeros(self, level: int) -> int:
        return self.length - int(self.ranks[level, -1])

    def _descend(self, level: int, bits, positions: np.ndarray) -> np.ndarray:
        return self._rank(level, bits, positions) + bits * self._zeros(level)

    def _rank(self, level: int, bits, positions: np.ndarray) -> np.ndarray:
        """Count the bits equal to ``bits`` before each position in a plane."""
        block, offset = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BIT_MASKS[
            np.clip(offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        ]
        ones = self.ranks[level, block] + np.bitwise_count(
            self.planes[level, block] & masks
        ).sum(axis=1, dtype=int)
        return np.where(bits, ones, positions - ones)

    def _select(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Find the position of ``bit`` at each rank: look up its block in the rank directory, then binary search."""
        ones = self.ranks[level, :-1].astype(int)
        block_ranks = ones if bit else _BLOCK_BITS * np.arange(len(ones)) - ones
        positions = (np.searchsorted(block_ranks, ranks, "right") - 1) * _BLOCK_BITS
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self._rank(level, bit, positions + step) <= ranks)
        return positions


def _stable_partition_by_bit(is_set: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield (chunk slice, indices within the chunk) pairs that stably partition a plane's codes, zeros first."""
    for mask in (~is_set, is_set):
        for start in range(0, len(is_set) + 1, _CHUNK_SIZE):
            yield slice(start, start + _CHUNK_SIZE), np.flatnonzero(
                mask[start : start + _CHUNK_SIZE]
            )


def _shape(length: int, alphabet_size: int) -> tuple[int, int]:
    return max(alphabet_size - 1, 0).bit_length(), length // _BLOCK_BITS + 1
