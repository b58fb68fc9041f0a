"""MinHash signatures, LSH band keys and odd sketches for shingle sets.

Odd sketches follow Mitzenmacher, Pagh and Pham, "Efficient estimation for high similarities using odd
sketches" (2014).
"""

import math

import numpy as np

from tallyfall.llm.texts import Ragged, splitmix64

SKETCH_BITS = 1024
SKETCH_WORDS = SKETCH_BITS // 64

_BITS_PER_ELEMENT = 8
_WORDS_PER_BATCH = 1 << 18


def minhash_samples(sets: Ragged, num_samples: int) -> np.ndarray:
    """Return each set's MinHash signature: its minimum under ``num_samples`` fixed permutations, as 64-bit keys.

    Two sets collide on a sample with probability equal to their Jaccard similarity. Keys are salted by column
    index, so different permutations can share one lookup table. Empty sets only collide with each other.
    """
    minima = np.zeros((num_samples, len(sets)), np.uint32)
    non_empty = np.flatnonzero(sets.sizes)
    starts = sets.bounds[non_empty]
    elements = sets.values.astype(np.uint32)
    permuted = np.empty_like(elements)
    for row, factor in zip(
        minima,
        splitmix64(np.arange(num_samples)).astype(np.uint32) | np.uint32(1),
        strict=True,
    ):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(elements, factor, out=permuted), starts
        )
    return splitmix64(
        np.ascontiguousarray(minima.T)
        + (np.arange(num_samples, dtype=np.uint64) << np.uint64(32))
    )


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Return one LSH key per band of ``rows`` samples. Two sets share a key if the whole band matches."""
    return (
        signatures[:, : bands * rows]
        .reshape(len(signatures), bands, rows)
        .sum(axis=2)
        .view(np.int64)
    )


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Build parity bitmaps in which each sample flips one bit, so samples shared by two sets cancel under XOR."""
    bits = (signatures % np.uint64(SKETCH_BITS)).astype(
        np.int64
    ) + SKETCH_BITS * np.arange(len(signatures))[:, None]
    parity = (
        np.bincount(bits.ravel(), minlength=SKETCH_BITS * len(signatures)) & 1
    ).astype(np.uint8)
    return np.packbits(parity).view(np.uint64).reshape(len(signatures), SKETCH_WORDS)


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between the ``left`` and ``right`` sketches."""
    return np.bitwise_count(left[:, None, :] ^ right).sum(axis=2, dtype=np.uint16)


def estimated_similarity(distances: np.ndarray, num_samples: int) -> np.ndarray:
    """Estimate Jaccard similarity from sketch Hamming distances. The estimate is 0 if at least half the bits differ."""
    parity_bias = np.maximum(
        1 - 2 * distances.astype(float) / SKETCH_BITS, np.finfo(float).tiny
    )
    return np.maximum(1 + SKETCH_BITS / (4 * num_samples) * np.log(parity_bias), 0)


def similarity_stddev(similarity: float, num_samples: int) -> float:
    """Return the standard deviation of ``estimated_similarity``, combining MinHash and odd sketch variance."""
    flips = 2 * num_samples * (1 - similarity)
    decay = math.exp(-4 * flips / SKETCH_BITS)
    sketch_variance = (
        max(SKETCH_BITS / 4 * (1 - decay) - flips * decay, 0)
        / decay
        / (2 * num_samples) ** 2
    )
    return math.sqrt(similarity * (1 - similarity) / num_samples + sketch_variance)


def whole_set_sketches(sets: Ragged) -> Ragged:
    """Build odd sketches in which each set element flips one bit. Length scales with set size in powers of two."""
    num_words = 2 ** np.ceil(
        np.log2(np.maximum(sets.sizes * _BITS_PER_ELEMENT / 64, 1))
    ).astype(np.int64)
    set_idx = sets.owners
    bits = 64 * (np.cumsum(num_words) - num_words)[set_idx] + (
        sets.values.view(np.int64) & (64 * num_words - 1)[set_idx]
    )
    parity = np.zeros(num_words.sum(), np.uint64)
    np.bitwise_xor.at(parity, bits >> 6, np.uint64(1) << (bits & 63).astype(np.uint64))
    return Ragged.of_sizes(parity, num_words)


def symmetric_difference_lower_bounds(
    sketches: list[bytes], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a guaranteed lower bound on the symmetric difference size for each pair of ``whole_set_sketches``.

    Shared elements cancel, and each remaining one flips a single bit. The longer sketch is XOR-folded to the shorter.
    """
    num_words = np.array([len(sketch) // 8 for sketch in sketches])
    widths = np.minimum(num_words[left], num_words[right])
    bounds = np.zeros(len(left), np.int64)
    for width in np.unique(widths):
        pairs = np.flatnonzero(widths == width)
        sketch_ids, inverse = np.unique(
            [left[pairs], right[pairs]], return_inverse=True
        )
        reshaped = (
            np.frombuffer(sketches[sketch_id], np.uint64).reshape(-1, width)
            for sketch_id in sketch_ids
        )
        folded = np.array([np.bitwise_xor.reduce(segments) for segments in reshaped])
        for batch in np.array_split(
            np.arange(len(pairs)), 1 + len(pairs) * width // _WORDS_PER_BATCH
        ):
            bounds[pairs[batch]] = np.bitwise_count(
                folded[inverse[0, batch]] ^ folded[inverse[1, batch]]
            ).sum(axis=1)
    return bounds
