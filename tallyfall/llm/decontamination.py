"""Benchmark contamination detection using size-partitioned MinHash containment search (Zhu, Nargesian, Pu and
Miller, "LSH Ensemble", 2016), with candidates verified against the full shingle sets.

MinHash estimates Jaccard similarity, and the similarity implied by a given containment decreases as the containing
set grows. Sets are therefore partitioned by size, and each partition's upper bound determines how many samples are
used to look up an item. Documents too large for any partition are split into equal-sized chunks. Recall does not
depend on how an item's shingles are distributed across the chunks.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfall.errors import ConfigurationError
from tallyfall.llm.frames import unique_column_name
from tallyfall.llm.minhash import minhash_samples
from tallyfall.llm.texts import (
    BARE_WORD_BYTES,
    Ragged,
    map_texts,
    concat_ranges,
    intersection_size,
    shingle_sets,
)
from tallyfall.operators.joins import union_all
from tallyfall.operators.ranking import with_running_totals
from tallyfall.sources.scratch import materialize, workspace

MATCHES = "array<struct<item_id: bigint, shared_shingles: bigint, containment: double>>"

_PARTITIONS = 4
_FILTER_SLOTS = 1 << 22

# Per-item index overhead of the MinHash samples, in equivalent bytes of text.
_ITEM_BYTES = 256


@dataclass(frozen=True)
class Decontamination:
    """Match documents containing at least a ``threshold`` fraction of an item's distinct ``width``-word shingles.

    Words are compared after stripping ASCII punctuation and lowercasing A-Z. An item shorter than ``width`` words
    only matches a document of exactly those words. Items and documents with no words, and items with a null ID,
    never match. Items are deduplicated. The false negative rate at the threshold is at most ``miss_rate``.

    The benchmark is broadcast in blocks of ``block_bytes``, plus at most one item. A single block needs only a scan
    of the corpus. Each additional block costs another scan, whose matches alone are materialized and joined back.
    """

    width: int = 5
    threshold: float = 0.5
    samples: int = 384
    miss_rate: float = 1e-5
    block_bytes: int = 8 << 20

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.threshold < 2 * self.least_similarity:
            raise ConfigurationError(
                "the threshold must lie in (0, 1], and a low one needs more samples"
            )

    @property
    def least_similarity(self) -> float:
        """The minimum Jaccard similarity detectable within ``miss_rate`` when all samples are used."""
        return -math.expm1(math.log(self.miss_rate) / self.samples)

    def with_matches(
        self, docs: DataFrame, benchmark: DataFrame, name: str = "matches"
    ) -> DataFrame:
        """Add or replace column ``name`` with the ``benchmark`` items found in each ``text`` (schema ``MATCHES``)."""
        blocks = self._blocks(benchmark)
        empty = F.array().cast(MATCHES)
        annotated = docs.withColumn(
            name, F.sort_array(self._matches(blocks[0])) if blocks else empty
        )
        if len(blocks) < 2:
            return annotated
        digest, extra = (
            unique_column_name(annotated, base_name)
            for base_name in ("digest", "further")
        )
        extra_matches = self._hits(docs, blocks[1:]).toDF(digest, extra)
        joined = annotated.join(extra_matches, _text_digest() == F.col(digest), "left")
        return joined.withColumn(
            name, F.sort_array(F.concat(name, F.coalesce(extra, empty)))
        ).drop(digest, extra)

    def remove(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows that match no benchmark item, unchanged."""
        matches_col = unique_column_name(docs, "matches")
        return (
            self.with_matches(docs, benchmark, matches_col)
            .where(F.size(matches_col) == 0)
            .drop(matches_col)
        )

    def _blocks(self, benchmark: DataFrame) -> list[DataFrame]:
        items = (
            benchmark.select(
                F.col("item_id").cast("long"), "text", F.lit(0).alias("all")
            )
            .dropna()
            .distinct()
        )
        cost = F.octet_length("text") + _ITEM_BYTES
        running_totals = with_running_totals(
            items, ["all"], ["item_id", "text"], {"cost": cost}
        )
        block = F.floor((F.col("running_cost") - cost) / self.block_bytes)
        assigned_items = materialize(
            running_totals.select("item_id", "text", block.alias("block"))
        )
        block_ids = sorted(
            row.block for row in assigned_items.select("block").distinct().collect()
        )
        return [
            assigned_items.where(F.col("block") == block_id) for block_id in block_ids
        ]

    def _hits(self, docs: DataFrame, blocks: list[DataFrame]) -> DataFrame:
        """Return ``digest`` and ``matches`` for each distinct matching text. A task loads one block at a time."""

        def search_block(block: DataFrame) -> DataFrame:
            matched = docs.select("text", self._matches(block).alias("matches")).where(
                F.size("matches") > 0
            )
            return matched.select(_text_digest().alias("digest"), "matches").distinct()

        with workspace(docs.sparkSession) as checkpoint:
            matches = union_all(checkpoint(search_block(block)) for block in blocks)
            return materialize(
                matches.groupBy("digest").agg(
                    F.flatten(F.collect_list("matches")).alias("matches")
                )
            )

    def _matches(self, block: DataFrame) -> Column:
        index = block.sparkSession.sparkContext.broadcast(
            _ItemIndex(self, block.toArrow())
        )
        return map_texts("text", lambda texts: index.value.search(texts), MATCHES)


class _ItemIndex:
    """Index over one block of items: their shingle sets and a sorted lookup table of their MinHash samples."""

    def __init__(self, config: Decontamination, items: pa.Table):
        self._width = config.width
        self._ids = items["item_id"].to_numpy()
        self._sets = shingle_sets(
            items["text"].combine_chunks(), self._width, BARE_WORD_BYTES
        )
        sizes = self._sets.sizes
        self._required = np.maximum(np.ceil(np.round(config.threshold * sizes, 9)), 1)

        # An item's sample collides with that of some chunk with probability at least required / (bound + size).
        chunk_size_limits = (self._required / config.least_similarity - sizes)[
            sizes > 0
        ]
        max_chunk_size = int(chunk_size_limits.min()) if len(chunk_size_limits) else 1
        self._bounds = np.unique(
            np.maximum(max_chunk_size >> np.arange(_PARTITIONS), 1)
        )
        similarity = np.minimum(self._required / (self._bounds[:, None] + sizes), 0.5)
        num_samples = np.ceil(
            math.log(config.miss_rate) / np.log1p(-similarity)
        ).astype(int)
        self._needed = np.minimum(num_samples, config.samples) * (sizes > 0)

        item, sample = np.nonzero(np.arange(config.samples) < self._needed[-1][:, None])
        keys = minhash_samples(self._sets, config.samples)[item, sample]
        order = np.argsort(keys)
        self._keys = keys[order]
        self._item = item[order].astype(np.int32)
        self._sample = sample[order].astype(np.int32)
        self._occupied = np.zeros(_FILTER_SLOTS, bool)
        self._occupied[_slots(keys)] = True

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return the items found in each text (schema ``MATCHES``)."""
        sets = shingle_sets(texts, self._width, BARE_WORD_BYTES)
        text, item = self._candidates(sets)
        shared = np.array(
            [
                intersection_size(self._sets.row(i), sets.row(t))
                for t, i in zip(text, item, strict=True)
            ],
            int,
        )
        is_match = shared >= self._required[item]
        text, item, shared = text[is_match], item[is_match], shared[is_match]
        matches = pa.StructArray.from_arrays(
            [self._ids[item], shared, shared / self._sets.sizes[item]],
            ["item_id", "shared_shingles", "containment"],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text, np.arange(len(sets) + 1)).astype(np.int32), matches
        )

    def _candidates(self, sets: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text, item) index pairs that collide on any sample required for their sizes."""
        counts = -(-sets.sizes // self._bounds[-1])
        text = np.repeat(np.arange(len(sets)), counts)
        starts = (
            sets.bounds[text]
            + concat_ranges(np.zeros_like(counts), counts)
            * sets.sizes[text]
            // counts[text]
        )
        sizes = np.diff(starts, append=len(sets.values))
        partitions = np.searchsorted(self._bounds, sizes)

        pairs = []
        for partition, num_samples in enumerate(self._needed):
            chunk_ids = np.flatnonzero(partitions == partition)
            chunks = Ragged.of_sizes(
                sets.values[concat_ranges(starts[chunk_ids], sizes[chunk_ids])],
                sizes[chunk_ids],
            )
            keys = minhash_samples(chunks, num_samples.max())
            chunk, sample = np.nonzero(self._occupied[_slots(keys)])
            lo, hi = (
                np.searchsorted(self._keys, keys[chunk, sample], side)
                for side in ("left", "right")
            )
            entries, chunk = concat_ranges(lo, hi - lo), np.repeat(chunk, hi - lo)
            item = self._item[entries]
            pairs.append(
                (text[chunk_ids[chunk]] * len(self._ids) + item)[
                    self._sample[entries] < num_samples[item]
                ]
            )
        return np.divmod(np.unique(np.concatenate(pairs)), len(self._ids))


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def _slots(keys: np.ndarray) -> np.ndarray:
    return keys.view(np.int64) & (_FILTER_SLOTS - 1)
