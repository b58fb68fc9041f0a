"""Candidate pair generation for nodes that share a MinHash band, comparing odd sketches in tiles of bounded size.

``members`` has one row per node and shared bucket: ``id``, ``bucket``, the bucket's ``count``, and the node's
``sketch`` and ``bytes`` of text. Candidates are distinct rows of ``left``, ``right`` and their combined ``bytes``.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfall.llm import minhash
from tallyfall.llm.texts import binary_as_rows
from tallyfall.operators.joins import join_summary
from tallyfall.operators.ranking import top_k_per_group

# Number of nearest neighbours selected per node in each direction (lower ids and higher ids).
_NEAREST_NEIGHBOURS = 2

# A similarity estimate prunes a pair only if it is this many standard deviations below the threshold.
_DEVIATIONS = 4.5

_PAIRS_PER_BATCH = 1 << 16
_PAIRS_SCHEMA = "left bigint, right bigint, bytes bigint, estimate double"

# Selects row and column indices from a tile's similarity estimates, in which pruned pairs are 0.
_PairSelector = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SketchScreen:
    """Finds pairs that may meet ``threshold``, from sketches of ``samples`` values in blocks of ``block_size``."""

    threshold: Fraction
    samples: int
    block_size: int

    def nearest_pairs(self, members: DataFrame) -> DataFrame:
        """Pair each node with its nearest neighbours in the same block of a bucket, in linear time."""

        def generate_pairs(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from (
                _to_record_batch(*selected)
                for selected in self._chosen(batches, _nearest_in_both_directions)
            )

        block = _block_id(F.ceil(F.col("count") / self.block_size))
        tiled = members.withColumns(
            {"component": F.col("id"), "block": block, "row": block, "column": block}
        )
        pairs = _build_tiles(tiled).mapInArrow(generate_pairs, _PAIRS_SCHEMA).distinct()
        pairs = pairs.withColumn("below", F.col("left") < F.col("right"))
        return _deduplicate_pairs(
            top_k_per_group(
                pairs,
                ["right", "below"],
                [F.desc("estimate"), "left"],
                _NEAREST_NEIGHBOURS,
            )
        )

    def pairs_across(self, members: DataFrame, labels: DataFrame) -> DataFrame:
        """Return every pair in the same bucket but different components, unless its sketches rule it out.

        ``labels`` maps each ``id`` to its ``component``, ``n_shingles`` and ``whole_sketch``. The estimate's error
        margin admits many false positives for a node just outside a large group; the guaranteed bound from the
        whole-set sketches prunes those. A bucket's largest component is its core, and core blocks are never compared
        with each other. A bucket's cost is thus its size times its number of non-core blocks, or zero if it has none.
        """

        def generate_pairs(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for nodes, left, right, estimates in self._chosen(batches, np.nonzero):
                sizes = nodes.field("n_shingles").to_numpy()
                min_diff = minhash.symmetric_difference_lower_bounds(
                    nodes.field("whole_sketch").to_pylist(), left, right
                )
                total = sizes[left] + sizes[right]
                may_match = (total - min_diff) * self.threshold.denominator >= (
                    total + min_diff
                ) * self.threshold.numerator
                yield _to_record_batch(
                    nodes, left[may_match], right[may_match], estimates[may_match]
                )

        labelled = members.join(labels, "id")
        component_sizes = labelled.groupBy("bucket", "component").agg(
            F.count("*").alias("nodes")
        )
        block_counts = component_sizes.groupBy("bucket").agg(
            F.max_by("component", F.struct("nodes", "component")).alias("core"),
            F.ceil(F.max("nodes") / self.block_size).alias("core_blocks"),
            F.ceil((F.sum("nodes") - F.max("nodes")) / self.block_size).alias(
                "stray_blocks"
            ),
        )
        in_core = F.col("component") == F.col("core")
        n_non_core = F.col("stray_blocks")
        n_core = F.col("core_blocks")
        tiled = (
            join_summary(
                members, block_counts.where(n_non_core > 0), ["bucket"], "inner"
            )
            .join(labels, "id")
            .withColumn(
                "block",
                F.when(in_core, n_non_core + _block_id(n_core)).otherwise(
                    _block_id(n_non_core)
                ),
            )
            .withColumn(
                "other",
                F.explode(
                    F.sequence(
                        F.lit(0), n_non_core + F.when(in_core, 0).otherwise(n_core) - 1
                    )
                ),
            )
            .withColumns(
                {
                    "row": F.least("block", "other"),
                    "column": F.greatest("block", "other"),
                }
            )
        )
        return _deduplicate_pairs(
            _build_tiles(tiled, "n_shingles", "whole_sketch").mapInArrow(
                generate_pairs, _PAIRS_SCHEMA
            )
        )

    def _chosen(
        self, batches: Iterable[pa.RecordBatch], select_pairs: _PairSelector
    ) -> Iterator[tuple]:
        """Yield each batch's nodes with the indices and estimates of the selected pairs, a chunk of tiles at a time."""
        threshold = float(self.threshold)
        cutoff = threshold - _DEVIATIONS * minhash.similarity_stddev(
            threshold, self.samples
        )
        similarity_lookup = minhash.estimated_similarity(
            np.arange(minhash.SKETCH_BITS + 1), self.samples
        )
        similarity_lookup = np.where(
            similarity_lookup >= cutoff,
            np.maximum(similarity_lookup, np.finfo(float).tiny),
            0,
        )

        for batch in batches:
            nodes, offsets = batch["nodes"].flatten(), batch["nodes"].offsets.to_numpy()
            components, blocks = (
                nodes.field(name).to_numpy() for name in ("component", "block")
            )
            sketches = binary_as_rows(
                nodes.field("sketch").to_pylist(), np.uint64, minhash.SKETCH_WORDS
            )
            buffer, n_pairs = [], 0
            for tile, block_ids in enumerate(
                zip(batch["row"].to_numpy(), batch["column"].to_numpy(), strict=True)
            ):
                node_idx = np.arange(offsets[tile], offsets[tile + 1]) - offsets[0]
                rows, columns = (
                    node_idx[blocks[node_idx] == block_id] for block_id in block_ids
                )
                estimates = similarity_lookup[
                    minhash.hamming_distances(sketches[rows], sketches[columns])
                ]
                estimates[components[rows, None] == components[columns]] = 0
                row, column = select_pairs(estimates)
                row, column = (
                    indices[estimates[row, column] > 0] for indices in (row, column)
                )
                buffer.append((rows[row], columns[column], estimates[row, column]))
                n_pairs += len(row)
                if n_pairs >= _PAIRS_PER_BATCH or tile == len(batch) - 1:
                    yield nodes, *map(np.concatenate, zip(*buffer, strict=True))
                    buffer, n_pairs = [], 0


def _block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id", "bucket"), n_blocks)


def _build_tiles(tiled: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per tile, with the nodes of its ``row`` and ``column`` blocks sorted by id."""
    nodes = F.sort_array(
        F.collect_list(
            F.struct("id", "component", "bytes", "block", "sketch", *extra_cols)
        )
    )
    return (
        tiled.groupBy("bucket", "row", "column")
        .agg(nodes.alias("nodes"))
        .where(F.size("nodes") > 1)
    )


def _nearest_in_both_directions(estimates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    neighbours = np.concatenate(
        [np.triu(estimates).argmax(axis=0), np.tril(estimates).argmax(axis=0)]
    )
    return neighbours, np.tile(np.arange(len(estimates)), 2)


def _to_record_batch(
    nodes: pa.StructArray, left: np.ndarray, right: np.ndarray, estimates: np.ndarray
) -> pa.RecordBatch:
    ids, sizes = (nodes.field(name).to_numpy() for name in ("id", "bytes"))
    columns = {
        "left": ids[left],
        "right": ids[right],
        "bytes": sizes[left] + sizes[right],
        "estimate": estimates,
    }
    return pa.record_batch(columns)


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    grouped = pairs.groupBy(F.least("left", "right"), F.greatest("left", "right"))
    return grouped.agg(F.max("bytes")).toDF("left", "right", "bytes")
