"""Near-duplicate detection with MinHash LSH, filtered by odd sketches and verified by exact Jaccard similarity.

Documents with identical shingle sets collapse into one node. Nodes that share a band are compared by sketch in two
passes. The first generates candidate pairs only for each node's nearest neighbours, which connects most of a large
group in linear time. The second generates every plausible pair that still spans two groups, so that none is missed.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfall.errors import ConfigurationError
from tallyfall.functions import each
from tallyfall.llm import minhash
from tallyfall.llm.components import connected_components
from tallyfall.llm.frames import unique_column_name
from tallyfall.llm.sketch_screen import SketchScreen
from tallyfall.llm.texts import (
    Ragged,
    map_texts,
    rows_as_binary,
    splitmix64,
    intersection_size,
    shingle_sets,
    text_slices,
)
from tallyfall.operators.joins import reset_output_partitioning, join_summary
from tallyfall.operators.ranking import top_k_per_group
from tallyfall.sources.scratch import materialize, workspace

# Target bytes of text per grid cell, which is what one task compares at a time.
_CELL_BYTES = 8 << 20

# A bucket is skewed when its distinct components would fill more than this many blocks.
_SKEWED_BUCKET_BLOCKS = 4


@dataclass(frozen=True)
class NearDuplicates:
    """Matches documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, A to Z are lowercased, and shingles are stored as 64-bit hashes. A text shorter
    than ``width`` words is a single shingle; a null text or one without words never matches. Bands are drawn from
    ``samples`` MinHash values so that a pair exactly at the threshold shares no band with probability at most
    ``miss_rate``. Each task compares blocks of about ``block_size`` sketches at a time.

    Rows with the same ``doc_id`` are treated as one document, which can match on any of its texts. Rows with a null
    ``doc_id`` never match and are always kept.
    """

    width: int = 5
    threshold: float = 0.8
    samples: int = 512
    band_rows: int = 6
    miss_rate: float = 1e-5
    block_size: int = 256

    def __post_init__(self):
        if not 0 < self.threshold < 1 or self.bands * self.band_rows > self.samples:
            raise ConfigurationError(
                "the threshold must lie between 0 and 1, and a low one needs fewer band_rows"
            )

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(self.threshold**self.band_rows))
        )

    @property
    def _share(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (lowest connected id) and ``kept`` flag."""
        docs = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
        screen = SketchScreen(self._share, self.samples, self.block_size)
        with workspace(docs.sparkSession) as checkpoint:
            profiles = checkpoint(self._profiles(docs))
            eligible = profiles.where(
                F.col("id").isNotNull() & (F.col("n_shingles") > 0)
            )
            min_id_aggs = (
                F.min_by(name, "id").alias(name)
                for name in ("id", "bytes", "bands", "sketch")
            )
            nodes = checkpoint(eligible.groupBy("fingerprint").agg(*min_id_aggs))
            canonical_ids = nodes.select("fingerprint", F.col("id").alias("original"))
            id_map = (
                eligible.select("fingerprint", "id")
                .join(canonical_ids, "fingerprint")
                .select("id", "original")
            )

            members = checkpoint(_explode_shared_buckets(nodes))
            texts = checkpoint(
                _filter_by_ids(
                    docs, "id", members.select("id").distinct(), "semi"
                ).distinct()
            )
            initial_edges = checkpoint(
                self._confirmed(checkpoint(screen.nearest_pairs(members)), texts)
            )
            components = connected_components(
                initial_edges.union(checkpoint(id_map.where("id != original")))
            )

            labels = checkpoint(
                self._whole_sketches(texts.join(components, "id", "left"))
            )
            skewed_members = checkpoint(self._in_crowded_buckets(members, labels))
            if not skewed_members.isEmpty():
                members = checkpoint(
                    members.join(
                        self._loners(skewed_members, texts), ["bucket", "id"], "anti"
                    )
                )
            remaining_edges = checkpoint(
                self._confirmed(checkpoint(screen.pairs_across(members, labels)), texts)
            )
            if not remaining_edges.isEmpty():
                components = connected_components(components.union(remaining_edges))

            return materialize(
                profiles.join(components, "id", "left").select(
                    F.col("id").alias("doc_id"),
                    "n_shingles",
                    F.coalesce("component", "id").alias("component_id"),
                    F.isnull("component").alias("kept"),
                )
            )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Drop near duplicates, keeping one row, unchanged, for the lowest ``doc_id`` in each group."""
        id_counts = (
            self.groups(docs).dropna(subset="doc_id").groupBy("doc_id", "kept").count()
        )
        affected = materialize(id_counts.where(~F.col("kept") | (F.col("count") > 1)))
        unaffected = _filter_by_ids(docs, "doc_id", affected.select("doc_id"), "anti")
        duplicate_ids = affected.where("kept").select("doc_id")
        if duplicate_ids.isEmpty():
            return unaffected
        rank_col = unique_column_name(docs, "place")
        deduped = top_k_per_group(
            _filter_by_ids(docs, "doc_id", duplicate_ids, "semi"),
            ["doc_id"],
            ["text"],
            1,
            rank_col,
        )
        return unaffected.union(deduped.drop(rank_col))

    def _profiles(self, docs: DataFrame) -> DataFrame:
        def compute_profiles(texts: pa.Array) -> pa.Array:
            sets = shingle_sets(texts, self.width)
            samples = minhash.minhash_samples(sets, self.samples)
            sums = np.column_stack(
                [
                    sets.reduce(np.add, sets.values),
                    sets.reduce(np.add, splitmix64(sets.values)),
                ]
            )
            keys = minhash.band_keys(samples, self.bands, self.band_rows)
            bands = pa.ListArray.from_arrays(
                np.arange(len(sets) + 1, dtype=np.int32) * self.bands, keys.ravel()
            )
            fields = [
                pa.array(sets.sizes),
                rows_as_binary(sums),
                bands,
                rows_as_binary(minhash.odd_sketches(samples)),
            ]
            return pa.StructArray.from_arrays(
                fields, ["n_shingles", "fingerprint", "bands", "sketch"]
            )

        schema = "struct<n_shingles: bigint, fingerprint: binary, bands: array<bigint>, sketch: binary>"
        profiled = docs.withColumn(
            "profile", map_texts("text", compute_profiles, schema)
        )
        return profiled.select(
            "id", F.octet_length("text").cast("long").alias("bytes"), "profile.*"
        )

    def _whole_sketches(self, labelled: DataFrame) -> DataFrame:
        def compute_sketches(texts: pa.Array) -> pa.Array:
            sets = shingle_sets(texts, self.width)
            sketches = minhash.whole_set_sketches(sets)
            encoded = pa.array(
                [sketches.row(row).tobytes() for row in range(len(sets))]
            )
            return pa.StructArray.from_arrays(
                [sets.sizes, encoded], ["n_shingles", "whole_sketch"]
            )

        sketch_struct = map_texts(
            "text", compute_sketches, "struct<n_shingles: bigint, whole_sketch: binary>"
        )
        component = F.coalesce("component", "id").alias("component")
        return labelled.withColumn("whole", sketch_struct).select(
            "id", component, _text_hash(), "whole.*"
        )

    def _in_crowded_buckets(self, members: DataFrame, labels: DataFrame) -> DataFrame:
        limit = _SKEWED_BUCKET_BLOCKS * self.block_size
        large = (
            members.where(F.col("count") > limit)
            .select("bucket", "id")
            .join(labels.drop("whole_sketch"), "id")
        )
        component_counts = large.groupBy("bucket").agg(
            F.approx_count_distinct("component").alias("groups")
        )
        return join_summary(
            large, component_counts.where(F.col("groups") > limit), ["bucket"], "semi"
        )

    def _loners(self, skewed_members: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the members of skewed buckets that have too many unique shingles to match within their bucket.

        Boilerplate fills a bucket with documents that are similar but below the threshold. Counting their shingles
        rules them out in linear time, whereas pairwise comparison would be quadratic.
        """

        def compute_shingles(text_batch: pa.Array) -> pa.Array:
            sets = shingle_sets(text_batch, self.width)
            return Ragged(sets.values.view(np.int64), sets.bounds).to_arrow()

        unique_counts = (
            _filter_by_ids(texts, "id", skewed_members.select("id").distinct(), "semi")
            .select(
                "id",
                _text_hash(),
                map_texts("text", compute_shingles, "array<bigint>").alias("shingles"),
            )
            .withColumn("shingle", F.explode_outer("shingles"))
            .groupBy("shingle")
            .agg(F.count("*").alias("holders"), *each(F.min, ("id", "text_hash")))
            .where(F.col("holders") == 1)
            .groupBy("id", "text_hash")
            .agg(F.count("*").alias("own"))
        )
        with_counts = skewed_members.join(
            unique_counts, ["id", "text_hash"], "left"
        ).fillna(0, "own")
        min_sizes = skewed_members.groupBy("bucket").agg(
            F.min("n_shingles").alias("smallest")
        )
        max_intersection = F.col("n_shingles") - F.col("own")
        min_union = F.greatest("n_shingles", F.col("own") + F.col("smallest"))
        below_threshold = (
            max_intersection * self._share.denominator
            < min_union * self._share.numerator
        )
        by_member = join_summary(with_counts, min_sizes, ["bucket"]).groupBy(
            "bucket", "id"
        )
        return by_member.agg(F.bool_and(below_threshold).alias("alone")).where("alone")

    def _confirmed(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Filter pairs by exact Jaccard similarity. Each text is shuffled once to each grid cell that needs it."""
        gridded = _assign_grid_cells(pairs)
        threshold = self._share
        cell_docs = gridded.select(
            F.col("cell").alias("place"),
            F.explode(F.array("left", "right")).alias("id"),
        ).distinct()

        def verify_pairs(cell_pairs: pa.Table, cell_texts: pa.Table) -> pa.Table:
            sets = defaultdict(list)
            ids = iter(cell_texts["id"].to_pylist())
            for chunk in text_slices(cell_texts["text"].combine_chunks()):
                chunk_sets = shingle_sets(chunk, self.width)
                for row in range(len(chunk_sets)):
                    sets[next(ids)].append(chunk_sets.row(row))
            is_match = [
                any(
                    _meets_jaccard_threshold(first, second, threshold)
                    for first in sets[left]
                    for second in sets[right]
                )
                for left, right in zip(
                    cell_pairs["left"].to_pylist(),
                    cell_pairs["right"].to_pylist(),
                    strict=True,
                )
            ]
            return cell_pairs.select(["left", "right"]).filter(
                pa.array(is_match, pa.bool_())
            )

        texts_by_cell = cell_docs.join(texts, "id").groupBy("place")
        return (
            gridded.groupBy("cell")
            .cogroup(texts_by_cell)
            .applyInArrow(verify_pairs, "left bigint, right bigint")
        )


def _text_hash() -> Column:
    """Hash the text to distinguish between texts that share an id."""
    return F.xxhash64("text").alias("text_hash")


def _meets_jaccard_threshold(
    first: np.ndarray, second: np.ndarray, threshold: Fraction
) -> bool:
    overlap = intersection_size(first, second)
    return overlap * threshold.denominator >= threshold.numerator * (
        len(first) + len(second) - overlap
    )


def _filter_by_ids(docs: DataFrame, column: str, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join using a shuffle hash join with ``ids`` as the build side, to avoid sorting the texts."""
    join_key = unique_column_name(docs, "wanted")
    build_side = reset_output_partitioning(ids.toDF(join_key)).hint("shuffle_hash")
    return reset_output_partitioning(
        docs.join(build_side, F.col(column) == F.col(join_key), how)
    )


def _explode_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return one row per node and LSH bucket, with the bucket size as ``count``. Single-node buckets are dropped."""
    entries = nodes.select("id", F.explode("bands").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().where(F.col("count") > 1)
    return join_summary(entries, shared_buckets, ["bucket"], "inner").join(
        nodes.select("id", "bytes", "sketch"), "id"
    )


def _assign_grid_cells(pairs: DataFrame) -> DataFrame:
    """Hash-partition pairs into a square grid so that pairs in a cell reuse texts. Oversized cells are salted."""
    total_bytes = pairs.agg(F.sum("bytes")).first()[0] or 1
    side = math.ceil(math.sqrt(2 * total_bytes / _CELL_BYTES))
    gridded = pairs.withColumn(
        "square",
        F.pmod(F.xxhash64("left"), side) * side + F.pmod(F.xxhash64("right"), side),
    )
    salt_counts = gridded.groupBy("square").agg(
        F.ceil(F.sum("bytes") / _CELL_BYTES).alias("salts")
    )
    cell = F.col("square") + side * side * F.pmod(
        F.xxhash64("left", "right"), F.col("salts")
    )
    return join_summary(gridded, salt_counts, ["square"]).select(
        "left", "right", cell.alias("cell")
    )
