"""Storage for a tokenized corpus, with one wavelet matrix per shard.

Each shard is a single-row, zstd-compressed Parquet file, so writes use Spark's commit protocol on any storage
backend and a lost executor leaves no partial shard. Each task writes a ``run`` of consecutive documents:

- ``run``, ``offset``: the task's partition id, and the number of tokens before the shard in that run
- ``doc_ids``, ``doc_lengths``: the shard's documents; a document never spans two shards
- ``length``, ``alphabet``, ``planes``, ``ranks``: the fields of the shard's ``WaveletMatrix``
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyfall.llm.texts import Ragged, text_slices
from tallyfall.llm.tokenizing import shared_encoder
from tallyfall.llm.wavelet import WaveletMatrix
from tallyfall.llm.workers import ship_library
from tallyfall.operators.joins import cluster_by

_SHARD_SCHEMA = pa.schema(
    {
        "run": pa.int32(),
        "offset": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "length": pa.int64(),
        "alphabet": pa.binary(),
        "planes": pa.binary(),
        "ranks": pa.binary(),
    }
)

_ENCODE_BYTES = 4 << 20
_ENCODE_ROWS = 1 << 16

_Document = tuple[int | None, np.ndarray]


@dataclass(frozen=True)
class TokenShards:
    """A directory of shards, exposed as a single zero-indexed sequence of token ids."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_file: str,
        end_id: int,
        shard_tokens: int = 1 << 23,
    ) -> "TokenShards":
        """Tokenize each ``text``, append ``end_id``, and write shards in ``doc_id`` order to a new directory, ``path``.

        Null text is treated as empty. Rows with duplicate ids are all written, ordered by text hash, and null ids
        sort first. Other columns are ignored. A shard is closed after the document that brings it to at least
        ``shard_tokens`` tokens. ``tokenizer_file`` only needs to be readable from the driver.
        """
        definition = docs.sparkSession.sparkContext.broadcast(
            Path(tokenizer_file).read_text(encoding="utf-8")
        )

        def encode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[_Document]:
            for batch in batches:
                doc_ids = iter(batch["doc_id"].to_pylist())
                for texts in text_slices(batch["text"], _ENCODE_BYTES, _ENCODE_ROWS):
                    ids = shared_encoder(definition.value).encode(texts)
                    ids_with_eos = Ragged.of_sizes(
                        np.insert(ids.values, ids.bounds[1:], end_id), ids.sizes + 1
                    )
                    yield from (
                        (next(doc_ids), ids_with_eos.row(row))
                        for row in range(len(ids_with_eos))
                    )

        def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            offset = 0
            for documents in _filled_to(shard_tokens, encode_documents(batches)):
                doc_ids, ids = zip(*documents, strict=True)
                matrix = WaveletMatrix.build(np.concatenate(ids))
                arrays = (
                    array.tobytes()
                    for array in (matrix.alphabet, matrix.planes, matrix.ranks)
                )
                row = (
                    TaskContext.get().partitionId(),
                    offset,
                    doc_ids,
                    list(map(len, ids)),
                    matrix.length,
                    *arrays,
                )
                yield pa.record_batch([[value] for value in row], schema=_SHARD_SCHEMA)
                offset += matrix.length

        ship_library()
        text = F.make_valid_utf8("text").alias("text")
        keyed_docs = docs.select(
            F.col("doc_id").cast("long"), text, F.xxhash64("text").alias("tie")
        )
        shards = cluster_by(keyed_docs, "doc_id", "tie").mapInArrow(
            build_shards, from_arrow_schema(_SHARD_SCHEMA)
        )
        options = {
            "maxRecordsPerFile": 1,
            "compression": "zstd",
            "parquet.enable.dictionary": False,
        }
        shards.write.options(**options).parquet(path)
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""

        def decode_documents(shard: dict, matrix: WaveletMatrix) -> dict:
            ids = Ragged.of_sizes(matrix.decode(), shard["doc_lengths"])
            buffers = [
                None,
                pa.py_buffer((4 * ids.bounds).astype(np.int32)),
                pa.py_buffer(ids.values),
            ]
            return {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + ids.bounds[:-1],
                "n_tokens": ids.sizes,
                "ids": pa.Array.from_buffers(pa.binary(), len(ids), buffers),
            }

        return self._per_shard(
            decode_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return each ``position`` and ``token`` in ``[start, stop)``, using access queries on overlapping shards."""

        def read_tokens(shard: dict, matrix: WaveletMatrix) -> dict:
            positions = np.arange(
                max(start - shard["start"], 0),
                min(stop - shard["start"], matrix.length),
            )
            return {
                "position": shard["start"] + positions,
                "token": matrix.access(positions).astype(np.int64),
            }

        overlaps = (F.col("start") < stop) & (F.col("start") + F.col("length") > start)
        return self._per_shard(read_tokens, "position bigint, token bigint", overlaps)

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the ``count`` of each ``token``, using two rank queries per plane and shard.

        The result is empty if there are no shards.
        """
        token_ids = np.unique(np.array(tokens, np.int64))

        def count(_: dict, matrix: WaveletMatrix) -> dict:
            return {
                "token": token_ids,
                "count": np.array(
                    [matrix.count(token) for token in token_ids], np.int64
                ),
            }

        return (
            self._per_shard(count, "token bigint, count bigint")
            .groupBy("token")
            .agg(F.sum("count").alias("count"))
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return the ``doc_id`` and ``position`` of each occurrence, using select queries to avoid decoding shards."""

        def find_occurrences(shard: dict, matrix: WaveletMatrix) -> dict:
            positions = matrix.occurrences(token)
            doc_indices = np.searchsorted(
                np.cumsum(shard["doc_lengths"]), positions, "right"
            )
            doc_ids = pa.array(shard["doc_ids"], pa.int64())
            return {
                "doc_id": doc_ids.take(doc_indices),
                "position": shard["start"] + positions,
            }

        return self._per_shard(find_occurrences, "doc_id bigint, position bigint")

    def _per_shard(
        self,
        read_shard: Callable[[dict, WaveletMatrix], dict],
        schema: str,
        predicate: Column | None = None,
    ) -> DataFrame:
        def read_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    (shard,) = batch.slice(row, 1).to_pylist()
                    fields = (
                        shard[name]
                        for name in ("length", "alphabet", "planes", "ranks")
                    )
                    matrix = WaveletMatrix.from_bytes(*fields)
                    yield pa.record_batch(read_shard(shard, matrix))

        ship_library()
        shards = self.spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(
            self.path
        )
        # There is one run per write task, so the totals are small enough for an unpartitioned window and a broadcast.
        runs = shards.groupBy("run").agg(F.sum("length").alias("total"))
        runs = runs.select(
            "run",
            (F.sum("total").over(Window.orderBy("run")) - F.col("total")).alias(
                "before"
            ),
        )
        with_start = shards.join(F.broadcast(runs), "run").withColumn(
            "start", F.col("before") + F.col("offset")
        )
        return (
            with_start if predicate is None else with_start.where(predicate)
        ).mapInArrow(read_partition, schema)


def _filled_to(
    target_tokens: int, documents: Iterable[_Document]
) -> Iterator[list[_Document]]:
    shard, n_tokens = [], 0
    for document in documents:
        shard.append(document)
        n_tokens += len(document[1])
        if n_tokens >= target_tokens:
            yield shard
            shard, n_tokens = [], 0
    if shard:
        yield shard
