"""Read file streams and commit each micro-batch to a table store exactly once."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyfall.operators.ranking import get_latest_per_key
from tallyfall.schemas import SCHEMAS
from tallyfall.session import is_local
from tallyfall.sources.scratch import materialized
from tallyfall.sources.store import PendingSnapshot, TableStore

# Late data is never dropped, so state grows with the number of distinct keys and must stay off-heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Compaction limits each table partition to this many folders, however long the stream runs.
MAX_FOLDERS = 12


def read_parquet_stream(
    spark: SparkSession, location: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    # By default Spark ignores files over a week older than the newest one, which could skip files moved in late.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(location)


@dataclass(frozen=True)
class UpsertSpec:
    """Merge-on-read upserts for a table: changes are appended, and readers see the latest version of each key.

    A batch therefore writes only the keys that it changed. A row matching the ``deleted`` condition is a tombstone.
    """

    keys: Sequence[str]
    deleted: str = "false"

    def stamped(self, rows: DataFrame, version: int = 0) -> DataFrame:
        """Add the ``store_version`` column to changed rows before they are stored."""
        return rows.withColumn("store_version", F.lit(version).cast("long"))

    def latest(self, stored_df: DataFrame) -> DataFrame:
        """Return the latest stored row for each key, including tombstones."""
        return get_latest_per_key(stored_df, self.keys, "store_version")

    def current(self, stored_df: DataFrame) -> DataFrame:
        """Return the latest row for each key, without tombstones or the version column."""
        return self.latest(stored_df).where(~F.expr(self.deleted)).drop("store_version")


def stage_by_month(
    store: TableStore,
    name: str,
    rows: DataFrame,
    fingerprint: str | None,
    *sort_columns: str,
) -> DataFrame:
    """Stage a large static table in the store, partitioned by ``month_start`` so a batch reads only its own months.

    Each task writes its own rows, without a shuffle. A restart reuses the staged copy, unless the source's
    ``fingerprint`` has changed or is unknown.
    """
    if (
        fingerprint is None
        or store.current().notes.get(f"{name}_source") != fingerprint
    ):
        with store.publish() as snapshot:
            snapshot.write(
                name,
                rows.sortWithinPartitions("month_start", *sort_columns),
                "month_start",
            )
            snapshot.notes[f"{name}_source"] = fingerprint
    return store.current()[name]


@dataclass(frozen=True)
class LiveTable:
    """A stored table and the streaming query that updates it."""

    query: StreamingQuery
    store: TableStore
    name: str
    upserts: UpsertSpec | None = None

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        stored_df = self.store.current()[self.name]
        return self.upserts.current(stored_df) if self.upserts else stored_df

    def drained(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


def start_table_stream(
    stream: DataFrame,
    store: TableStore,
    tables: Mapping[str, StructType],
    process_batch: Callable[[DataFrame, PendingSnapshot], None],
    trigger_interval: str | None,
    mode: str = "append",
    upserts: UpsertSpec | None = None,
) -> LiveTable:
    """Start a query that calls ``process_batch`` on each micro-batch to write the next version of ``tables``.

    The first of ``tables`` is the result table; pass ``upserts`` if it is a merge-on-read table. The query polls
    for input every ``trigger_interval``, such as "1 minute". Without one, it processes the available data and stops.
    The batch ID is committed atomically with its rows, so replaying a batch after a restart is idempotent.
    Small folders are compacted as part of each commit.
    """
    result_table = next(iter(tables))
    if any(name not in store.current() for name in tables):
        with store.publish() as initial_snapshot:
            for name, schema in tables.items():
                initial_snapshot.create(name, schema)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.current().notes.get("last_batch", -1):
            # Already committed, but Spark's state store only advances if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        # Materialize update-mode batches once. Otherwise every action would update Spark's state again, and
        # would run without adaptive query execution, which stateful queries disable.
        batch_context = (
            materialized(stream.sparkSession, batch_df)
            if mode == "update"
            else nullcontext(batch_df)
        )
        with batch_context as input_df, store.publish() as snapshot:
            process_batch(input_df, snapshot)
            for name in tables:
                snapshot.compact(
                    name,
                    MAX_FOLDERS,
                    upserts.latest if upserts and name == result_table else None,
                )
            snapshot.notes["last_batch"] = batch_id

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    with _use_state_store_settings(stream.sparkSession):
        query = writer.option(
            "checkpointLocation", f"{store.location}/_checkpoint"
        ).start()
    return LiveTable(query, store, result_table, upserts)


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Override the session config while a query starts and copies it. User state store settings take precedence."""
    settings = {
        key: value
        for key, value in _STATE_STORE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    if is_local(spark):
        # Cap partitions at the core count: every state partition commits in every batch, and local mode cannot scale out.
        settings[_SHUFFLE_PARTITIONS_KEY] = min(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
            spark.sparkContext.defaultParallelism,
        )
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
