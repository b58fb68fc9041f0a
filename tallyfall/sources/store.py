"""Versioned Parquet table store with atomic multi-table commits (write-audit-publish).

Spark writes each change to a new folder. A JSON manifest, written last, lists the folders that make up
each table. Readers use the latest manifest, so they never see a partial write, and a failed job leaves
the previous version current. Nothing is overwritten or deleted.

    <location>/_versions/000000002.json
    <location>/store_write=<id>/store_table=<name>/[<column>=<value>/]part-*.parquet

Concurrent writers are not supported.
"""

import hashlib
import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any, TypedDict
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfall.errors import MissingTableError
from tallyfall.session import map_concurrently
from tallyfall.sources.base import Source, Tables
from tallyfall.sources.files import HadoopFolder
from tallyfall.sources.literals import create_local_dataframe
from tallyfall.sources.scratch import create_scratch_dir

_VERSIONS_DIR = "_versions"
_WRITE = "store_write"
_TABLE = "store_table"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_quarantine_table_name(name: str) -> str:
    """Return the name of the quarantine table for rows rejected from table ``name``."""
    return f"{name}_quarantine"


class _ManifestEntry(TypedDict):
    schema: dict
    partition_by: str | None
    folders: list[str]


class Snapshot(Source):
    """One version of a store: its tables and the writer's commit metadata (``notes``)."""

    def __init__(
        self,
        spark: SparkSession,
        folder: HadoopFolder,
        version: int,
        tables: dict[str, _ManifestEntry],
        notes: dict[str, Any],
    ):
        self._spark = spark
        self._folder = folder
        self.version = version
        self.entries = tables
        self.notes = notes

    def list_tables(self) -> list[str]:
        return sorted(self.entries)

    def read_table(self, name: str) -> DataFrame:
        if name not in self.entries:
            raise MissingTableError(f"{self._folder.location} holds no table {name}")
        return self._read(name, self.entries[name]["folders"])

    def stamp(self, name: str) -> str:
        return hashlib.sha256(
            json.dumps(self.entries[name], sort_keys=True).encode()
        ).hexdigest()

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self.entries[name]["schema"])
        if not folders:
            return create_local_dataframe(self._spark, [], schema)
        reader = self._spark.read.schema(schema).option(
            "basePath", self._folder.location
        )
        return reader.parquet(*map(self._folder.locate, folders)).select(
            *(f"`{column}`" for column in schema.names)
        )


class PendingSnapshot(Snapshot):
    """The next, uncommitted version. Its tables can be read back and validated before publishing."""

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table with the given schema if it does not already exist."""
        self.entries.setdefault(
            name,
            _ManifestEntry(schema=schema.jsonValue(), partition_by=None, folders=[]),
        )

    def write(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Create or replace a table with the contents of ``df``."""
        self._record(name, df, partition_by, self._write(name, df, partition_by))

    def append(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append ``df`` to a table, creating it if needed, and return the appended rows read back from storage."""
        new_folders = self._write(name, df, partition_by)
        self._record(name, df, partition_by, self._folders(name) + new_folders)
        return self._read(name, new_folders)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: str,
        should_replace: Callable[[str | None], bool],
    ) -> None:
        """Replace the partitions whose value (a string or None) satisfies ``should_replace`` with ``df``.

        A matching partition is dropped even if ``df`` has no rows for it. Other partitions are not rewritten.
        """
        retained_folders = [
            folder
            for folder in self._folders(name)
            if not should_replace(_parse_partition_value(folder))
        ]
        self._record(
            name,
            df,
            partition_by,
            retained_folders + self._write(name, df, partition_by),
        )

    def compact(
        self,
        name: str,
        max_folders: int = 0,
        deduplicate: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact partitions that span more than ``max_folders`` folders. By default, compact all partitions.

        A folder larger than all smaller ones combined is skipped as long as ``max_folders`` allows, so a row is
        rewritten only when its folder at least doubles in size. ``deduplicate`` may drop rows superseded by other
        rows being compacted.
        """
        folders_by_partition = defaultdict(list)
        folders_to_merge = set()
        for folder in self._folders(name):
            folders_by_partition[folder.rpartition("/")[2]].append(folder)
        for folders in (
            group for group in folders_by_partition.values() if len(group) > max_folders
        ):
            candidates = sorted(
                (self._folder.size(folder), folder) for folder in folders
            )
            while len(candidates) > len(folders) - max_folders + 1 and 2 * candidates[
                -1
            ][0] > sum(size for size, _ in candidates):
                candidates.pop()
            folders_to_merge.update(folder for _, folder in candidates)
        if folders_to_merge:
            partition_col = self.entries[name]["partition_by"]
            df = self._read(name, sorted(folders_to_merge))
            df = (deduplicate(df) if deduplicate else df).hint(
                "rebalance", *filter(None, [partition_col])
            )
            retained_folders = [
                folder
                for folder in self._folders(name)
                if folder not in folders_to_merge
            ]
            self._record(
                name,
                df,
                partition_col,
                retained_folders + self._write(name, df, partition_col),
            )

    def write_all(
        self, tables: Tables, partition_by: Mapping[str, str] | None = None
    ) -> None:
        """Write several tables concurrently. ``partition_by`` maps table names to partition columns."""
        partition_cols = partition_by or {}
        map_concurrently(
            self._spark,
            lambda name: self.write(name, tables[name], partition_cols.get(name)),
            tables,
        )

    def write_with_quarantine(
        self,
        name: str,
        df: DataFrame,
        is_rejected: Column,
        partition_by: str | None = None,
        quarantine_cols: Sequence[str] = (),
    ) -> None:
        """Write rows matching ``is_rejected`` to the quarantine table and the rest to ``name``, in a single pass.

        The columns in ``quarantine_cols`` are exposed only in the quarantine table, ``get_quarantine_table_name(name)``.
        """
        write_path = self._new_write()
        target_table = F.when(is_rejected, get_quarantine_table_name(name)).otherwise(
            name
        )
        partition_cols = [_TABLE, partition_by] if partition_by else [_TABLE]
        df.withColumn(_TABLE, target_table).write.parquet(
            self._folder.locate(write_path), partitionBy=partition_cols
        )
        for table, table_df in (
            (name, df.drop(*quarantine_cols)),
            (get_quarantine_table_name(name), df),
        ):
            self._record(
                table,
                table_df,
                partition_by,
                self._data_folders(f"{write_path}/{_TABLE}={table}", partition_by),
            )

    def _folders(self, name: str) -> list[str]:
        return self.entries[name]["folders"] if name in self.entries else []

    def _write(self, name: str, df: DataFrame, partition_by: str | None) -> list[str]:
        write_path = f"{self._new_write()}/{_TABLE}={name}"
        df.write.parquet(self._folder.locate(write_path), partitionBy=partition_by)
        return self._data_folders(write_path, partition_by)

    def _new_write(self) -> str:
        return f"{_WRITE}=v{self.version}-{uuid.uuid4().hex}"

    def _data_folders(self, write_path: str, partition_by: str | None) -> list[str]:
        if partition_by:
            return [
                f"{write_path}/{name}"
                for name in self._folder.names(write_path)
                if name.startswith(f"{partition_by}=")
            ]
        return [write_path] if self._folder.exists(write_path) else []

    def _record(
        self, name: str, df: DataFrame, partition_by: str | None, folders: list[str]
    ) -> None:
        self.entries[name] = _ManifestEntry(
            schema=df.schema.jsonValue(), partition_by=partition_by, folders=folders
        )


class TableStore:
    """A versioned table store. Without a location, it uses a scratch directory deleted when the application exits."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self._spark = spark
        self._folder = HadoopFolder(
            spark, location or create_scratch_dir(spark, "store")
        )
        manifest_files = [
            name for name in self._folder.names(_VERSIONS_DIR) if name.endswith(".json")
        ]
        self._newest = (
            int(manifest_files[-1].removesuffix(".json")) if manifest_files else 0
        )

    @property
    def location(self) -> str:
        """The root path of the store."""
        return self._folder.location

    def current(self) -> Snapshot:
        """Return the latest published snapshot, or an empty version 0 if nothing has been published."""
        while self._folder.exists(_get_version_path(self._newest + 1)):
            self._newest += 1
        return (
            self.at_version(self._newest)
            if self._newest
            else Snapshot(self._spark, self._folder, 0, {}, {})
        )

    def at_version(self, version: int) -> Snapshot:
        """Return the snapshot at ``version``. Versions start at 1."""
        manifest = json.loads(self._folder.read_text(_get_version_path(version)))
        return Snapshot(
            self._spark, self._folder, version, manifest["tables"], manifest["notes"]
        )

    @contextmanager
    def publish(self, from_scratch: bool = False) -> Iterator[PendingSnapshot]:
        """Yield a pending snapshot and commit it as the next version if the context exits without an error.

        The pending snapshot starts with the current tables and notes, unless ``from_scratch`` is set.
        """
        base = self.current()
        tables, notes = ({}, {}) if from_scratch else (base.entries, base.notes)
        pending = PendingSnapshot(
            self._spark, self._folder, base.version + 1, tables, notes
        )
        yield pending
        manifest_json = json.dumps(
            {"tables": pending.entries, "notes": pending.notes}, sort_keys=True
        )
        self._folder.create_text(_get_version_path(pending.version), manifest_json)

    def unused_folders(self) -> list[str]:
        """Return the data folders not referenced by the current version, for cleanup by a retention policy."""
        entries = self.current().entries.values()
        referenced_folders = {
            folder.partition("/")[0] for entry in entries for folder in entry["folders"]
        }
        write_folders = (
            name for name in self._folder.names() if name.startswith(f"{_WRITE}=")
        )
        return [
            self._folder.locate(name)
            for name in write_folders
            if name not in referenced_folders
        ]


def _get_version_path(version: int) -> str:
    return f"{_VERSIONS_DIR}/{version:09d}.json"


def _parse_partition_value(folder: str) -> str | None:
    value = unquote(folder.rpartition("=")[2])
    return None if value == _NULL_PARTITION else value
