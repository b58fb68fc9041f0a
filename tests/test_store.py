"""Check that store versions are published atomically and scratch data uses the checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallyfall.errors import ConfigurationError, ConflictError
from tallyfall.sources import open_tables
from tallyfall.sources.literals import create_local_dataframe
from tallyfall.sources.scratch import materialize, materialized, get_checkpoint_dir
from tallyfall.sources.store import TableStore
from tests.support import assert_same_rows


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(
        spark, values, "year int, note string"
    )


@pytest.fixture
def store(spark, output, rows):
    store = TableStore(spark, output)
    with store.publish() as draft:
        draft.write(
            "notes", rows((2020, "a"), (2021, "b"), (2021, "b"), (None, "c")), "year"
        )
    return store


def test_round_trip_preserves_column_order_duplicates_and_nulls(spark, store):
    notes_df = open_tables(spark, store.location)["notes"]
    assert notes_df.dtypes == [("year", "int"), ("note", "string")]
    assert_same_rows(notes_df, [(2020, "a"), (2021, "b"), (2021, "b"), (None, "c")])


def test_interrupted_publish_keeps_previous_version(store, rows):
    with pytest.raises(InterruptedError), store.publish() as draft:
        draft.write("notes", rows((2022, "half done")), "year")
        raise InterruptedError
    assert (store.current().version, store.current()["notes"].count()) == (1, 4)
    assert len(store.unused_folders()) == 1


def test_replace_partitions_does_not_rewrite_other_partitions(store, rows):
    unchanged_files = [
        file for file in store.current()["notes"].inputFiles() if "year=2020" in file
    ]
    with store.publish() as draft:
        draft.replace_partitions(
            "notes", rows((2021, "new")), "year", lambda year: year in ("2021", None)
        )
    assert_same_rows(store.current()["notes"], [(2020, "a"), (2021, "new")])
    assert set(unchanged_files) < set(store.current()["notes"].inputFiles())
    assert store.at_version(1)["notes"].count() == 4


def test_append_returns_new_rows_and_can_be_compacted(store, rows):
    with store.publish() as draft:
        assert_same_rows(
            draft.append("notes", rows((2020, "d")), "year"), [(2020, "d")]
        )
        uncompacted_df = draft["notes"]
        draft.compact("notes")
    assert_same_rows(store.current()["notes"], uncompacted_df)
    assert len(store.current()["notes"].inputFiles()) == 3


def test_publish_from_scratch_drops_previous_tables(store, rows):
    with store.publish(from_scratch=True) as draft:
        draft.write("empty", rows(), "year")
    assert list(store.current()) == ["empty"]
    assert (store.current()["empty"].columns, store.current()["empty"].count()) == (
        ["year", "note"],
        0,
    )


def test_concurrent_publish_rejects_later_commit(store):
    with pytest.raises(
        ConflictError
    ), store.publish(), store.publish() as concurrent_draft:
        concurrent_draft.notes["winner"] = "faster"
    assert store.current().notes == {"winner": "faster"}


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert all(
        urlparse(file).path.startswith(urlparse(get_checkpoint_dir(spark)).path)
        for file in files
    )


def test_materialized_deletes_files_on_exit(spark):
    with materialized(spark, spark.range(3)) as materialized_df:
        file = Path(urlparse(materialized_df.inputFiles()[0]).path)
        assert file.exists()
    assert not file.exists()


def test_cluster_requires_configured_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ConfigurationError):
        get_checkpoint_dir(make_cluster_session({}))
