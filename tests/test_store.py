"""Tests for atomic multi-table commits and shared scratch storage."""

import json
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from playtally.errors import PlaytallyError, UnfitToPublish, CorruptManifestError
from playtally.operators.shapes import sum_by_keys
from playtally.scratch import get_scratch_root, stored, work_tables
from playtally.session import (
    bind_to_session,
    create_isolated_session,
    with_small_batches,
)
from playtally.sources import files
from playtally.sources.deltas import DeltaTable
from playtally.sources.reports import publish
from playtally.sources.store import TableStore, replace_table
from tests.support import assert_rows_equal


def test_uncommitted_writes_are_not_visible_to_readers(spark, tmp_path):
    root = str(tmp_path)
    replace_table(root, "a", spark.range(1))
    initial_dir = TableStore(spark, root).locations("a")[0].removesuffix("/a")
    uncommitted_store = TableStore(spark, root)
    uncommitted_store.write({"a": spark.range(5), "b": spark.range(5)})
    reader = TableStore(spark, root)
    assert (reader.names, reader.read("a").count(), reader.superseded()) == (
        ["a"],
        1,
        [],
    )

    assert replace_table(root, "a", spark.range(2)).count() == 2
    uncommitted_dir = uncommitted_store.locations("a")[0].removesuffix("/a")
    superseded_paths = [
        initial_dir,
        uncommitted_dir,
        uncommitted_store.manifest_location(1),
    ]
    assert TableStore(spark, root).superseded() == superseded_paths
    with pytest.raises(FileExistsError):
        uncommitted_store.commit()


def test_append_does_not_supersede_existing_directories(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for batch in (1, 2):
        store.append("log", spark.range(batch))
        store.commit(batch=batch)
    reader = TableStore(spark, str(tmp_path))
    assert_rows_equal(reader.read("log"), [(0,), (0,), (1,)])
    assert (reader.notes["batch"], reader.superseded()) == (
        2,
        [reader.manifest_location(1)],
    )


def test_corrupt_manifest_raises(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    # Simulate a truncated manifest.
    files.create_text(spark, store.manifest_location(1), '{"notes"')
    with pytest.raises(CorruptManifestError):
        TableStore(spark, str(tmp_path))


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(PlaytallyError, match="no table"):
        TableStore(spark, str(tmp_path)).read("installs")


def test_published_json_keeps_nulls_and_writes_non_finite_values_as_null(
    spark, tmp_path
):
    df = spark.sql(
        "VALUES (string(NULL), double('nan'), double('-inf'), 1.5D) AS t(a, b, c, d)"
    )
    (table_dir,) = publish(spark, str(tmp_path), {"t": df}).locations("t")
    text = "".join(part.read_text() for part in Path(table_dir).glob("part-*"))
    assert json.loads(text) == {"a": None, "b": None, "c": None, "d": 1.5}


def test_publish_rejects_nested_identifier_fields(spark, tmp_path):
    df = spark.sql(
        "SELECT array(named_struct('who', named_struct('af_id', 'x'))) AS nested"
    )
    with pytest.raises(UnfitToPublish, match="who.af_id"):
        publish(spark, str(tmp_path), {"fine": spark.range(1), "leaky": df})
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    with pytest.raises(PlaytallyError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
    get_scratch_root(
        SimpleNamespace(sparkContext=context, conf={"spark.checkpoint.dir": "/shared"})
    )
    context.setCheckpointDir.assert_called_once_with("/shared")


@pytest.mark.parametrize(
    ("partition_by", "folders"), [(None, {"": 2}), ("day", {"a": 2, "b": 1})]
)
def test_deltas_are_merged_on_read_and_compacted(
    spark, tmp_path, partition_by, folders
):
    table = DeltaTable(
        "t", lambda df: sum_by_keys([df], ["day"], ["n"]), partition_by, max_deltas=3
    )
    store = TableStore(spark, str(tmp_path))
    for days in ("ab", "a", "a", "a", "a"):
        table.add(
            store,
            spark.createDataFrame([(day, 1) for day in days], "day string, n long"),
        )
        store.commit()
    assert store.folder_counts("t") == folders
    assert_rows_equal(table.read(store), [("a", 5), ("b", 1)])
    assert_rows_equal(table.lookup(store, spark.sql("SELECT 'b' AS day")), [("b", 1)])


def test_work_tables_are_deleted_on_exit_and_stored_tables_persist(spark):
    with work_tables(spark) as materialize:
        temp_df = materialize(spark.range(3))
        stored_df = stored(temp_df)
    assert not any(
        Path(file.removeprefix("file:")).exists() for file in temp_df.inputFiles()
    )
    assert stored_df.count() == 3


def test_isolated_session_does_not_leak_config(spark):
    isolated_session = create_isolated_session(
        spark, {"spark.sql.shuffle.partitions": "3"}
    )
    assert isolated_session.conf.get("spark.sql.session.timeZone") == "Pacific/Auckland"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert (
        bind_to_session(spark.range(5), isolated_session).sparkSession
        is isolated_session
    )
    assert spark.catalog.listTables("global_temp", "handover*") == []


def test_with_small_batches_does_not_modify_caller_session(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    caller_session = spark.newSession()
    assert with_small_batches(caller_session.range(3)).sparkSession.conf.get(
        config_key, None
    )
    assert caller_session.conf.get(config_key, None) is None
    assert with_small_batches(df := spark.range(3)) is df
