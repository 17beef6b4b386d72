"""Tests for scratch storage, folder sinks, and the tables built on them."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sortyard import storage
from sortyard.operators.staging import stage
from sortyard.sinks.folders import Folder
from sortyard.sinks.merged_table import MergedTable
from sortyard.sinks.tiered import TieredFolder
from tests.support.rows import keyed, collect_tuples

pytestmark = pytest.mark.usefixtures("frequent_compaction")

_KEY_VALUE_SCHEMA = "key string, value int"


def test_list_entries_sorts_names_and_excludes_hidden_entries(spark, tmp_path):
    for name in ("b", "a,{ }", "_log", ".crc"):
        (tmp_path / "odd, name" / name).mkdir(parents=True)
    assert storage.list_entries(spark, str(tmp_path / "odd, name")) == ["a,{ }", "b"]
    assert storage.list_entries(spark, str(tmp_path / "odd, name" / "b")) == []
    assert storage.list_entries(spark, str(tmp_path / "absent")) == []


def test_scratch_scope_deletes_only_folders_created_within_it(spark):
    unscoped_path = storage.create_scratch_folder(spark, "test")
    with pytest.raises(KeyError), storage.scratch_scope():
        scoped_path = storage.create_scratch_folder(spark, "test")
        raise KeyError
    assert (
        storage.exists(spark, unscoped_path),
        storage.exists(spark, scoped_path),
    ) == (True, False)


def test_stage_collects_metrics_and_writes_to_checkpoint_dir(spark, table):
    staged = stage(
        table(_KEY_VALUE_SCHEMA, [("x" * 1000, 1), (None, 5)]), largest=F.max("value")
    )
    assert (staged.n_rows, staged.metrics) == (2, {"largest": 5})
    assert 1000 < staged.n_bytes < 1100
    assert all(
        spark.conf.get("spark.checkpoint.dir") in uri
        for uri in staged.rows.inputFiles()
    )


def test_append_is_atomic_and_idempotent(spark, table, tmp_path):
    sink = Folder(str(tmp_path))
    df = table(_KEY_VALUE_SCHEMA, [("a", 1), ("b", 0)], n_files=2)
    with pytest.raises(PySparkException):
        sink.append(df.selectExpr("key", "int(1 / value) AS value"), "first")
    assert not sink.has_output(spark)
    assert (sink.append(df, "first"), sink.append(df, "first")) == (2, 0)
    assert keyed(sink.read(spark, _KEY_VALUE_SCHEMA)) == {"a": 1, "b": 0}


def test_partially_moved_part_is_ignored_and_rewritten_on_retry(spark, table, tmp_path):
    def move_one_file_then_fail(spark, source, target):
        Path(target).mkdir()
        shutil.move(next(Path(source).glob("*.parquet")), target)
        raise OSError("made-up crash in the middle of a rename")

    sink = Folder(str(tmp_path))
    df = table(_KEY_VALUE_SCHEMA, [("a", 1), ("b", 2)], n_files=2)
    sink.append(table(_KEY_VALUE_SCHEMA, [("earlier", 0)]), "first")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "rename", move_one_file_then_fail)
        sink.append(df, "second")
    assert (sink.parts(spark), keyed(sink.read(spark, _KEY_VALUE_SCHEMA))) == (
        ["first"],
        {"earlier": 0},
    )
    assert sink.append(df, "second") == 2
    assert keyed(sink.read(spark, _KEY_VALUE_SCHEMA)) == {"earlier": 0, "a": 1, "b": 2}


def test_compaction_reduces_part_count_and_preserves_rows(spark, table, tmp_path):
    folder = TieredFolder(str(tmp_path), _KEY_VALUE_SCHEMA)
    for version in range(8):
        folder.add(table(_KEY_VALUE_SCHEMA, [("same", version)]), version)
    assert list(map(int, folder.parts_in_use(spark))) == [7, 6, 4, 0]
    for path in folder.superseded_paths(spark):
        shutil.rmtree(Path(path))
    assert sorted(collect_tuples(folder.read(spark), "value")) == [
        (version,) for version in range(8)
    ]


def test_keyed_table_returns_latest_row_per_key(spark, table, tmp_path):
    merged_table = MergedTable.keyed(str(tmp_path), _KEY_VALUE_SCHEMA, ["key"])
    expected = {"kept": 0, "a": 0}
    merged_table.create(table(_KEY_VALUE_SCHEMA, expected.items()))
    assert not merged_table.has_output(spark)
    for batch_no, upserts in enumerate(
        [{"a": 9, None: 1}, {"a": None}, {}, {None: 0, "b": 4}]
    ):
        merged_table.merge_batch(table(_KEY_VALUE_SCHEMA, upserts.items()), batch_no)
        expected |= upserts
        assert keyed(merged_table.read(spark)) == expected
    merged_table.merge_batch(table(_KEY_VALUE_SCHEMA, [("redone", 1)]), 3)
    assert keyed(merged_table.read(spark)) == expected


def test_superseded_parts_are_deleted_after_retention_period(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr("sortyard.sinks.tiered.RETENTION_SECONDS", 0)
    folder = TieredFolder(str(tmp_path), _KEY_VALUE_SCHEMA)
    for version in [*range(9), 3]:
        folder.add(table(_KEY_VALUE_SCHEMA, [("same", version)]), version)
    assert len(list(tmp_path.glob("part=*"))) == 2
    assert sorted(collect_tuples(folder.read(spark), "value")) == [
        (version,) for version in range(9)
    ]


def test_maintenance_deduplicates_by_key_and_preserves_unowned_files(
    spark, table, tmp_path
):
    merged_table = MergedTable.keyed(str(tmp_path / "own"), _KEY_VALUE_SCHEMA, ["key"])
    merged_table.create(table(_KEY_VALUE_SCHEMA, [("a", 0), ("b", 0)]))
    merged_table.merge_batch(table(_KEY_VALUE_SCHEMA, [("a", 1)]), 0)
    copied_table = replace(
        merged_table,
        path=shutil.copytree(merged_table.path, str(tmp_path / "inherited")),
    )
    assert len(copied_table.maintain(spark, retention_seconds=0).superseded_paths) == 2
    assert (
        len(merged_table.maintain(spark, retention_seconds=600).superseded_paths) == 2
    )
    assert (
        keyed(copied_table.read(spark))
        == keyed(merged_table.read(spark))
        == {"a": 1, "b": 0}
    )

    merged_table.merge_batch(table(_KEY_VALUE_SCHEMA, [("c", 2)]), 1)
    report = merged_table.maintain(spark, retention_seconds=0)
    assert (report.before.n_rows, report.after.n_rows, report.superseded_paths) == (
        6,
        3,
        [],
    )
    merged_table.create(table(_KEY_VALUE_SCHEMA, [("too late", 0)]))
    merged_table.merge_batch(table(_KEY_VALUE_SCHEMA, [("redone", 0)]), 1)
    assert keyed(merged_table.stored_rows(spark)) == {"a": 1, "b": 0, "c": 2}
