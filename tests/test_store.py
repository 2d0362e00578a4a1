"""Tests for stored tables, scratch space and file helpers."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from limnery.errors import SettingsChangedError
from limnery.runtime import storage, store
from limnery.runtime.files import resolve_filesystem, write_files
from limnery.runtime.session import new_scratch_path, session_settings
from limnery.runtime.store import (
    OutputFolder,
    StoredTable,
    create_small_dataframe,
    stage,
)
from tests.support.probes import get_physical_plan, crash_after_commits


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_read_returns_last_overwrite_and_subsequent_appends(spark, output):
    table = StoredTable(spark, output)
    snapshot_df = table.replace(spark.range(3))
    table.append(spark.range(3, 5))
    assert ids(table.read()) == [0, 1, 2, 3, 4]
    table.replace(spark.range(7, 8))
    table.append(spark.range(8, 9))
    assert ids(StoredTable(spark, output).read()) == [7, 8]
    assert ids(snapshot_df) == [
        0,
        1,
        2,
    ], "readers of the earlier state are not disturbed"


def test_interrupted_write_preserves_table_and_allows_next_write(
    spark, output, monkeypatch
):
    table = OutputFolder(spark, output).table("rows")
    table.replace(spark.range(3))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        crash_after_commits(patch, "rows", 1)
        table.replace(spark.range(9))
    assert ids(table.read()) == [0, 1, 2]
    table.append(spark.range(3, 4))
    assert ids(table.read()) == [0, 1, 2, 3]


def test_commits_are_visible_when_success_marker_is_disabled(spark, output):
    with session_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        StoredTable(spark, output).replace(spark.range(2))
    assert ids(StoredTable(spark, output).read()) == [0, 1]


def test_append_once_skips_replayed_batch(spark, output):
    table = StoredTable(spark, output)
    for batch_id in (1, 1, 11):
        table.append_once(spark.range(batch_id, batch_id + 1), batch_id)
    assert ids(table.read()) == [1, 11]


def test_small_batches_are_compacted_without_losing_or_duplicating_rows(
    spark, output, monkeypatch
):
    monkeypatch.setattr(store, "_MERGE_AFTER_COMMITS", 3)
    table = StoredTable(spark, output)
    table.replace(spark.range(-1, 0))
    for batch_id in sorted(2 * list(range(13))):
        table.append_once(
            spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
    reopened = StoredTable(spark, output)
    kinds = [commit_dir.rpartition("-")[2] for commit_dir in reopened.commits()]
    assert kinds == ["full", "tier2from2", "tier1from15", "batch12"]
    assert ids(reopened.read()) == list(range(-1, 13))


def test_compaction_is_atomic_and_skips_large_commits(spark, output, monkeypatch):
    monkeypatch.setattr(store, "_MERGE_AFTER_COMMITS", 2)
    table = OutputFolder(spark, output).table("rows")
    table.append(spark.range(2))
    table.append(spark.range(2, 4))
    with monkeypatch.context() as patch:
        patch.setattr(store, "_COMPACTED_FILE_BYTES", 1)
        table.compact()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        crash_after_commits(patch, "rows", 1)
        table.compact()
    assert (len(table.commits()), ids(table.read())) == (2, [0, 1, 2, 3])
    table.compact()
    assert (len(table.commits()), ids(table.read())) == (1, [0, 1, 2, 3])


def test_row_group_size_is_configurable(spark, output):
    StoredTable(spark, output, group_rows=256).replace(
        spark.range(1_000, numPartitions=1)
    )
    (file,) = Path(output).glob("*/*.parquet")
    assert pq.ParquetFile(file).num_row_groups == 4


def test_missing_broadcasts_small_batch_to_avoid_shuffling_large_table(spark, output):
    table = StoredTable(spark, output)
    table.replace(spark.range(50_000))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        missing_df = table.missing(spark.range(49_998, 50_002), ["id"])
        assert "BroadcastHashJoin LeftSemi" in get_physical_plan(missing_df)
        assert ids(missing_df) == [50_000, 50_001]


def test_missing_table_error_identifies_table(spark, output):
    with pytest.raises(FileNotFoundError, match="job output"):
        StoredTable(spark, output).read()


@pytest.mark.parametrize(
    "base_rows, kinds", [(1, ["full", "added"]), (100_000, ["full", "merged", "added"])]
)
def test_upsert_keeps_latest_row_and_rewrites_table_only_for_large_changes(
    spark, output, base_rows, kinds
):
    table = OutputFolder(spark, output).keyed_table("rows", ["key"])
    expected = dict.fromkeys(range(base_rows), -1)
    table.upsert(
        spark.range(base_rows, numPartitions=1).selectExpr("id AS key", "-1L AS value")
    )
    for i in range(17):
        changes = {i % 5: i, 10 + i: i, 99: None if i % 2 else i}
        table.upsert(
            create_small_dataframe(
                spark, {"key": list(changes), "value": list(changes.values())}
            )
        )
        expected |= changes
        if i in (0, 1, 14, 15, 16):
            assert sorted(table.read().collect()) == sorted(expected.items())
    assert [commit_dir.rsplit("-")[-1] for commit_dir in table.commits()] == kinds


def test_partitioned_table_preserves_schema_even_when_empty(spark, output):
    for count in (0, 2):
        df = spark.range(count).selectExpr("id AS part", "'x' AS value")
        StoredTable(spark, output).replace(df, ["part"])
        stored_df = StoredTable(spark, output).read()
        assert (stored_df.dtypes, stored_df.count()) == (df.dtypes, count)


def test_pin_rejects_changed_settings_only_when_resuming(spark, output):
    folder = OutputFolder(spark, output)
    folder.pin({"size": 64}, resuming=False)
    folder.pin({"size": 256}, resuming=False)
    folder.pin({"size": 256}, resuming=True)
    with pytest.raises(SettingsChangedError, match="256.*64"):
        folder.pin({"size": 64}, resuming=True)


def test_stage_writes_to_checkpoint_dir(spark):
    staged_df = stage(spark.range(4))
    assert ids(staged_df) == [0, 1, 2, 3]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "job")


def test_create_file_atomically_does_not_overwrite(spark, output):
    storage.create_file_atomically(spark, f"{output}/note", "é".encode())
    with pytest.raises(FileExistsError):
        storage.create_file_atomically(spark, f"{output}/note", b"other")
    assert storage.read_text(spark, f"{output}/note") == "é"


@pytest.mark.parametrize(
    "location", ["/a b/100%", "file:/a b/100%", "file:///a b/100%"]
)
def test_resolve_filesystem_treats_local_paths_literally(location):
    assert resolve_filesystem(location)[1] == "/a b/100%"


@pytest.mark.parametrize("path", ["../escaped", "/absolute", "a/./b"])
def test_write_files_rejects_path_traversal(spark, output, path):
    df = spark.createDataFrame([(path, b"x")], "path STRING, content BINARY")
    with pytest.raises(Exception, match="not a plain path"):
        write_files(df, OutputFolder(spark, output), "content")
    assert not [
        entry
        for entry in Path(output).parent.rglob("*")
        if entry.name in ("escaped", "absolute", "b")
    ]
