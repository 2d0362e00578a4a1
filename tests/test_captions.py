"""Tests for caption reading, validation, merging and sampling behavior not covered by the reference SQL."""

import shutil
from collections import Counter
from pathlib import Path

import pytest

from limnery.errors import InputError, InvalidRowError, SchemaMismatchError
from limnery.plans.captions import (
    lean_captions,
    lean_captions_from_lists,
    merge_caption_releases,
    validate_captions,
)
from limnery.plans.samples import nested_samples, sample_captions, take_first_captions
from limnery.runtime.store import OutputFolder
from limnery.sources.captions import read_caption_texts
from limnery.streaming.captions import stream_ingest_captions
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_by_key, collect_rows
from tests.support.probes import (
    get_physical_plan,
    rows_seen_by_python,
    count_shuffled_rows,
    crash_after_commits,
    written_frames,
)
from tests.support.tables import SAMPLE_PNG, record, write_project


@pytest.mark.parametrize(
    "job, column",
    [
        (lean_captions, "sentences "),
        (stream_ingest_captions, "sentences "),
        (lean_captions_from_lists, "sentences_raw"),
    ],
)
def test_wrong_layout_raises_schema_mismatch(spark, odd_dir, tmp_path, job, column):
    shutil.copytree(
        f"{odd_dir}/caption_lists.parquet", tmp_path / "caption_records.parquet"
    )
    shutil.copytree(
        f"{odd_dir}/caption_records.parquet", tmp_path / "caption_lists.parquet"
    )
    with pytest.raises(SchemaMismatchError, match=f"{column}.*missing"):
        job(spark, str(tmp_path))


def test_single_file_with_wrong_layout_raises_schema_mismatch(spark, odd_dir, tmp_path):
    project = write_project(tmp_path, caption_records=[record(1, "a kite")])
    shutil.copy(
        f"{odd_dir}/caption_lists.parquet/part-000.parquet",
        f"{project}/caption_records.parquet/stray.parquet",
    )
    with pytest.raises(SchemaMismatchError, match="also holds.*sentences_raw"):
        lean_captions(spark, project)
    spark.sql("SELECT 'flat text' AS sentences").write.parquet(
        f"{project}/caption_records.parquet", mode="append"
    )
    with pytest.raises(SchemaMismatchError, match="disagree"):
        lean_captions(spark, project)


def test_unknown_layout_raises_input_error(spark, odd_dir):
    with pytest.raises(InputError, match="nested, list"):
        lean_captions(spark, odd_dir, layout="flat")


def test_read_caption_texts_prunes_image_column_and_pushes_down_split_filter(
    spark, odd_dir
):
    plan = get_physical_plan(read_caption_texts(spark, odd_dir))
    assert (
        "ReadSchema: struct<caption_id:bigint,image_id:bigint,sentences:struct<raw:string>,split:string>"
        in plan
    )
    assert "EqualTo(split,train)" in plan


def test_source_partitioned_by_split_matches_unpartitioned_source(
    spark, data_dir, tmp_path
):
    spark.read.parquet(f"{data_dir}/caption_records.parquet").write.parquet(
        f"{tmp_path}/caption_records.parquet", partitionBy="split"
    )
    assert_same_rows(
        take_first_captions(spark, str(tmp_path)), take_first_captions(spark, data_dir)
    )
    assert_same_rows(
        stream_ingest_captions(spark, str(tmp_path)),
        stream_ingest_captions(spark, data_dir),
    )


def test_validation_reports_invalid_rows_and_partitions_output_by_status(
    spark, any_dir, output
):
    source_rows = {
        (layout, caption_id): row
        for layout in ("nested", "list")
        for caption_id, row in plain.read_caption_rows(any_dir, layout).items()
    }
    expected = [
        {
            "layout": layout,
            "caption_id": caption_id,
            "image_id": row["image_id"],
            "split": row["split"],
            "reason": plain.get_rejection_reason(row),
        }
        for (layout, caption_id), row in source_rows.items()
        if plain.get_rejection_reason(row)
    ]
    assert {row["reason"] for row in expected} == {
        "missing_caption",
        "missing_image",
        "bad_image",
    }
    assert_same_rows(validate_captions(spark, any_dir, output=output), expected)
    (valid_partition,) = Path(output).glob("rows/*/status=ok")
    stored_images = {
        (row["layout"], row["caption_id"]): row["image"]
        for row in collect_rows(spark.read.parquet(str(valid_partition)))
    }
    assert stored_images == {
        key: row["image"]
        for key, row in source_rows.items()
        if not plain.get_rejection_reason(row)
    }


def test_validation_checks_each_row_once_and_shuffles_only_duplicates(
    spark, tmp_path, as_if_large
):
    records = [record(caption_id, "a kite") for caption_id in range(500)]
    list_rows = [
        (caption_id, 1, SAMPLE_PNG, ["a kite"], "train") for caption_id in range(100)
    ]
    project = write_project(
        tmp_path, caption_records=records + records[:3] * 200, caption_lists=list_rows
    )
    write_project(tmp_path, caption_records=records[2:5])
    with written_frames() as written_dfs:
        validate_captions(spark, project)
    # The first file has all five duplicated ids and the second has three; each shuffles one row per id.
    assert sum(count_shuffled_rows("image", df) for df in written_dfs) == 5 + 3
    assert sum(map(rows_seen_by_python, written_dfs)) == 500 + 600 + 100 + 3


def test_validation_drops_only_exact_duplicates_regardless_of_id(
    spark, tmp_path, output
):
    # Synthetic rows that have a null id, or share an id without being exact duplicates.
    records = [
        record(1, "a kite"),
        record(1, "a boat"),
        record(1, "a kite", b""),
        record(None, "a kite"),
        record(None, None),
        record(2, "", None, image_id=None, split=None),
    ]
    list_rows = [
        (1, 1, SAMPLE_PNG, ["a kite"], "train"),
        (None, 1, SAMPLE_PNG, [], "train"),
    ]
    project = write_project(
        tmp_path,
        caption_records=[*records, *records[::2], record(3, " ")],
        caption_lists=list_rows,
    )
    write_project(tmp_path, caption_records=records[3:])
    assert validate_captions(spark, project, output=output).count() == 4
    stored_df = (
        OutputFolder(spark, output)
        .table("rows")
        .read()
        .select("layout", "caption_id", "caption", "status")
    )
    assert Counter(map(tuple, stored_df.collect())) == {
        ("nested", 1, "a kite", "ok"): 1,
        ("nested", 1, "a boat", "ok"): 1,
        ("nested", 1, "a kite", "bad_image"): 1,
        ("nested", None, "a kite", "ok"): 1,
        ("nested", None, None, "missing_caption"): 1,
        ("nested", 2, "", "missing_image"): 1,
        ("nested", 3, " ", "ok"): 1,
        ("list", 1, "a kite", "ok"): 1,
        ("list", None, None, "missing_caption"): 1,
    }


def test_validation_of_empty_input_writes_empty_table(spark, empty_dir, output):
    assert validate_captions(spark, empty_dir, output=output).isEmpty()
    assert OutputFolder(spark, output).table("rows").read().isEmpty()


def test_strict_validation_raises_on_invalid_row_and_writes_nothing(
    spark, tmp_path, output
):
    project = write_project(tmp_path, caption_records=[record(1, "")], caption_lists=[])
    assert validate_captions(spark, project, strict=True).isEmpty()
    write_project(
        tmp_path,
        caption_records=[record(2, "made-up picture, cut off", SAMPLE_PNG[:40])],
    )
    with pytest.raises(InvalidRowError, match="caption 2 .*bad_image"):
        validate_captions(spark, project, strict=True, output=output)
    assert not Path(output).exists()


def test_merge_is_atomic_and_idempotent(spark, odd_dir, output, monkeypatch):
    table = OutputFolder(spark, output).keyed_table("captions", ["caption_id"])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        crash_after_commits(patch, "captions", 1)
        merge_caption_releases(spark, odd_dir, output=output)
    assert_same_rows(table.read(), read_caption_texts(spark, odd_dir, split=None))

    merged_df = merge_caption_releases(spark, odd_dir, output=output)
    assert {row.action for row in merged_df.collect()} == {
        "kept",
        "inserted",
        "updated",
        "unchanged",
    }
    assert_same_rows(table.read(), merged_df.drop("action"))

    rerun_df = merge_caption_releases(spark, odd_dir, output=output)
    assert {row.action for row in rerun_df.collect()} == {"kept", "unchanged"}
    assert_same_rows(table.read(), merged_df.drop("action"))
    assert spark.read.parquet(table.commits()[-1]).isEmpty()


def test_nested_sample_is_read_with_partition_pruning_and_includes_images(
    spark, odd_dir, output
):
    nested_samples(spark, odd_dir, sizes=[60, 5, 20], output=output)
    sample_df = (
        OutputFolder(spark, output)
        .table("samples")
        .read()
        .filter("smallest_sample <= 20")
    )
    assert "PartitionFilters: [isnotnull(smallest_sample" in get_physical_plan(
        sample_df
    )
    source_rows = plain.read_caption_rows(odd_dir)
    assert dict(sample_df.select("caption_id", "image").collect()) == {
        caption_id: source_rows[caption_id]["image"]
        for caption_id in collect_by_key(
            "caption_id", sample_captions(spark, odd_dir, size=20)
        )
    }
