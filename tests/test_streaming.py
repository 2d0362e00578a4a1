"""Tests for streaming jobs: micro-batching, crashes, replays and checkpoint recovery."""

import os
from pathlib import Path

import pytest

from limnery.errors import InputError
from limnery.runtime.store import OutputFolder
from limnery.sources.tables import Project, read_table
from limnery.streaming import captions, clusters, progress
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_by_key
from tests.support.tables import (
    ARROW_SCHEMAS,
    SAMPLE_PNG,
    read_rows,
    record,
    write_project,
    write_table,
)

SOURCE_TABLE_BY_JOB = {
    captions.stream_ingest_captions: "caption_records",
    captions.stream_take_captions: "caption_records",
    captions.stream_embed_captions: "caption_records",
    captions.cluster_streamed_caption_lists: "caption_lists",
    captions.prepare_streamed_training_set: "caption_lists",
    clusters.stream_assign_clusters: "caption_vectors",
    clusters.stream_label_counts: "cluster_rows",
    progress.stream_training_loss: "denoiser_outputs",
    progress.stream_grid_completion: "render_results",
    progress.stream_upsert_renders: "render_results",
}


def delete_last_checkpoint_commit(output: str) -> None:
    """Simulate a crash after the sink has written a batch but before the checkpoint commit."""
    commits_dir = Path(output, "progress", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def write_project_without_source(project_dir, odd_dir: str, source: str) -> str:
    Path(project_dir, f"{source}.parquet").mkdir()
    return write_project(
        project_dir,
        **{name: read_rows(odd_dir, name) for name in ARROW_SCHEMAS if name != source},
    )


@pytest.mark.parametrize("job", SOURCE_TABLE_BY_JOB)
def test_result_is_unaffected_by_batching_duplicates_and_crash(
    spark, odd_dir, tmp_path, output, job
):
    source = SOURCE_TABLE_BY_JOB[job]
    rows = read_rows(odd_dir, source)
    project = write_project_without_source(tmp_path, odd_dir, source)
    write_table(project, source, rows[2::3])
    write_table(project, source, rows[1::3])
    job(spark, project, files_per_batch=1, output=output)
    delete_last_checkpoint_commit(output)
    # cluster_rows has no key to deduplicate on, so redelivered rows would be counted twice.
    write_table(
        project, source, rows[::3] + ([] if source == "cluster_rows" else rows[2::6])
    )
    assert_same_rows(
        job(spark, project, files_per_batch=1, output=output), job(spark, odd_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        job
        for job in SOURCE_TABLE_BY_JOB
        if job is not captions.cluster_streamed_caption_lists
    ],
)
def test_empty_source_returns_no_rows_with_same_schema(spark, odd_dir, tmp_path, job):
    result_df = job(
        spark, write_project_without_source(tmp_path, odd_dir, SOURCE_TABLE_BY_JOB[job])
    )
    assert result_df.collect() == []
    assert result_df.dtypes == job(spark, odd_dir).dtypes


def test_stream_leaves_session_config_unchanged(spark, odd_dir):
    original_conf = spark.conf.getAll
    clusters.stream_label_counts(spark, odd_dir)
    assert spark.conf.getAll == original_conf


def test_ingest_partitions_by_status_and_split(spark, odd_dir, output):
    captions.stream_ingest_captions(spark, odd_dir, output=output)
    rows = plain.read_caption_rows(odd_dir)
    landed_df = spark.read.parquet(f"{output}/landed")
    reasons = {
        key: plain.get_rejection_reason(row)
        for key, row in rows.items()
        if plain.get_rejection_reason(row) not in (None, "bad_image")
    }
    assert (
        dict(
            landed_df.filter("status != 'ok'").select("caption_id", "status").collect()
        )
        == reasons
    )
    validation_df = spark.read.parquet(
        f"{output}/landed/status=ok/split=validation"
    ).select("caption_id", "image")
    assert dict(validation_df.collect()) == {
        key: row["image"]
        for key, row in rows.items()
        if row["split"] == "validation" and key not in reasons
    }


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_take_captions_prefers_earlier_files_and_stops_at_limit(
    spark, tmp_path, output, files_per_batch
):
    def write_and_take(*keys_per_file: list[int]) -> list[tuple]:
        for keys in keys_per_file:
            write_table(
                tmp_path,
                "caption_records",
                [record(key, f"kite {key}") for key in keys] + [record(0, None)],
            )
        selected_df = captions.stream_take_captions(
            spark, str(tmp_path), size=5, files_per_batch=files_per_batch, output=output
        )
        return sorted(selected_df.select("slot", "caption_id").collect())

    assert write_and_take([90, 80, 90]) == list(enumerate([80, 90]))
    assert write_and_take([80, 70, 60], [3, 2, 70], [1]) == list(
        enumerate([2, 60, 70, 80, 90])
    )
    delete_last_checkpoint_commit(output)
    assert write_and_take([4]) == list(enumerate([2, 60, 70, 80, 90]))


def test_take_captions_returns_exactly_1000_source_rows_from_long_stream(
    spark, data_dir
):
    selected = collect_by_key(
        "caption_id", captions.stream_take_captions(spark, data_dir)
    )
    rows = plain.read_caption_rows(data_dir)
    assert [selected[key]["slot"] for key in sorted(selected)] == list(range(1_000))
    assert all(
        (row["image_id"], row["caption"], "train")
        == (rows[key]["image_id"], rows[key]["caption"], rows[key]["split"])
        for key, row in selected.items()
    )


def test_label_counts_are_published_after_each_micro_batch(spark, tmp_path, output):
    write_project(tmp_path, cluster_labels=[(1, "kites")], cluster_rows=[(1, "a", 1)])
    clusters.stream_label_counts(
        spark,
        write_project(tmp_path, cluster_rows=[(1, "a", 1)] * 2),
        files_per_batch=1,
        output=output,
    )
    snapshots = [
        spark.read.parquet(str(commit_dir)).collect()
        for commit_dir in sorted(Path(output, "counts").iterdir())
    ]
    assert snapshots == [[("kites", 1, 1)], [("kites", 3, 1)]]


@pytest.mark.parametrize(
    "job",
    [captions.cluster_streamed_caption_lists, captions.prepare_streamed_training_set],
)
def test_limit_is_enforced_across_batches_and_restarts(spark, tmp_path, output, job):
    project = write_project(tmp_path, caption_records=[record(1, "kite")])
    ids_per_run = []
    for keys in ([1, 2, 2], [2, 3, 4, 5], [6]):
        write_table(
            project,
            "caption_lists",
            [(key, 1, SAMPLE_PNG, [f"kite {key}"], "train") for key in keys],
        )
        ids_per_run.append(
            set(
                collect_by_key(
                    "caption_id", job(spark, project, limit=4, output=output)
                )
            )
        )
    assert {1, 2} == ids_per_run[0] < ids_per_run[1] == ids_per_run[2]
    assert len(ids_per_run[2]) == 4


def test_ingest_preserves_arbitrary_split_names(spark, tmp_path):
    splits = ["", " ", "a/b", "100%", "x=1", "007", "..", "_hidden", "null"]
    project = write_project(
        tmp_path,
        caption_records=[
            record(key, "", split=name) for key, name in enumerate(splits)
        ],
    )
    landed_df = captions.stream_ingest_captions(spark, project).select(
        "caption_id", "split"
    )
    assert sorted(landed_df.collect()) == list(enumerate(splits))


def test_backfilled_file_with_old_mtime_is_ingested(spark, tmp_path, output):
    captions.stream_ingest_captions(
        spark, write_project(tmp_path, caption_records=[record(1, "")]), output=output
    )
    project = write_project(tmp_path, caption_records=[record(2, "")])
    os.utime(max(tmp_path.glob("caption_records.parquet/*")), (1, 1))
    assert captions.stream_ingest_captions(spark, project, output=output).count() == 2


def test_stream_rejects_source_table_that_is_not_append_only(spark, odd_dir, output):
    OutputFolder(spark, output).table("rows").replace(
        read_table(spark, odd_dir, "cluster_rows")
    )
    with pytest.raises(InputError, match="only grows"):
        clusters.stream_label_counts(
            spark, Project(odd_dir, {"cluster_rows": f"{output}/rows"})
        )
