"""Tests for rerunning a job after its input or model has changed."""

from pathlib import Path

import pytest

from limnery.errors import SettingsChangedError
from limnery.plans.clustering import cluster_captions
from limnery.runtime.files import write_files
from limnery.runtime.store import OutputFolder
from limnery.streaming.captions import stream_embed_captions
from limnery.streaming.clusters import stream_assign_clusters
from tests.support.onnx_models import WORD_STATES, write_text_model
from tests.support.tables import record, write_project


def test_export_overwrites_own_files_and_backs_up_previous_content(spark, output):
    for content in (b"first", b"second"):
        df = spark.createDataFrame(
            [("a/sheet.svg", content)], "path STRING, content BINARY"
        ).coalesce(1)
        manifest_df = write_files(df, OutputFolder(spark, output), "content")
    assert (
        Path(output, "files/a/sheet.svg").read_bytes() == b"second"
        and manifest_df.first().file_bytes == 6
    )
    assert [
        path.read_bytes() for path in Path(output).glob("_earlier/*/sheet.svg")
    ] == [b"first"]


def test_stream_resume_raises_when_cluster_centers_change(spark, tmp_path, output):
    project = write_project(
        tmp_path,
        caption_vectors=[(1, [1.0])],
        cluster_centers=[(0, [0.0])],
        cluster_labels=[],
    )
    assert stream_assign_clusters(spark, project, dims=1, output=output).count() == 1
    write_project(tmp_path, cluster_centers=[(1, [1.0])])
    with pytest.raises(SettingsChangedError):
        stream_assign_clusters(spark, project, dims=1, output=output)


def test_end_to_end_jobs_load_encoder_by_name(spark, tmp_path):
    model_path = Path(write_text_model(tmp_path / "words"))
    project = write_project(tmp_path, caption_records=[record(1, "a kite")])
    embeddings_df = stream_embed_captions(
        spark, project, model_name=model_path.name, models_dir=str(model_path.parent)
    )
    assert len(embeddings_df.first().embedding) == WORD_STATES.shape[1]
    with pytest.raises(FileNotFoundError, match="sentence encoder 'absent'"):
        cluster_captions(
            spark, project, model_name="absent", models_dir=str(model_path.parent)
        )
