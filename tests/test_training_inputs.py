"""Tests for the pipeline from image files to training steps and examples. All images, even corrupt ones, are synthetic."""

import itertools
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from limnery.plans.captions import validate_captions
from limnery.plans.diffusion import assemble_training_examples
from limnery.plans.encodings import encode_image_latents
from limnery.plans.training import train_denoiser
from limnery.sources.picture_files import read_picture_folder
from tests.support import plain
from tests.support.compare import collect_rows
from tests.support.pictures import encode_png, make_gradient_image
from tests.support.probes import count_shuffles, writing_tasks, written_plans
from tests.support.tables import read_rows, write_project


def convert_png_to_jpeg(spark, png_bytes: bytes) -> bytes:
    image_io = spark._jvm.javax.imageio.ImageIO
    output_stream = spark._jvm.java.io.ByteArrayOutputStream()
    image_io.write(
        image_io.read(spark._jvm.java.io.ByteArrayInputStream(png_bytes)),
        "jpg",
        output_stream,
    )
    return bytes(output_stream.toByteArray())


def test_small_image_files_are_coalesced_into_few_tasks(spark, tmp_path):
    png_bytes = encode_png(make_gradient_image(5, 4, 0))
    contents = [b"", convert_png_to_jpeg(spark, png_bytes)] + [png_bytes] * 2_000
    for image_id, content in enumerate(contents):
        (tmp_path / f"{image_id}.png").write_bytes(content)

    with writing_tasks() as task_counts:
        images = dict(read_picture_folder(spark, str(tmp_path)).collect())
    assert plain.decode_rgb(images.pop(1)).shape == (4, 5, 3)
    assert images == {
        image_id: content for image_id, content in enumerate(contents) if image_id != 1
    }
    assert max(task_counts) <= 2 * spark.sparkContext.defaultParallelism


def test_examples_are_stored_in_batch_order_with_token_ids_and_independent_noise(
    spark, data_dir, output
):
    rows = collect_rows(assemble_training_examples(spark, data_dir, output=output))
    moments = {
        image_id: (np.array(mean), np.clip(logvar, -30, 20))
        for image_id, mean, logvar in read_rows(data_dir, "image_latents")
        if plain.is_finite_array(mean)
        and plain.is_finite_array(logvar)
        and len(mean) == len(logvar)
    }
    captions = {
        key: row
        for key, row in plain.read_training_captions(data_dir).items()
        if row["image_id"] in moments
    }
    for epoch in (0, 1):
        files = sorted(Path(output).glob(f"examples/*/epoch={epoch}/*.parquet"))
        stored_rows = [
            row
            for file in files
            for row in pq.ParquetFile(file).read(["caption_id", "batch"]).to_pylist()
        ]
        expected_order = plain.shuffle_keys(captions, 42, epoch)
        assert stored_rows == [
            {"caption_id": key, "batch": index // 8}
            for index, key in enumerate(expected_order)
        ]

    tokenize = plain.token_ids(data_dir)
    alphas_cumprod = np.cumprod(1 - np.linspace(0.0001, 0.02, 1000))
    for row in rows:
        caption = captions[row["caption_id"]]
        alpha_bar = alphas_cumprod[row["timestep"]]
        mean, logvar = moments[caption["image_id"]]
        latent = 0.18215 * (mean + np.exp(logvar / 2) * row["draw"])
        assert np.allclose(
            row["noisy"],
            alpha_bar**0.5 * latent + (1 - alpha_bar) ** 0.5 * np.array(row["noise"]),
            atol=1e-5,
        )
        assert row["input_ids"] == tokenize(caption["caption"])
    latent_noise, diffusion_noise = (
        np.concatenate([row[column] for row in rows]) for column in ("draw", "noise")
    )
    assert np.cov(latent_noise, diffusion_noise) == pytest.approx(np.eye(2), abs=0.02)
    assert len({tuple(row["draw"]) for row in rows}) == len(rows)


@pytest.mark.parametrize("job", [encode_image_latents])
def test_image_selection_uses_one_shuffle_with_no_preceding_sort(spark, odd_dir, job):
    with written_plans() as plans:
        job(spark, odd_dir, image_size=8)
    assert count_shuffles("image", plans) == 1
    assert not any(") Sort" in plan.partition(") Exchange")[0] for plan in plans)
