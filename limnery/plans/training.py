"""Training job for a linear noise predictor, which can be fitted entirely in Spark."""

import itertools

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnery.defaults import ENCODER_BATCH_SIZE, IMAGE_SIZE, TRAIN_SPLIT
from limnery.errors import EmptyInputError
from limnery.functions.arrays import constant_array
from limnery.functions.names import CHECKPOINT_FORMAT, FINAL_MODEL, MODEL_FOLDER
from limnery.functions.pixels import resize_and_crop
from limnery.functions.status import filter_valid_rows
from limnery.models import ImageEncoder, SentenceEncoder, stand_ins
from limnery.operators.batching import Schedule, count_visits
from limnery.operators.denoiser import (
    Denoiser,
    SufficientStats,
    compute_sufficient_stats,
)
from limnery.operators.encoding import embed
from limnery.operators.pictures import with_picture_keys
from limnery.operators.validation import check_rows
from limnery.runtime.store import (
    OutputFolder,
    drop_staged,
    create_small_dataframe,
    stage,
)
from limnery.sources.captions import read_captions
from limnery.sources.tables import DataDir


def train_denoiser(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    schedule: Schedule = Schedule(),
    text_encoder: SentenceEncoder | None = None,
    image_encoder: ImageEncoder | None = None,
    image_size: int = IMAGE_SIZE,
    held_out_split: str = "validation",
    layout: str = "nested",
    output: str | None = None,
) -> DataFrame:
    """Fit a text-conditioned linear noise predictor on the shuffled batches of a full training run.

    Each checkpoint is the closed-form fit to all samples scheduled up to its step,
    so there is no optimizer and the learning rate has no effect. This is the baseline for a neural
    network, which is trained outside Spark. Writes ``model/<checkpoint name>`` and ``model/final``,
    and returns each model's expected loss on its training samples and on the held-out split.
    """
    folder = OutputFolder(spark, output, "train_denoiser")
    source_df = read_captions(spark, data_dir, layout).filter(
        F.col("split").isin(TRAIN_SPLIT, held_out_split)
    )
    valid_df = stage(
        with_picture_keys(filter_valid_rows(check_rows(source_df.drop("image_id"))))
    )
    captions_df = valid_df.drop("image").distinct()
    embedded_df = stage(
        embed(
            captions_df,
            text_encoder or stand_ins.word_hash_encoder(),
            ENCODER_BATCH_SIZE,
        ).drop("caption")
    )
    train_df = embedded_df.filter(F.col("split") == TRAIN_SPLIT)
    train_count = train_df.count()
    if not train_count:
        raise EmptyInputError(
            "there are no training captions with a decodable picture to learn from"
        )

    # Group 0 is the held-out split; the others are the intervals between checkpoints.
    steps = schedule.checkpoint_steps()
    last_step = schedule.last_step(train_count)
    interval_idx = F.array_position(
        constant_array(steps, "long"), F.col("checkpoint_step")
    )
    visits_df = count_visits(train_df, train_count, schedule).select(
        interval_idx.alias("group"), "picture_key", "embedding", "visits"
    )
    held_out_df = embedded_df.filter(F.col("split") == held_out_split).select(
        F.lit(0), "picture_key", "embedding", F.lit(1)
    )
    held_out_stats, *interval_stats = compute_sufficient_stats(
        visits_df.union(held_out_df),
        len(steps) + 1,
        valid_df.select("picture_key", "image").dropna(),
        [resize_and_crop(image_size)],
        image_encoder or stand_ins.patch_image_encoder(),
    )
    drop_staged(valid_df, embedded_df)

    cumulative_stats = dict(
        zip(steps, itertools.accumulate(interval_stats, SufficientStats.plus))
    )
    checkpoints = [
        (CHECKPOINT_FORMAT % step, step, cumulative_stats[step])
        for step in steps
        if step <= last_step
    ]
    return _fit_and_save_models(
        [*checkpoints, (FINAL_MODEL, last_step, cumulative_stats[steps[-1]])],
        held_out_stats,
        folder,
    )


def _fit_and_save_models(
    checkpoints: list[tuple[str, int, SufficientStats]],
    held_out_stats: SufficientStats,
    folder: OutputFolder,
) -> DataFrame:
    """Fit and save a model for each (name, step, cumulative statistics) tuple, and return their losses."""
    names, steps, train_stats = zip(*checkpoints)
    models = [Denoiser.fit(stats) for stats in train_stats]
    for name, model in zip(names, models):
        folder.table(f"{MODEL_FOLDER}/{name}").replace(model.to_frame(folder.spark))
    report = {
        "checkpoint_name": names,
        "step": steps,
        "samples_seen": [stats.samples for stats in train_stats],
        "train_mse": [
            model.expected_mse(stats) for model, stats in zip(models, train_stats)
        ],
        "held_out_mse": pa.array(
            [model.expected_mse(held_out_stats) for model in models], pa.float64()
        ),
    }
    return create_small_dataframe(folder.spark, report)
