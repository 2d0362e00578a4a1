"""Streaming jobs that monitor training and rendering progress."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnery.defaults import GRID_GUIDANCE_SCALES, GRID_INFERENCE_STEPS, MAX_STEPS
from limnery.operators.losses import (
    example_count,
    mean_squared_error,
    compute_valid_errors,
)
from limnery.operators.renders import (
    CELL_KEY,
    upsert_latest_renders,
    build_settings_grid,
    filter_by_settings,
)
from limnery.runtime.store import OutputFolder
from limnery.sources.tables import DataDir, stream_table
from limnery.streaming.runner import (
    deduplicate_stream,
    for_each_batch,
    has_stream_started,
)

_HOUR_SECONDS = 3_600


def stream_training_loss(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Aggregate loss and progress per run and UTC hour into the keyed table ``hours``. Late rows update their hour."""
    epoch_seconds = F.unix_seconds("logged_at")
    hour_start = F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(_HOUR_SECONDS))
    ).alias("hour_start")
    examples_df = compute_valid_errors(
        stream_table(spark, data_dir, "denoiser_outputs", files_per_batch)
    ).select("output_id", "run_id", hour_start, "step", "squared_error", "elements")
    hourly_df = (
        deduplicate_stream(examples_df, "output_id")
        .groupBy("run_id", "hour_start")
        .agg(example_count(), F.max("step").alias("last_step"), mean_squared_error())
    )
    return _upsert_aggregates(
        hourly_df,
        OutputFolder(spark, output, "stream_training_loss"),
        "hours",
        ["run_id", "hour_start"],
    )


def stream_grid_completion(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    checkpoint_step: int = MAX_STEPS,
    step_counts: Sequence[int] = GRID_INFERENCE_STEPS,
    guidance_scales: Sequence[float] = GRID_GUIDANCE_SCALES,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Track the completion time of each prompt's parameter grid in the keyed table ``grids``.

    A grid is complete once every cell has a successful render. Failed attempts do not reset progress.
    """
    folder = OutputFolder(spark, output, "stream_grid_completion")
    settings = build_settings_grid([checkpoint_step], step_counts, guidance_scales)
    folder.pin({"settings": settings}, resuming=has_stream_started(folder))
    attempts_df = filter_by_settings(
        stream_table(spark, data_dir, "render_results", files_per_batch), settings
    )
    outcomes_df = attempts_df.withColumn(
        "done_at", F.when(F.col("image").isNotNull(), F.col("finished_at"))
    ).drop("image")
    completion_times = F.array_compact(
        F.array(
            *(
                F.min(F.when(setting.matches(), F.col("done_at")))
                for setting in settings
            )
        )
    )
    grids_df = (
        deduplicate_stream(outcomes_df, "render_id")
        .groupBy("entry_id")
        .agg(
            F.count("*").alias("attempts"),
            F.size(completion_times).alias("cells_done"),
            F.when(
                F.size(completion_times) == len(settings), F.array_max(completion_times)
            ).alias("completed_at"),
        )
    )
    return _upsert_aggregates(grids_df, folder, "grids", ["entry_id"])


def stream_upsert_renders(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert the latest image for each grid cell into the keyed table ``current`` as render results arrive."""
    folder = OutputFolder(spark, output, "stream_upsert_renders")
    table = folder.keyed_table("current", CELL_KEY)
    attempts_df = stream_table(spark, data_dir, "render_results", files_per_batch)
    for_each_batch(
        attempts_df,
        folder,
        lambda batch_df, _: upsert_latest_renders(table, batch_df),
        "append",
    )
    return table.read().drop("image")


def _upsert_aggregates(
    aggregates_df: DataFrame, folder: OutputFolder, table_name: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert the groups updated by each micro-batch. Values are running totals, so replaying a batch is idempotent."""
    table = folder.keyed_table(table_name, keys)
    for_each_batch(
        aggregates_df, folder, lambda updates_df, _: table.upsert(updates_df), "update"
    )
    return table.read()
