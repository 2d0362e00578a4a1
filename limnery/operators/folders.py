"""Summarize checkpoints and previous grid runs from a listing of workspace folders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnery.functions import names
from limnery.functions.arrays import constant_array


def compute_next_run_folders(
    listing: DataFrame, checkpoint_steps: Sequence[int]
) -> DataFrame:
    """Return the count of ``runs``, the ``next_number`` and the next ``folder_name`` per workspace and checkpoint.

    Run numbers always increase; gaps are not reused.
    """
    run_name = F.when(F.col("folder") == names.GRIDS_FOLDER, F.col("entry_name"))
    runs = listing.select(
        "workspace_id",
        names.parse_run_folder_step(run_name).alias("step"),
        names.parse_run_number(run_name).alias("number"),
    )

    def summarize_step(step: int):
        run_number = F.when(F.col("step") == step, F.col("number"))
        return F.struct(
            F.lit(step).cast("long").alias("checkpoint_step"),
            F.count(run_number).alias("runs"),
            F.nvl(F.max(run_number) + 1, F.lit(0)).alias("next_number"),
        )

    summaries = runs.groupBy("workspace_id").agg(
        F.array(*map(summarize_step, checkpoint_steps)).alias("checkpoints")
    )
    return summaries.select("workspace_id", F.inline("checkpoints")).withColumn(
        "folder_name", names.format_run_folder_name("checkpoint_step", "next_number")
    )


def summarize_checkpoints(
    listing: DataFrame, expected_steps: Sequence[int]
) -> DataFrame:
    """Return the number of ``checkpoints``, the ``latest_step`` and the ``missing_steps`` per workspace."""
    step = F.when(
        F.col("folder") == names.MODEL_FOLDER, names.parse_checkpoint_step("entry_name")
    )
    expected = constant_array(sorted(expected_steps), "long")
    found = F.collect_set(
        F.when(F.array_contains(expected, F.col("step")), F.col("step"))
    )
    return (
        listing.select("workspace_id", step.alias("step"))
        .distinct()
        .groupBy("workspace_id")
        .agg(
            F.count("step").alias("checkpoints"),
            F.max("step").alias("latest_step"),
            F.array_except(expected, found).alias("missing_steps"),
        )
    )


def find_missing_checkpoints(listing: DataFrame, steps: Sequence[int]) -> DataFrame:
    """Return each workspace's ``missing`` checkpoints among ``steps``, matching the exact names a loader expects."""
    expected = constant_array(
        [names.CHECKPOINT_FORMAT % step for step in steps], "string"
    )
    is_expected = (F.col("folder") == names.MODEL_FOLDER) & F.array_contains(
        expected, F.col("entry_name")
    )
    found = F.collect_set(F.when(is_expected, F.col("entry_name")))
    return listing.groupBy("workspace_id").agg(
        F.array_except(expected, found).alias("missing")
    )
