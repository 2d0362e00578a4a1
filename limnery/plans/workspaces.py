"""Checks on workspace folders and prompt lists, to run before rendering or resuming."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnery.defaults import CHECKPOINT_STEPS
from limnery.functions.text import slug
from limnery.operators import folders
from limnery.sources.tables import DataDir
from limnery.sources.workspaces import read_listing, read_prompts


def next_run_folder(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    checkpoint_steps: Sequence[int] = CHECKPOINT_STEPS
) -> DataFrame:
    """Return the next available numbered grid folder for each workspace and checkpoint."""
    return folders.compute_next_run_folders(
        read_listing(spark, data_dir), checkpoint_steps
    )


def checkpoint_inventory(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    checkpoint_steps: Sequence[int] = CHECKPOINT_STEPS
) -> DataFrame:
    """Report each workspace's latest checkpoint and any expected checkpoints that are missing."""
    return folders.summarize_checkpoints(
        read_listing(spark, data_dir), checkpoint_steps
    )


def slug_collisions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find prompts in a workspace whose grid file names collide, and the entry that would overwrite the others."""
    prompts_df = read_prompts(spark, data_dir)
    prompt_counts_df = prompts_df.groupBy("workspace_id", "prompt").agg(
        F.count("*").alias("uses"), F.max("entry_id").alias("last")
    )
    slug_counts_df = prompt_counts_df.groupBy(
        "workspace_id", slug("prompt").alias("slug")
    ).agg(
        F.sum("uses").alias("prompts"),
        F.count("*").alias("distinct_phrases"),
        F.max("last").alias("surviving_entry_id"),
    )
    return slug_counts_df.filter(F.col("prompts") > 1)
