"""Aggregate caption counts and merge caption releases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnery.runtime.store import KeyedTable

RELEASE_VALUES = ("image_id", "split", "caption")


def count_captions(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count delivered rows, captions and images per group.

    Counts roll up from captions to images to groups. Each level is partially aggregated before its
    shuffle, so neither a heavily duplicated row nor an image with many captions causes task skew.
    """
    per_caption_df = df.groupBy(*group_cols, "image_id", "caption_id").agg(
        F.count("*").alias("deliveries"),
        F.bool_or(F.col("caption").isNotNull()).alias("has_text"),
    )
    per_image_df = per_caption_df.groupBy(*group_cols, "image_id").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("captions"),
        F.count_if("has_text").alias("texts"),
    )
    return per_image_df.groupBy(*group_cols).agg(
        F.sum("deliveries").alias("delivered_rows"),
        F.sum("captions").alias("captions"),
        F.count("*").alias("images"),
        F.sum("texts").alias("captions_with_text"),
        F.max("captions").alias("max_captions_per_image"),
    )


def compare_releases(stored_df: DataFrame, release_df: DataFrame) -> DataFrame:
    """Return the result of upserting ``release_df`` into ``stored_df``, with each caption's ``action``."""
    old_df = stored_df.select("caption_id", F.struct(*RELEASE_VALUES).alias("old"))
    new_df = release_df.select("caption_id", F.struct(*RELEASE_VALUES).alias("new"))
    action = (
        F.when(F.col("new").isNull(), "kept")
        .when(F.col("old").isNull(), "inserted")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    value_cols = [F.coalesce("new", "old")[name].alias(name) for name in RELEASE_VALUES]
    return old_df.join(new_df, "caption_id", "full").select(
        "caption_id", *value_cols, action.alias("action")
    )


def merge_release(table: KeyedTable, release_df: DataFrame) -> DataFrame:
    """Upsert a release of complete rows in one commit, skipping unchanged rows, and return the actions."""
    stored_df = table.read()
    table.upsert(
        release_df.join(stored_df, ["caption_id", *RELEASE_VALUES], "left_anti")
    )
    return compare_releases(stored_df, release_df)
