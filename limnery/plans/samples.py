"""Jobs that shuffle and sample the training captions deterministically, regardless of partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnery.defaults import (
    CLUSTERING_SAMPLE_SIZE,
    SEED,
    TRAIN_SPLIT,
    TRAINING_SAMPLE_SIZE,
    TRIAL_SAMPLE_SIZE,
)
from limnery.operators.ordering import with_shuffled_position
from limnery.operators.sampling import first_n_by_key, seeded_sample
from limnery.runtime.store import OutputFolder
from limnery.sources.captions import (
    deduplicate_captions,
    read_captions,
    read_caption_texts,
)
from limnery.sources.tables import DataDir


def shuffle_captions(
    spark: SparkSession, data_dir: DataDir, *, layout: str = "nested", seed: int = SEED
) -> DataFrame:
    """Assign each training caption its position in the seeded shuffle order shared by all samples."""
    return with_shuffled_position(
        read_caption_texts(spark, data_dir, layout).drop("split"), "caption_id", seed
    )


def sample_captions(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    size: int = TRIAL_SAMPLE_SIZE,
    layout: str = "nested",
    seed: int = SEED,
) -> DataFrame:
    """Sample exactly ``size`` training captions by taking the first rows in the seeded shuffle order."""
    return seeded_sample(
        read_caption_texts(spark, data_dir, layout).drop("split"),
        "caption_id",
        size,
        seed,
    )


def nested_samples(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    sizes: Sequence[int] = (
        TRIAL_SAMPLE_SIZE,
        CLUSTERING_SAMPLE_SIZE,
        TRAINING_SAMPLE_SIZE,
    ),
    layout: str = "nested",
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Draw the largest of several nested samples and tag each caption with the smallest sample containing it.

    Writes ``samples``, including images, partitioned by ``smallest_sample``, so the filter
    ``smallest_sample <= size`` scans only that sample's partitions.
    """
    captions_df = deduplicate_captions(
        read_captions(spark, data_dir, layout, TRAIN_SPLIT).drop("split")
    )
    sample_df = seeded_sample(captions_df, "caption_id", max(sizes), seed)
    smallest_sample = F.coalesce(
        *(F.when(F.col("position") < size, size) for size in sorted(sizes))
    )
    table = OutputFolder(spark, output, "nested_samples").table("samples")
    saved_df = table.replace(
        sample_df.withColumn("smallest_sample", smallest_sample), ["smallest_sample"]
    )
    return saved_df.select("caption_id", "image_id", "caption", "smallest_sample")


def take_first_captions(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    size: int = TRIAL_SAMPLE_SIZE,
    layout: str = "nested",
) -> DataFrame:
    """Return the first ``size`` training captions in source order (by id), for a quick trial run."""
    return first_n_by_key(
        read_caption_texts(spark, data_dir, layout).drop("split"), "caption_id", size
    )
