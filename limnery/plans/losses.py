"""Jobs that break down the loss of logged training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnery.defaults import SAVE_EVERY_STEPS, VECTOR_DIMS
from limnery.operators.labels import with_labels
from limnery.operators.losses import (
    example_count,
    mean_squared_error,
    compute_valid_errors,
    with_squared_error,
)
from limnery.operators.noising import timestep_bucket
from limnery.plans.centers import assign_to_saved_centers
from limnery.sources.tables import DataDir, read_table


def loss_per_step(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each run's loss curve, with the number of invalid outputs skipped at each step."""
    outputs_df = with_squared_error(
        read_table(spark, data_dir, "denoiser_outputs")
    ).dropDuplicates(["output_id"])
    skipped_count = F.count_if(F.col("elements").isNull()).alias("skipped")
    return outputs_df.groupBy("run_id", "step").agg(
        example_count(), skipped_count, mean_squared_error()
    )


def loss_by_timestep(
    spark: SparkSession, data_dir: DataDir, *, save_every: int = SAVE_EVERY_STEPS
) -> DataFrame:
    """Compute the loss per run, checkpoint and timestep bucket (noise level)."""
    checkpoint_step = F.col("step") + F.pmod(-F.col("step"), F.lit(save_every))
    return (
        _read_valid_examples(spark, data_dir)
        .groupBy(
            "run_id",
            checkpoint_step.alias("checkpoint_step"),
            timestep_bucket().alias("timestep_from"),
        )
        .agg(example_count(), F.sum("elements").alias("elements"), mean_squared_error())
    )


def loss_by_label(
    spark: SparkSession, data_dir: DataDir, *, dims: int = VECTOR_DIMS
) -> DataFrame:
    """Compute each run's loss per label to find its weakest themes. Unlabeled examples are grouped under null.

    Errors are pre-aggregated per caption and then per cluster before each join, so frequently logged
    captions and large clusters do not cause join skew.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("squared_error", "elements")]
    total_examples = F.sum("examples").alias("examples")
    per_caption_df = (
        _read_valid_examples(spark, data_dir)
        .groupBy("run_id", "caption_id")
        .agg(example_count(), *sum_exprs)
    )
    assignments_df = assign_to_saved_centers(spark, data_dir, dims).select(
        "caption_id", "cluster_id"
    )
    clustered_df = per_caption_df.join(assignments_df, "caption_id", "left")
    per_cluster_df = clustered_df.groupBy("run_id", "cluster_id").agg(
        total_examples, *sum_exprs
    )
    labeled_df = with_labels(
        per_cluster_df, read_table(spark, data_dir, "cluster_labels")
    )
    return labeled_df.groupBy("run_id", "label").agg(
        total_examples, mean_squared_error()
    )


def _read_valid_examples(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return compute_valid_errors(
        read_table(spark, data_dir, "denoiser_outputs")
    ).dropDuplicates(["output_id"])
