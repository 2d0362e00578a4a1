"""Jobs that apply a saved clustering model and evaluate how well it fits the current data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnery.defaults import VECTOR_DIMS
from limnery.functions.arrays import is_valid_vector
from limnery.functions.status import filter_valid_rows
from limnery.operators.centers import (
    assignments,
    deduplicate_valid_vectors,
    recompute_centers,
)
from limnery.operators.labels import (
    assign_majority_labels,
    with_known_cluster,
    with_labels,
)
from limnery.operators.sampling import top_per_group
from limnery.runtime.store import OutputFolder
from limnery.sources.captions import read_caption_texts
from limnery.sources.tables import DataDir, read_table

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def assign_to_centers(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    dims: int = VECTOR_DIMS,
    output: str | None = None,
) -> DataFrame:
    """Assign each valid vector to its nearest saved center. Writes ``assignments``, partitioned by status."""
    table = OutputFolder(spark, output, "assign_to_centers").table("assignments")
    return filter_valid_rows(
        table.replace(assign_to_saved_centers(spark, data_dir, dims), ["status"])
    )


def update_centers(
    spark: SparkSession, data_dir: DataDir, *, dims: int = VECTOR_DIMS
) -> DataFrame:
    """Recompute each saved center from its assigned vectors, and report cluster size, cost and center shift."""
    vectors = deduplicate_valid_vectors(
        read_table(spark, data_dir, "caption_vectors"), dims
    )
    return recompute_centers(
        vectors, read_table(spark, data_dir, "cluster_centers"), dims
    )


def central_captions(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    per_cluster: int = 5,
    dims: int = VECTOR_DIMS,
) -> DataFrame:
    """Return the captions nearest to each cluster center, to help write or review cluster labels."""
    assigned_captions = filter_valid_rows(
        assign_to_saved_centers(spark, data_dir, dims)
    ).join(read_caption_texts(spark, data_dir, split=None), "caption_id")
    nearest = top_per_group(
        assigned_captions,
        "cluster_id",
        ["sq_distance", "caption_id"],
        per_cluster,
        "closeness_rank",
    )
    return with_labels(nearest, read_table(spark, data_dir, "cluster_labels")).select(
        "cluster_id",
        "closeness_rank",
        "label",
        "caption_id",
        "image_id",
        "caption",
        "sq_distance",
    )


def carry_labels_over(
    spark: SparkSession, data_dir: DataDir, *, dims: int = VECTOR_DIMS
) -> DataFrame:
    """Label the saved model's clusters by majority vote of their captions' labels in an earlier cluster file.

    Cluster ids are not stable across fits, so this avoids relabeling by hand after each one.
    """
    old_assignments = with_known_cluster(
        read_caption_texts(spark, data_dir, split=None),
        read_table(spark, data_dir, "cluster_rows"),
    )
    old_labels = with_labels(
        old_assignments, read_table(spark, data_dir, "cluster_labels")
    ).select("caption_id", "label")
    majority_labels = assign_majority_labels(
        filter_valid_rows(assign_to_saved_centers(spark, data_dir, dims)).join(
            old_labels, "caption_id", "left"
        )
    )
    centers = (
        read_table(spark, data_dir, "cluster_centers")
        .filter(is_valid_vector("center", dims))
        .select("cluster_id")
    )
    return centers.join(majority_labels, "cluster_id", "left").fillna(
        0, ["size", "voters", "votes"]
    )


def approx_distance_quantiles(
    spark: SparkSession, data_dir: DataDir, *, dims: int = VECTOR_DIMS
) -> DataFrame:
    """Measure each cluster's compactness with approximate quantiles of the squared distance to its center."""
    quantiles = F.percentile_approx(
        "sq_distance", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_valid_rows(assign_to_saved_centers(spark, data_dir, dims))
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("size"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def assign_to_saved_centers(
    spark: SparkSession, data_dir: DataDir, dims: int
) -> DataFrame:
    """Return one row per caption vector, with its status and its cluster under the saved model."""
    return assignments(
        read_table(spark, data_dir, "caption_vectors"),
        read_table(spark, data_dir, "cluster_centers"),
        dims,
    )
