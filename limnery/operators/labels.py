"""Join and aggregate clusters with their manually assigned labels.

Cluster sizes can be heavily skewed, so wherever possible rows are aggregated first and the label
map is joined to the counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnery.operators.joins import lookup
from limnery.operators.ordering import with_sorted_position

# 2**14 registers give HyperLogLog a standard error of 0.8%.
_SKETCH_BITS = 14


def with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each row's ``label``, or null if its cluster is unlabeled."""
    return lookup(df, labels.select("cluster_id", "label"), ["cluster_id"]).select(
        *df.columns, "label"
    )


def count_by_cluster(df: DataFrame) -> DataFrame:
    """Count the ``captions`` in each non-empty cluster."""
    return df.groupBy("cluster_id").agg(F.count("*").alias("captions"))


def count_by_label(cluster_sizes: DataFrame, labels: DataFrame) -> DataFrame:
    """Count ``captions`` and ``clusters`` per label. Unlabeled clusters are grouped under a null label."""
    labeled = with_labels(cluster_sizes, labels)
    return labeled.groupBy("label").agg(
        F.sum("captions").alias("captions"), F.count("*").alias("clusters")
    )


def rank_labels(cluster_sizes: DataFrame, labels: DataFrame) -> DataFrame:
    """Rank labels by ``captions`` for the bar chart, with ``bar_position`` 1 for the largest."""
    counts = count_by_label(cluster_sizes, labels).filter(F.col("label").isNotNull())
    ranked = with_sorted_position(counts, F.desc("captions"), "label")
    return ranked.select(
        "label", "captions", (F.col("position") + 1).cast("int").alias("bar_position")
    )


def compute_label_coverage(cluster_sizes: DataFrame, labels: DataFrame) -> DataFrame:
    """Classify every cluster in the data or the label map as ``labeled``, ``unmapped`` or ``unused``."""
    status = (
        F.when(F.col("captions") == 0, "unused")
        .when(F.col("label").isNull(), "unmapped")
        .otherwise("labeled")
    )
    clusters = cluster_sizes.join(labels, "cluster_id", "full").fillna(0, "captions")
    return clusters.select("cluster_id", "label", "captions", status.alias("status"))


def renumber_clusters_by_size(df: DataFrame) -> DataFrame:
    """Assign each cluster a zero-based ``new_cluster_id`` by descending size, breaking ties by smallest image id."""
    clusters = df.groupBy("cluster_id").agg(
        F.count("*").alias("captions"), F.min("image_id").alias("first_image")
    )
    ranked = with_sorted_position(
        clusters, F.desc("captions"), F.asc_nulls_last("first_image"), "cluster_id"
    )
    return ranked.select(
        "cluster_id", F.col("position").alias("new_cluster_id"), "captions"
    )


def estimate_diversity(df: DataFrame) -> DataFrame:
    """Return each cluster's row count and HyperLogLog estimates of its distinct images and captions."""

    def approx_distinct(col_name: str):
        # Hash the values first because the sketch ignores empty strings.
        hashed = F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _SKETCH_BITS))

    return df.groupBy("cluster_id").agg(
        F.count("*").alias("captions"),
        approx_distinct("image_id").alias("approx_images"),
        approx_distinct("caption").alias("approx_texts"),
    )


def with_known_cluster(captions: DataFrame, cluster_rows: DataFrame) -> DataFrame:
    """Add each caption's ``cluster_id`` from an existing cluster file, or null if there is no match.

    The file has no primary key, so the join key is the image id and exact caption text. If several
    cluster ids match, the smallest is used.
    """
    known_clusters = cluster_rows.groupBy("image_id", "caption").agg(
        F.min("cluster_id").alias("cluster_id")
    )
    return lookup(captions, known_clusters, ["image_id", "caption"])


def assign_majority_labels(member_labels: DataFrame) -> DataFrame:
    """Return each cluster's ``size``, number of ``voters``, and most frequent ``label`` with its ``votes``.

    ``member_labels`` has one row per cluster member; null labels do not count as votes. Ties go to
    the label that sorts first.
    """
    label_counts = member_labels.groupBy("cluster_id", "label").count()
    has_label = F.col("label").isNotNull()
    top_label = F.min(
        F.when(has_label, F.struct((-F.col("count")).alias("order"), "label"))
    )
    return label_counts.groupBy("cluster_id").agg(
        F.sum("count").alias("size"),
        F.sum(F.when(has_label, F.col("count")).otherwise(0)).alias("voters"),
        top_label["label"].alias("label"),
        F.max(F.when(has_label, F.col("count")).otherwise(0)).alias("votes"),
    )
