"""Streaming jobs that apply a saved clustering model and its labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnery.defaults import VECTOR_DIMS
from limnery.functions.status import filter_valid_rows
from limnery.operators.centers import assign
from limnery.operators.labels import count_by_cluster, count_by_label, with_labels
from limnery.runtime.store import OutputFolder
from limnery.sources.tables import DataDir, read_table, stream_table
from limnery.streaming.runner import (
    append_to_table,
    deduplicate_stream,
    for_each_batch,
    has_stream_started,
)


def stream_assign_clusters(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    dims: int = VECTOR_DIMS,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Assign incoming vectors to the saved clusters and add the cluster labels.

    Appends deduplicated rows to ``assignments``, partitioned by status to quarantine invalid vectors.
    Cluster ids are specific to one model, so changing the centers requires a new ``output``.
    """
    folder = OutputFolder(spark, output, "stream_assign_clusters")
    centers_df = read_table(spark, data_dir, "cluster_centers")
    centers_hash = centers_df.agg(
        F.bit_xor(F.xxhash64("cluster_id", "center"))
    ).first()[0]
    folder.pin(
        {"centers": centers_hash, "dims": dims}, resuming=has_stream_started(folder)
    )
    vectors_df = stream_table(spark, data_dir, "caption_vectors", files_per_batch)
    assigned_df = assign(vectors_df, centers_df, dims).drop("embedding")
    labeled_df = with_labels(
        deduplicate_stream(assigned_df, "caption_id"),
        read_table(spark, data_dir, "cluster_labels"),
    )
    stored_df = append_to_table(labeled_df, folder, "assignments", ["status"])
    return filter_valid_rows(stored_df).select(
        "caption_id", "cluster_id", "label", "sq_distance"
    )


def stream_label_counts(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Maintain running caption counts per label, overwriting ``counts`` after every micro-batch.

    State is keyed by cluster, so a label change also applies to earlier rows once new data arrives.
    """
    folder = OutputFolder(spark, output, "stream_label_counts")
    counts_table = folder.table("counts")
    labels_df = read_table(spark, data_dir, "cluster_labels")
    cluster_sizes_df = count_by_cluster(
        stream_table(spark, data_dir, "cluster_rows", files_per_batch)
    )
    for_each_batch(
        cluster_sizes_df,
        folder,
        lambda batch_df, _: counts_table.replace(count_by_label(batch_df, labels_df)),
        "complete",
    )
    return counts_table.read()
