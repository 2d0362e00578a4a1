"""Jobs that process the rows and labels of an existing clustering."""

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnery.defaults import SEED
from limnery.operators import labels
from limnery.operators.classifier import (
    NaiveBayesModel,
    fit_classifier,
    with_predicted_cluster,
)
from limnery.operators.figures import draw_bar_charts
from limnery.operators.joins import lookup
from limnery.operators.sampling import sample_per_group
from limnery.runtime.files import write_files
from limnery.runtime.store import OutputFolder, create_small_dataframe
from limnery.sources.captions import read_caption_texts
from limnery.sources.tables import DataDir, read_table

log = logging.getLogger(__name__)


def cluster_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count captions per cluster, ordered by cluster id, as a final check on a clustering run."""
    return labels.count_by_cluster(_read_cluster_rows(spark, data_dir)).orderBy(
        "cluster_id"
    )


def label_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count captions per label, largest first. Clusters that share a label are merged; unlabeled ones are excluded."""
    return labels.rank_labels(
        labels.count_by_cluster(_read_cluster_rows(spark, data_dir)),
        _read_cluster_labels(spark, data_dir),
    )


def draw_label_chart(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    bars_per_page: int = 60,
    output: str | None = None,
) -> DataFrame:
    """Draw the caption count per label as an SVG bar chart to show which themes dominate.

    Writes and returns the ``manifest`` of chart pages, with paths relative to ``<output>/files``.
    """
    folder = OutputFolder(spark, output, "draw_label_chart")
    pages_df = draw_bar_charts(label_counts(spark, data_dir), bars_per_page)
    # Include a content hash in the file name so later runs do not overwrite earlier charts.
    path = F.format_string("label_counts_%d_%.8s.svg", "page", F.md5("svg"))
    return write_files(pages_df.withColumn("path", path), folder, "svg")


def label_coverage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report unused labels and unlabeled clusters, which are hidden from the labeled preview."""
    return labels.compute_label_coverage(
        labels.count_by_cluster(_read_cluster_rows(spark, data_dir)),
        _read_cluster_labels(spark, data_dir),
    )


def attach_labels(
    spark: SparkSession, data_dir: DataDir, *, output: str | None = None
) -> DataFrame:
    """Add the cluster label to every clustered caption, or null if the cluster is unlabeled.

    Writes ``labeled``, partitioned by cluster. Rebalancing coalesces a small cluster into
    one file and splits a large cluster across many tasks.
    """
    labeled_df = labels.with_labels(
        _read_cluster_rows(spark, data_dir), _read_cluster_labels(spark, data_dir)
    ).hint("rebalance", "cluster_id")
    return (
        OutputFolder(spark, output, "attach_labels")
        .table("labeled")
        .replace(labeled_df, ["cluster_id"])
    )


def sample_per_cluster(
    spark: SparkSession, data_dir: DataDir, *, per_cluster: int = 3, seed: int = SEED
) -> DataFrame:
    """Sample up to ``per_cluster`` random rows from every cluster, regardless of skew in cluster sizes."""
    sample_df = sample_per_group(
        _read_cluster_rows(spark, data_dir), "cluster_id", per_cluster, seed
    )
    return sample_df.select(
        "cluster_id",
        "sample_rank",
        F.col("group_size").alias("cluster_size"),
        "image_id",
        "caption",
    )


def renumber_clusters(
    spark: SparkSession, data_dir: DataDir, *, output: str | None = None
) -> DataFrame:
    """Renumber clusters by size and return the mapping from old to new ids.

    Writes ``cluster_rows`` and ``cluster_labels`` with the new ids.
    """
    folder = OutputFolder(spark, output, "renumber_clusters")
    clustered_df = _read_cluster_rows(spark, data_dir)
    new_ids_df = labels.renumber_clusters_by_size(clustered_df)
    mapping_df = labels.with_labels(new_ids_df, _read_cluster_labels(spark, data_dir))
    new_id = F.col("new_cluster_id").alias("cluster_id")
    folder.table("cluster_rows").replace(
        lookup(clustered_df, new_ids_df, ["cluster_id"]).select(
            "image_id", "caption", new_id
        )
    )
    folder.table("cluster_labels").replace(mapping_df.select(new_id, "label").dropna())
    return mapping_df


def approx_cluster_diversity(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute approximate distinct counts of images and caption texts per cluster."""
    return labels.estimate_diversity(_read_cluster_rows(spark, data_dir))


def extend_clusters(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Extend an existing clustering to all training captions when its rows were saved but its model was not.

    Trains a classifier to predict the cluster from the text. Writes the model to ``model/clusters`` and
    ``model/lifts``, and its agreement on a 20% holdout set to ``report``.
    """
    folder = OutputFolder(spark, output, "extend_clusters")
    clustered_df = _read_cluster_rows(spark, data_dir)
    model, held_out_count, agreement = fit_classifier(clustered_df, seed)
    model = NaiveBayesModel(
        *(
            folder.table(f"model/{name}").replace(df)
            for name, df in model._asdict().items()
        )
    )
    report = {
        "withheld": [held_out_count],
        "agreement": pa.array([agreement], pa.float64()),
    }
    folder.table("report").replace(create_small_dataframe(spark, report))
    log.info("agreement on %d withheld examples: %s", held_out_count, agreement)

    captions_df = labels.with_known_cluster(
        read_caption_texts(spark, data_dir), clustered_df
    )
    return with_predicted_cluster(captions_df, model).select(
        "caption_id", F.col("cluster_id").alias("known_cluster"), "predicted_cluster"
    )


def _read_cluster_rows(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return read_table(spark, data_dir, "cluster_rows")


def _read_cluster_labels(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return read_table(spark, data_dir, "cluster_labels")
