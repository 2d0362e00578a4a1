"""Jobs that write, load and preview cluster CSV files.

Jobs that load files read from ``csv_path`` (a file, directory or glob pattern). If it is not set,
they read the file contents stored in the ``cluster_exports`` table.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnery.defaults import SEED
from limnery.functions.status import filter_valid_rows
from limnery.operators.joins import lookup
from limnery.operators.labels import count_by_cluster, rank_labels, with_labels
from limnery.operators.sampling import sample_per_group
from limnery.runtime.store import OutputFolder
from limnery.sources import cluster_files
from limnery.sources.csv_files import read_csv_files, split_large_bodies
from limnery.sources.label_maps import read_label_map
from limnery.sources.tables import DataDir, read_table

log = logging.getLogger(__name__)


def export_cluster_csv(
    spark: SparkSession, data_dir: DataDir, *, output: str | None = None
) -> DataFrame:
    """Write the cluster rows to ``clusters_csv`` as fully quoted CSV, then read them back and return them."""
    folder = OutputFolder(spark, output, "export_cluster_csv")
    csv_dir = cluster_files.write_cluster_csv(
        read_table(spark, data_dir, "cluster_rows"), folder
    )
    return cluster_files.read_cluster_csv(spark, csv_dir)


def read_cluster_files(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    csv_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load cluster files with varying headers, quoting and line endings into one typed table.

    Writes ``records``, partitioned by status. Malformed records retain their file name and raw text.
    """
    folder = OutputFolder(spark, output, "read_cluster_files")
    return _load_valid_records(_read_files(spark, data_dir, csv_path), folder).drop(
        "id_column"
    )


def cluster_file_report(
    spark: SparkSession, data_dir: DataDir, *, csv_path: str | None = None
) -> DataFrame:
    """Report the load status, id column and malformed record count of each cluster file."""
    return cluster_files.build_file_report(_read_files(spark, data_dir, csv_path))


def review_clusters(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    csv_path: str | None = None,
    per_cluster: int = 5,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Return the size and a random sample of captions for each cluster in the files, to help identify its topic."""
    records = _load_valid_records(
        _read_files(spark, data_dir, csv_path),
        OutputFolder(spark, output, "review_clusters"),
    )
    _warn_missing_id_columns(records)
    return _sample_preview(records, per_cluster, seed).orderBy(
        "cluster_id", "sample_rank"
    )


def review_labeled_clusters(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    csv_path: str | None = None,
    label_map: str | None = None,
    per_cluster: int = 5,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Return a random sample of captions from each labeled cluster, for spot-checking the labels.

    Labels are read from the JSON file ``label_map`` if given, otherwise from ``cluster_labels``. Writes
    ``label_counts``, the caption count per label in descending order, for use in a bar chart.
    """
    folder = OutputFolder(spark, output, "review_labeled_clusters")
    labels = (
        read_label_map(spark, label_map)
        if label_map
        else read_table(spark, data_dir, "cluster_labels")
    )
    records = _load_valid_records(_read_files(spark, data_dir, csv_path), folder)
    label_counts = folder.table("label_counts").replace(
        rank_labels(count_by_cluster(records), labels)
    )
    label_sizes = label_counts.select("label", F.col("captions").alias("label_size"))
    return (
        lookup(
            with_labels(_sample_preview(records, per_cluster, seed), labels),
            label_sizes,
            ["label"],
            "inner",
        )
        .select(
            "cluster_id",
            "sample_rank",
            "label",
            "cluster_size",
            "label_size",
            "image_ref",
            "caption",
        )
        .orderBy("cluster_id", "sample_rank")
    )


def _read_files(
    spark: SparkSession, data_dir: DataDir, csv_path: str | None
) -> DataFrame:
    if csv_path is None:
        return split_large_bodies(read_table(spark, data_dir, "cluster_exports"))
    return read_csv_files(spark, csv_path)


def _load_valid_records(files: DataFrame, folder: OutputFolder) -> DataFrame:
    return filter_valid_rows(
        folder.table("records").replace(cluster_files.parse_records(files), ["status"])
    ).drop("record")


def _sample_preview(records: DataFrame, per_cluster: int, seed: int) -> DataFrame:
    sampled = sample_per_group(
        records.drop("file_name", "id_column"), "cluster_id", per_cluster, seed
    )
    return sampled.select(
        "cluster_id",
        "sample_rank",
        F.col("group_size").alias("cluster_size"),
        "image_ref",
        "caption",
    )


def _warn_missing_id_columns(records: DataFrame) -> None:
    preferred_column = cluster_files.ID_COLUMNS[0]
    fallback_records = records.filter(~F.col("id_column").eqNullSafe(preferred_column))
    file_counts = fallback_records.groupBy("id_column").agg(
        F.count_distinct("file_name"), F.min("file_name")
    )
    for id_column, num_files, example_file in file_counts.collect():
        fallback = id_column or cluster_files.MISSING_ID_PLACEHOLDER
        log.warning(
            "%d file(s) such as %s have no column %s; showing %s instead",
            num_files,
            example_file,
            preferred_column,
            fallback,
        )
