"""Read and write the manually edited label map, a JSON object mapping cluster ids (as strings) to labels."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnery.errors import LabelMapError
from limnery.runtime import storage

# Size limit for a manually edited file. Larger maps belong in the ``cluster_labels`` table.
MAX_FILE_LABELS = 100_000


def read_label_map(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate a label map as ``cluster_id`` and ``label``, dropping ids with a null label."""
    storage.require_path_exists(spark, path, "label map")
    # The JSON parser stops after the first value, so wrap the text in an array to detect trailing content.
    wrapped_json = F.concat(
        F.lit("["), F.regexp_replace("value", r"\A\uFEFF", ""), F.lit(",null]")
    )
    parsed = F.from_json(
        wrapped_json, "ARRAY<MAP<STRING, STRING>>", {"allowSingleQuotes": "false"}
    )
    documents_df = spark.read.text(path, wholetext=True).select(
        F.when(F.size(parsed) == 2, parsed[0]).alias("labels")
    )
    entries_df = documents_df.select(
        F.col("labels").isNotNull().alias("well_formed"),
        F.explode_outer("labels").alias("key", "label"),
    )
    cluster_id = F.when(
        F.col("key").rlike(r"\A-?[0-9]+\z"), F.col("key").try_cast("long")
    )
    entries_df = entries_df.withColumn("cluster_id", cluster_id)

    validation = entries_df.agg(
        F.bool_and("well_formed").alias("well_formed"),
        F.min(F.when(F.col("cluster_id").isNull(), F.col("key"))).alias("bad_key"),
        (F.count("cluster_id") - F.count_distinct("cluster_id")).alias("repeats"),
    ).first()
    if not validation.well_formed:
        raise LabelMapError(f"{path} does not hold one well-formed JSON object")
    if validation.bad_key is not None:
        raise LabelMapError(f"key {validation.bad_key!r} in {path} is not an integer")
    if validation.repeats:
        raise LabelMapError(f"{path} names a cluster more than once")
    return entries_df.filter(F.col("label").isNotNull()).select("cluster_id", "label")


def write_label_map(labels_df: DataFrame, path: str) -> None:
    """Write labels to a new JSON file for manual editing, one id per line."""
    rows = (
        labels_df.select("cluster_id", "label")
        .orderBy("cluster_id")
        .take(MAX_FILE_LABELS + 1)
    )
    if len(rows) > MAX_FILE_LABELS:
        raise LabelMapError(
            f"more than {MAX_FILE_LABELS} labels are too many for one file; keep them in a table"
        )
    text = json.dumps(
        {str(cluster_id): label for cluster_id, label in rows},
        ensure_ascii=False,
        indent=2,
    )
    storage.create_file_atomically(labels_df.sparkSession, path, f"{text}\n".encode())
