"""Apply a clustering model stored as a table of ``cluster_id`` and ``center``."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnery.functions.arrays import (
    aggregate_elementwise,
    is_valid_vector,
    squared_distance,
)
from limnery.functions.batches import to_list_array, to_matrix
from limnery.functions.geometry import NearestCenterIndex, squared_distances
from limnery.functions.status import BAD_VECTOR, NO_CENTER, OK, filter_valid_rows
from limnery.runtime.session import MEGABYTE
from limnery.runtime.store import create_small_dataframe, stage

# Maximum size of one page of centers collected to the driver and sent to the executors.
MAX_PAGE_BYTES = 64 * MEGABYTE

_MATCH_SCHEMA = "struct<sq_distance: double, cluster_id: bigint>"


class Centers(NamedTuple):
    """In-memory cluster centers: ``ids`` in ascending order, with one row of ``points`` per id."""

    ids: np.ndarray
    points: np.ndarray

    def to_frame(self, spark: SparkSession, **columns: np.ndarray) -> DataFrame:
        """Convert the centers to a DataFrame, adding ``columns`` with one value per center."""
        return create_small_dataframe(
            spark,
            {"cluster_id": self.ids, **columns, "center": to_list_array(self.points)},
        )


def iter_center_pages(
    centers_df: DataFrame, dims: int, page_bytes: int = MAX_PAGE_BYTES
) -> Iterator[Centers]:
    """Yield the valid centers in id order, in pages of at most ``page_bytes``. Most models fit in one page."""
    valid_df = centers_df.filter(is_valid_vector("center", dims)).select(
        "cluster_id", "center"
    )
    page_size = max(1, page_bytes // (8 * dims))
    remaining_df = valid_df
    while len(page := remaining_df.orderBy("cluster_id").limit(page_size).toArrow()):
        ids = page["cluster_id"].to_numpy()
        yield Centers(ids, to_matrix(page["center"].combine_chunks()).astype(float))
        if len(page) < page_size:
            return
        remaining_df = valid_df.filter(F.col("cluster_id") > int(ids[-1]))


def nearest_center_match(
    embedding: Column | str, centers: Centers, measure_to: np.ndarray | None = None
) -> Column:
    """Return a struct of the nearest center's ``sq_distance`` and ``cluster_id``, or null for a null embedding.

    Ties go to the smaller id. If ``measure_to`` is given, the distance is computed to the matched
    center's row in that array instead.
    """
    find_nearest = NearestCenterIndex(centers.points)
    targets = centers.points if measure_to is None else measure_to

    def match(embeddings: pa.Array) -> pa.Array:
        distances = np.zeros(len(embeddings))
        ids = np.zeros(len(embeddings), np.int64)
        if embeddings.null_count < len(embeddings):
            is_not_null = embeddings.is_valid().to_numpy(zero_copy_only=False)
            vectors = to_matrix(embeddings.drop_null()).astype(float)
            nearest_idx = find_nearest(vectors)
            distances[is_not_null] = squared_distances(vectors, targets[nearest_idx])
            ids[is_not_null] = centers.ids[nearest_idx]
        return pa.StructArray.from_arrays(
            [distances, ids], ["sq_distance", "cluster_id"], mask=embeddings.is_null()
        )

    return F.arrow_udf(match, _MATCH_SCHEMA)(embedding)


def assign(
    vectors_df: DataFrame,
    centers_df: DataFrame,
    dims: int,
    page_bytes: int = MAX_PAGE_BYTES,
) -> DataFrame:
    """Add ``cluster_id``, ``sq_distance`` and ``status`` to every row of a batch or streaming DataFrame.

    This needs no shuffle and no cross join of vectors with centers. A model too large for one page
    is searched in one pass per page, with each row keeping its best match so far.
    """
    is_valid = is_valid_vector("embedding", dims)
    matched_df = vectors_df.withColumn("_match", F.lit(None).cast(_MATCH_SCHEMA))
    match_status = NO_CENTER
    for page_idx, page in enumerate(iter_center_pages(centers_df, dims, page_bytes)):
        if page_idx and not matched_df.isStreaming:
            matched_df = stage(matched_df)
        matched_df = matched_df.withColumn(
            "_match",
            F.least(
                "_match",
                nearest_center_match(F.when(is_valid, F.col("embedding")), page),
            ),
        )
        match_status = OK
    status = F.when(is_valid, match_status).otherwise(BAD_VECTOR)
    return matched_df.select(
        *vectors_df.columns,
        "_match.cluster_id",
        "_match.sq_distance",
        status.alias("status"),
    )


def assignments(vectors_df: DataFrame, centers_df: DataFrame, dims: int) -> DataFrame:
    """Run ``assign``, drop the embedding and deduplicate by ``caption_id``.

    Deduplication happens after the search so that the embeddings are not shuffled.
    """
    return (
        assign(vectors_df, centers_df, dims)
        .drop("embedding")
        .dropDuplicates(["caption_id"])
    )


def deduplicate_valid_vectors(vectors_df: DataFrame, dims: int) -> DataFrame:
    """Filter to rows with a valid embedding and deduplicate by ``caption_id``."""
    return vectors_df.filter(is_valid_vector("embedding", dims)).dropDuplicates(
        ["caption_id"]
    )


def recompute_centers(
    vectors_df: DataFrame,
    centers_df: DataFrame,
    dims: int,
    page_bytes: int = MAX_PAGE_BYTES,
) -> DataFrame:
    """Run one k-means iteration and return each center's ``size``, ``cost``, ``new_center`` and ``shift``."""
    mean = aggregate_elementwise("avg(embedding[{}])", dims)
    cluster_stats_df = (
        filter_valid_rows(assign(vectors_df, centers_df, dims, page_bytes))
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("size"),
            F.sum("sq_distance").alias("cost"),
            mean.alias("mean"),
        )
    )
    new_center = F.coalesce("mean", "center")
    # A left join would give the same rows, but Spark would run the search twice, once just to filter null join keys.
    return (
        centers_df.filter(is_valid_vector("center", dims))
        .select("cluster_id", "center")
        .join(cluster_stats_df, "cluster_id", "full")
        .fillna(0, ["size", "cost"])
        .select(
            "cluster_id",
            "size",
            "cost",
            new_center.alias("new_center"),
            F.sqrt(squared_distance(new_center, "center")).alias("shift"),
        )
    )
