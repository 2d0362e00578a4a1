"""Exact top-k inner-product search over integer vectors, with lossless pruning (based on Li et al., 2017).

Candidates are scanned in descending norm order, and a query terminates early once
``|query| * |candidate|`` falls below its k-th best score. Vectors are also rotated onto the candidates'
singular vectors, which concentrates their energy in the leading dimensions. The inner product over those
dimensions, plus a Cauchy-Schwarz bound on the rest, prunes most pairs; the others are scored exactly.

Neither side is broadcast: query blocks are cogrouped with candidate shards, one bounded tile per call. The
shard with the largest norms is searched first, and its scores are the initial thresholds for all other tiles.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limnery.errors import require_positive
from limnery.functions.batches import flatten_lists
from limnery.llm.words import offsets, owners, concat_ranges
from limnery.operators.ordering import with_sorted_position
from limnery.runtime.session import MAX_TASKS, MEGABYTE, estimate_task_count, task_slots
from limnery.runtime.store import stage
from limnery.runtime.tasks import sum_over_tasks

# Fraction of the candidates' squared norm that the leading dimensions must capture.
_HEAD_ENERGY = 0.85
# Bounds are widened by this fraction of ``|query| * |candidate|``, well above any rounding error.
_BOUND_TOLERANCE = 1e-9

_CANDIDATES_PER_STEP = 1024
_ELEMENTS_PER_GATHER = 1 << 20
_LOWEST = np.iinfo(np.int64).min + 1
_HIGHEST = np.iinfo(np.int64).max

_MATCH_SCHEMA = "query_id LONG, vec_id LONG, score LONG"


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or contains a null, NaN or infinity."""
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class Rotation:
    """An orthogonal matrix whose first ``head`` columns are the principal directions."""

    matrix: np.ndarray
    head: int

    @staticmethod
    def of_gram(gram: np.ndarray) -> "Rotation":
        """Build the rotation onto the right singular vectors of X from its Gram matrix X'X."""
        _, energy, directions = np.linalg.svd(gram, hermitian=True)
        return Rotation(
            directions.T,
            int(np.searchsorted(np.cumsum(energy), _HEAD_ENERGY * energy.sum())) + 1,
        )

    def bounding(self, vectors: np.ndarray) -> np.ndarray:
        """Return reduced vectors whose inner products are upper bounds on the exact scores.

        Each holds the leading dimensions, the norm of the remaining dimensions and a tolerance term.
        """
        rotated = vectors @ self.matrix
        tail_norm = np.linalg.norm(rotated[:, self.head :], axis=1)
        full_norm = np.linalg.norm(rotated, axis=1)
        return np.column_stack(
            [
                rotated[:, : self.head],
                tail_norm,
                math.sqrt(_BOUND_TOLERANCE) * full_norm,
            ]
        )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    block_rows: int = 4096,
    shard_bytes: int = 32 * MEGABYTE,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have the columns ``vec_id`` and ``vector`` (integers). A query never matches the candidate
    with its own id, and ties are broken by the smaller ``vec_id``. Rows with a null id, vector or component
    are ignored; if an id has several vectors, the minimum is used. Shorter vectors are zero-padded.
    Scores that overflow 64 bits are clamped. A tile holds at most ``block_rows`` queries and about
    ``shard_bytes`` of candidates.
    """
    require_positive(k=k, block_rows=block_rows, shard_bytes=shard_bytes)
    spark = candidates.sparkSession
    sorted_candidates = with_sorted_position(
        _with_norm(candidates), F.desc("length"), "vec_id"
    )
    sorted_queries = with_sorted_position(_with_norm(queries), "vec_id")
    shapes = [
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (sorted_candidates, sorted_queries)
    ]
    (num_candidates, _), (num_queries, _) = shapes
    if not num_candidates or not num_queries:
        return _rank_top_k(spark.createDataFrame([], _MATCH_SCHEMA), k)
    dims = max(1, *(shape[1] for shape in shapes))
    rotation = Rotation.of_gram(_compute_gram_matrix(sorted_candidates, dims))
    num_blocks = math.ceil(num_queries / block_rows)

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return search_tile(block, shard.sort_by("position"), rotation, k)

    def search_all_tiles(
        query_df: DataFrame, candidate_df: DataFrame, num_shards: int
    ) -> DataFrame:
        grouped = []
        for df, bucket_col, num_buckets, replica_col, num_replicas in (
            (query_df, "block", num_blocks, "shard", num_shards),
            (candidate_df, "shard", num_shards, "block", num_blocks),
        ):
            df = df.withColumn(bucket_col, F.col("position") % num_buckets)
            df = df.withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_replicas - 1))),
            )
            df = df.repartition(
                min(MAX_TASKS, 2 * num_blocks * num_shards), "block", "shard"
            )
            grouped.append(df.groupBy("block", "shard"))
        return grouped[0].cogroup(grouped[1]).applyInArrow(search, _MATCH_SCHEMA)

    shard_rows = max(
        k + 1,
        min(shard_bytes // (8 * dims), math.ceil(num_candidates / task_slots(spark))),
    )
    in_first_shard = F.col("position") < shard_rows
    initial_matches = stage(
        search_all_tiles(
            sorted_queries.withColumn("floor", F.lit(-math.inf)),
            sorted_candidates.filter(in_first_shard),
            1,
        )
    )
    if num_candidates <= shard_rows:
        return _rank_top_k(initial_matches, k)

    # Keep only queries whose threshold is still reachable, and only candidates with a large enough norm to reach one.
    thresholds = initial_matches.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.min("score").cast("double").alias("floor")
    )
    max_remaining_norm = sorted_candidates.filter(
        F.col("position") == shard_rows
    ).first()["length"]
    threshold = F.col("floor")
    query_norm_bound = F.col("length") * (1 + _BOUND_TOLERANCE)
    active_queries = stage(
        sorted_queries.join(thresholds, "vec_id").filter(
            threshold <= query_norm_bound * max_remaining_norm
        )
    )
    min_required_norm = active_queries.agg(
        F.min(F.coalesce(F.try_divide(threshold, query_norm_bound), F.lit(0.0)))
    ).first()[0]
    if min_required_norm is None:
        return _rank_top_k(initial_matches, k)
    remaining = sorted_candidates.filter(
        ~in_first_shard & (F.col("length") >= min_required_norm)
    )
    return _rank_top_k(
        initial_matches.union(
            search_all_tiles(
                active_queries,
                remaining,
                max(1, math.ceil(remaining.count() / shard_rows)),
            )
        ),
        k,
    )


def search_tile(
    block: pa.Table, shard: pa.Table, rotation: Rotation, k: int
) -> pa.Table:
    """Return each query's top ``k`` matches in ``shard``, which must be sorted by descending norm.

    Scores below a query's ``floor`` threshold may be omitted.
    """
    dims = len(rotation.matrix)
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    queries, candidates = (
        _to_padded_matrix(table["vector"].combine_chunks(), dims)
        for table in (block, shard)
    )
    query_norm_bounds = block["length"].to_numpy() * (1 + _BOUND_TOLERANCE)
    candidate_norms = shard["length"].to_numpy()
    thresholds = block["floor"].to_numpy().copy()
    reduced_queries = rotation.bounding(queries)

    # The rows are query index, candidate id and score. Early steps are small because no threshold prunes them yet.
    top_k = np.zeros((3, 0), np.int64)
    start = 0
    while start < len(candidates) and len(
        active := np.flatnonzero(
            query_norm_bounds * candidate_norms[start] >= thresholds
        )
    ):
        end = start + min(_CANDIDATES_PER_STEP, start + k + 1)
        upper_bounds = (
            reduced_queries[active] @ rotation.bounding(candidates[start:end]).T
        )
        cutoffs = np.where(thresholds[active] > _LOWEST, thresholds[active], -math.inf)
        query_idx, candidate_idx = np.nonzero(upper_bounds >= cutoffs[:, None])
        query_idx = active[query_idx]
        candidate_idx = start + candidate_idx
        not_self_match = query_ids[query_idx] != candidate_ids[candidate_idx]
        query_idx = query_idx[not_self_match]
        candidate_idx = candidate_idx[not_self_match]

        scores = _exact_scores(queries, query_idx, candidates, candidate_idx)
        top_k = np.concatenate(
            [top_k, [query_idx, candidate_ids[candidate_idx], scores]], axis=1
        )
        top_k = top_k[:, top_k[2] >= thresholds[top_k[0]]]
        top_k = top_k[:, np.lexsort([top_k[1], -top_k[2], top_k[0]])]
        rank = (
            np.arange(top_k.shape[1])
            - offsets(np.bincount(top_k[0], minlength=1))[top_k[0]]
        )
        thresholds[top_k[0, rank == k - 1]] = top_k[2, rank == k - 1]
        top_k, start = top_k[:, rank < k], end
    return pa.table(
        {"query_id": query_ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )


def _exact_scores(
    queries: np.ndarray,
    query: np.ndarray,
    candidates: np.ndarray,
    candidate: np.ndarray,
) -> np.ndarray:
    scores = np.empty(len(query), np.int64)
    step = max(1, _ELEMENTS_PER_GATHER // queries.shape[1])
    for start in range(0, len(query), step):
        left, right = (
            queries[query[start : start + step]],
            candidates[candidate[start : start + step]],
        )
        exact, approx = (
            np.einsum("ij,ij->i", left, right, dtype=dtype)
            for dtype in (np.int64, np.float64)
        )
        scores[start : start + step] = np.select(
            [approx >= _HIGHEST, approx <= _LOWEST], [_HIGHEST, _LOWEST], exact
        )
    return scores


def _with_norm(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()
    df = (
        df.filter(F.forall("vector", F.isnotnull))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    return df.withColumn(
        "length",
        F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))),
    )


def _compute_gram_matrix(vectors: DataFrame, dims: int) -> np.ndarray:
    def compute_partial_gram(batch: pa.RecordBatch) -> np.ndarray:
        matrix = _to_padded_matrix(batch["vector"], dims).astype(np.float64)
        return (matrix.T @ matrix).ravel()

    num_tasks = estimate_task_count(vectors, 128 * MEGABYTE)
    return sum_over_tasks(
        vectors.select("vector").coalesce(num_tasks),
        num_tasks,
        lambda: compute_partial_gram,
    ).reshape(dims, dims)


def _to_padded_matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    values, lengths = flatten_lists(vectors)
    matrix = np.zeros((len(lengths), dims), np.int64)
    matrix[owners(lengths), concat_ranges(np.zeros_like(lengths), lengths)] = values
    return matrix


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
