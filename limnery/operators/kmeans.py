"""Fit k-means with multiple restarts that share each pass over the data.

Ten fits of Spark ML's KMeans would scan the vectors ten times per iteration. Here a single pass
computes cluster statistics for every unconverged restart. Each restart is initialized with centers
fitted to a small weighted coreset, so about ten full passes are enough.
"""

import logging
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from limnery.errors import require_positive
from limnery.functions.batches import to_list_array, to_matrix
from limnery.functions.draws import splitmix64
from limnery.functions.geometry import (
    NearestCenterIndex,
    init_kmeans_centers,
    squared_distances,
)
from limnery.operators.vector_blocks import ClusterStats, VectorBlocks, unpack_blocks

log = logging.getLogger(__name__)

# A restart has converged when updating its centers would reduce its cost by less than this fraction.
_CONVERGENCE_TOLERANCE = 1e-4
_MAX_ITERATIONS = 300

# Approximate coreset size per cluster, independent of the input size.
_CORESET_SIZE_PER_CLUSTER = 80
_MIN_CORESET_SIZE = 800

# Resample the coresets if the full-data cost exceeds their estimate by this factor, which means they missed a cluster.
_MAX_CORESET_COST_RATIO = 1.5
_MAX_CORESET_ROUNDS = 4


class _Initialization(NamedTuple):
    """Initial centers and their full-data cost as estimated from the coreset."""

    centers: np.ndarray
    expected_cost: float


def fit(vectors: DataFrame, k: int, starts: int, seed: int) -> ClusterStats:
    """Fit k-means ``starts`` times and return the lowest-cost result."""
    restart_stats = fit_kmeans_restarts(vectors, k, starts, seed)
    return restart_stats[select_best_restart(restart_stats)]


def fit_kmeans_restarts(
    vectors: DataFrame, k: int, starts: int, seed: int
) -> list[ClusterStats]:
    """Fit k-means ``starts`` times on all vectors and return each restart's final cluster statistics.

    ``k`` is capped at the number of vectors. Fewer than ``k`` distinct vectors yield fewer centers.
    """
    require_positive(k=k, starts=starts)
    with VectorBlocks(vectors) as blocks:
        restart_stats = _compute_initial_stats(blocks, k, starts, seed)
        for _ in range(_MAX_ITERATIONS):
            unconverged = [
                restart
                for restart, stats in enumerate(restart_stats)
                if stats.gain > _CONVERGENCE_TOLERANCE * stats.cost
            ]
            if not unconverged:
                break
            for restart, stats in zip(
                unconverged,
                blocks.tally([restart_stats[restart].means for restart in unconverged]),
            ):
                restart_stats[restart] = stats
        else:
            log.warning(
                "%d of %d starts were still moving after %d passes",
                len(unconverged),
                starts,
                _MAX_ITERATIONS,
            )
    return restart_stats


def select_best_restart(restart_stats: Sequence[ClusterStats]) -> int:
    """Return the index of the lowest-cost restart, choosing the first on ties."""
    return int(np.argmin([stats.cost for stats in restart_stats]))


def _compute_initial_stats(
    blocks: VectorBlocks, k: int, starts: int, seed: int
) -> list[ClusterStats]:
    reference = blocks.as_one_cluster()
    num_vectors = reference.sizes.item()
    if num_vectors < k:
        log.warning("k is reduced from %d to %d, the number of vectors", k, num_vectors)
        k = num_vectors
    for restart_seeds in np.random.default_rng(seed % 2**64).integers(
        2**62, size=(_MAX_CORESET_ROUNDS, starts)
    ):
        coresets = _sample_coresets(
            blocks,
            reference,
            max(_MIN_CORESET_SIZE, _CORESET_SIZE_PER_CLUSTER * k),
            restart_seeds,
        )
        initializations = _initialize_centers(coresets, k, restart_seeds)
        restart_stats = blocks.tally([init.centers for init in initializations])
        best = select_best_restart(restart_stats)
        reference = restart_stats[best]
        if (
            reference.cost
            <= _MAX_CORESET_COST_RATIO * initializations[best].expected_cost
        ):
            break
    return restart_stats


def _sample_coresets(
    blocks: VectorBlocks, reference: ClusterStats, size: int, restart_seeds: np.ndarray
) -> DataFrame:
    """Sample about ``size`` vectors for each ``start``, each with an inverse-probability ``weight``.

    Importance sampling favors vectors in small clusters of the ``reference`` clustering or far from
    their center, which makes the sample a coreset (Bachem, Lucic and Krause, 2018).
    """
    find_nearest = NearestCenterIndex(reference.centers)

    def compute_probabilities(vectors: np.ndarray) -> np.ndarray:
        cluster_ids = find_nearest(vectors)
        size_term = 1 / (
            np.count_nonzero(reference.sizes) * reference.sizes[cluster_ids]
        )
        cost_term = (
            squared_distances(vectors, reference.centers[cluster_ids]) / reference.cost
            if reference.cost
            else size_term
        )
        return np.minimum(1, size * (size_term + cost_term) / 2)

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key_hashes, vectors in (
            block for batch in batches for block in unpack_blocks(batch)
        ):
            probabilities = compute_probabilities(vectors)
            restart_idx, row_idx = np.nonzero(
                splitmix64(restart_seeds[:, None] ^ key_hashes) / 2.0**64
                <= probabilities
            )
            yield pa.record_batch(
                {
                    "start": restart_idx,
                    "key": key_hashes[row_idx],
                    "weight": 1 / probabilities[row_idx],
                    "vector": to_list_array(vectors[row_idx]),
                }
            )

    return blocks.frame.mapInArrow(
        sample_partition,
        "start BIGINT, key BIGINT, weight DOUBLE, vector ARRAY<DOUBLE>",
    )


def _initialize_centers(
    coresets: DataFrame, k: int, restart_seeds: np.ndarray
) -> list[_Initialization]:
    """Initialize the centers of all restarts in parallel, each from its own coreset."""

    def initialize_restart(coreset: pa.Table) -> pa.Table:
        coreset = coreset.sort_by("key")
        restart = coreset["start"][0].as_py()
        vectors = to_matrix(coreset["vector"].combine_chunks())
        weights = coreset["weight"].to_numpy()
        centers, cost = init_kmeans_centers(
            vectors, weights, k, np.random.default_rng(restart_seeds[restart])
        )
        return pa.table(
            {"start": [restart], "centers": [centers.tolist()], "cost": [cost]}
        )

    by_restart = coresets.repartition(len(restart_seeds), "start").groupBy("start")
    centers_df = by_restart.applyInArrow(
        initialize_restart, "start BIGINT, centers ARRAY<ARRAY<DOUBLE>>, cost DOUBLE"
    )
    return [
        _Initialization(np.array(row.centers), row.cost)
        for row in sorted(centers_df.collect())
    ]
