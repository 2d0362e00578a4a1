"""Vectors cached as dense blocks for iterative algorithms.

A pass does not shuffle the vectors: each task emits per-cluster partial sums, and only those are merged.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnery.errors import EmptyInputError
from limnery.functions.batches import to_matrix
from limnery.functions.geometry import (
    NearestCenterIndex,
    compute_cluster_means,
    compute_cluster_sums,
    squared_distances,
)
from limnery.operators.centers import Centers
from limnery.runtime.session import MEGABYTE, estimate_task_count
from limnery.runtime.tasks import hash_repartition, sum_over_tasks

_BLOCK_ROWS = 2_048
_BYTES_PER_TASK = 32 * MEGABYTE


class VectorBlock(NamedTuple):
    """A matrix with one vector per row, plus each vector's key hash for seeding random sampling."""

    key_hashes: np.ndarray
    vectors: np.ndarray


@dataclass(frozen=True)
class ClusterStats:
    """Statistics from one pass for one set of centers: cluster sizes, cluster means and total cost."""

    centers: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    cost: float

    @property
    def movement(self) -> np.ndarray:
        """Squared distance from each center to the mean of its vectors."""
        return squared_distances(self.means, self.centers)

    @property
    def gain(self) -> float:
        """Cost reduction from moving every center to its cluster mean."""
        return float(self.sizes @ self.movement)

    @property
    def model(self) -> Centers:
        """The centers, with 0-based cluster ids."""
        return Centers(np.arange(len(self.centers)), self.centers)


class VectorBlocks:
    """Context manager that caches valid, equal-length vectors with a unique ``caption_id``.

    The blocks are independent of input order, and a lost block is recomputed from its lineage.
    Inside a task, use ``unpack_blocks`` to deserialize a batch of ``frame``.
    """

    def __init__(self, vectors: DataFrame):
        self._tasks = estimate_task_count(vectors, _BYTES_PER_TASK)
        keyed_df = vectors.select(
            F.xxhash64("caption_id").alias("key_hash"),
            F.col("embedding").cast("array<float>"),
        )
        sorted_df = hash_repartition(
            keyed_df, self._tasks, "key_hash"
        ).sortWithinPartitions("key_hash")
        self.frame = sorted_df.mapInArrow(
            _pack_blocks, "key_hashes BINARY, vectors BINARY"
        )

    def __enter__(self) -> Self:
        self.frame.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self.frame.unpersist()

    def as_one_cluster(self) -> ClusterStats:
        """Compute the statistics of a single cluster centered at the mean of all vectors."""

        def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
            matrices = (block.vectors for block in unpack_blocks(batch))
            return sum(
                np.r_[len(vectors), np.square(vectors).sum(), vectors.sum(axis=0)]
                for vectors in matrices
            )

        totals = sum_over_tasks(self.frame, self._tasks, lambda: aggregate_batch)
        if totals is None:
            raise EmptyInputError("there are no usable vectors to cluster")
        count = int(totals[0])
        sum_squares = totals[1]
        mean = totals[2:] / totals[0]
        return ClusterStats(
            mean[None],
            np.array([count]),
            mean[None],
            max(0.0, sum_squares - count * (mean @ mean)),
        )

    def tally(self, center_sets: Sequence[np.ndarray]) -> list[ClusterStats]:
        """Assign each vector to its nearest center and return the statistics for every center set, in one pass."""
        indexed_sets = [
            (centers, NearestCenterIndex(centers)) for centers in center_sets
        ]
        end_offsets = np.cumsum([len(centers) for centers in center_sets])
        shape = (end_offsets[-1], 2 + center_sets[0].shape[1])

        def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
            totals = np.zeros(shape)
            for block in unpack_blocks(batch):
                totals += np.vstack(
                    [
                        _sum_by_center(block.vectors, *indexed_set)
                        for indexed_set in indexed_sets
                    ]
                )
            return totals.ravel()

        flat_totals = sum_over_tasks(self.frame, self._tasks, lambda: aggregate_batch)
        set_totals = np.split(
            np.zeros(shape) if flat_totals is None else flat_totals.reshape(shape),
            end_offsets[:-1],
        )
        return [
            _to_cluster_stats(centers, totals)
            for centers, totals in zip(center_sets, set_totals)
        ]


def unpack_blocks(batch: pa.RecordBatch) -> Iterator[VectorBlock]:
    """Deserialize a batch of ``VectorBlocks.frame`` into double-precision blocks."""
    for packed_keys, packed_vectors in zip(batch["key_hashes"], batch["vectors"]):
        key_hashes = np.frombuffer(packed_keys.as_buffer(), np.int64)
        vectors = np.frombuffer(packed_vectors.as_buffer(), np.float32).reshape(
            len(key_hashes), -1
        )
        yield VectorBlock(key_hashes, vectors.astype(float))


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            rows = batch.slice(start, _BLOCK_ROWS)
            key_hashes = rows["key_hash"].to_numpy()
            vectors = to_matrix(rows["embedding"])
            yield pa.record_batch(
                {"key_hashes": [key_hashes.tobytes()], "vectors": [vectors.tobytes()]}
            )


def _sum_by_center(
    vectors: np.ndarray, centers: np.ndarray, find_nearest: NearestCenterIndex
) -> np.ndarray:
    """Return one row per center with the count, cost and sum of its assigned vectors."""
    labels, k = find_nearest(vectors), len(centers)
    costs = np.bincount(labels, squared_distances(vectors, centers[labels]), k)
    return np.column_stack(
        [
            np.bincount(labels, minlength=k),
            costs,
            compute_cluster_sums(vectors, labels, k),
        ]
    )


def _to_cluster_stats(centers: np.ndarray, totals: np.ndarray) -> ClusterStats:
    sizes = totals[:, 0]
    costs = totals[:, 1]
    sums = totals[:, 2:]
    return ClusterStats(
        centers,
        sizes.astype(np.int64),
        compute_cluster_means(sums, sizes, centers),
        float(costs.sum()),
    )
