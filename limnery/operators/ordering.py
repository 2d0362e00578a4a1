"""Consecutive global row numbers without moving the table to a single partition.

Rows are split into buckets that follow the sort order. Only the bucket sizes are collected; their
cumulative sum gives each bucket's start offset, and each bucket is then numbered independently.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limnery.functions.arrays import constant_array
from limnery.functions.batches import merge_spans
from limnery.functions.draws import shuffle_key_to_fraction, shuffle_key
from limnery.runtime.session import MEGABYTE, estimated_bytes, estimate_task_count
from limnery.runtime.store import stage

_MAX_BUCKETS = 1 << 18
_BUCKETS_PER_TASK = 8
_BYTES_PER_TASK = 32 * MEGABYTE

# Used for the initial row count estimate. A bad estimate costs an extra counting pass but never drops rows.
_ESTIMATED_ROW_BYTES = 256
_MAX_ESTIMATED_ROWS = 10**13

# ``monotonically_increasing_id`` stores the row number in these low bits and the partition id in the upper bits.
_ROW_BITS = 33


def with_sorted_position(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a 0-based ``position`` following ``order_by``, which must have no ties.

    The buckets are the range partitions of the sort. Their boundaries are sampled, so the sorted
    rows are materialized before anything depends on them.
    """
    sorted_df = stage(
        rows.orderBy(*order_by).withColumn("position", F.monotonically_increasing_id())
    )
    bucket = F.shiftright("position", _ROW_BITS).cast("int")
    offset = _bucket_offset(bucket, _compute_bucket_offsets(sorted_df, bucket))
    return sorted_df.withColumn(
        "position", offset + F.col("position").bitwiseAND((1 << _ROW_BITS) - 1)
    )


def with_shuffled_position(
    rows: DataFrame, key: str, seed: int, limit: int | None = None
) -> DataFrame:
    """Add ``position`` in a seeded random order of the unique ``key``, and keep the first ``limit`` rows.

    Rows are ordered by hash, so the first ``limit`` rows are those below a hash threshold. That filter
    is pushed down to the scan, so the other rows are never shuffled. The threshold is raised until
    enough rows fall below it, which keeps the result exact.
    """
    sort_key = shuffle_key(seed, F.col(key))
    num_buckets = _bucket_count(rows)
    estimated_rows = 1 + min(
        estimated_bytes(rows) // _ESTIMATED_ROW_BYTES, _MAX_ESTIMATED_ROWS
    )
    fraction = 1.0 if limit is None else min(1.0, 2 * limit / estimated_rows)
    while True:
        candidates_df = (
            rows
            if fraction == 1
            else rows.filter(shuffle_key_to_fraction(sort_key) < fraction)
        )
        bucket = (
            shuffle_key_to_fraction(sort_key) * (num_buckets / fraction)
        ).try_cast("int")
        starts = _compute_bucket_offsets(candidates_df, bucket)
        if fraction == 1 or starts[-1] >= limit:
            break
        fraction = min(
            1.0, fraction * 2 * limit / starts[-1] if starts[-1] else fraction**0.5 * 2
        )
    return _assign_positions(
        candidates_df,
        bucket,
        starts,
        [sort_key, key],
        None if limit is None else [(0, limit)],
    )


def with_epoch_position(
    rows: DataFrame,
    key: str,
    seed: int,
    total: int,
    spans: Sequence[tuple[int, int, int]],
) -> DataFrame:
    """Repeat rows per epoch, adding ``epoch`` and the ``position`` in that epoch's shuffled order.

    ``total`` is the row count and ``spans`` lists the (epoch, start, exclusive end) position ranges
    to keep. Buckets outside all spans are pruned before the sort.
    """
    epochs = sorted({epoch for epoch, _, _ in spans})
    exploded_df = rows.select(
        "*", F.posexplode(constant_array(epochs, "int")).alias("_turn", "epoch")
    )
    sort_key = shuffle_key(seed, F.col("epoch"), F.col(key))
    num_buckets = max(1, min(_bucket_count(rows), _MAX_BUCKETS // len(epochs)))
    bucket = F.col("_turn") * num_buckets + (
        shuffle_key_to_fraction(sort_key) * num_buckets
    ).cast("int")

    # Number all epochs as one global sequence, with ``total`` positions per epoch.
    offsets = {epoch: index * total for index, epoch in enumerate(epochs)}
    keep_all = all((start, end) == (0, total) for _, start, end in spans)
    global_spans = (
        None
        if keep_all
        else merge_spans(
            (offsets[epoch] + start, offsets[epoch] + end)
            for epoch, start, end in spans
        )
    )
    numbered_df = _assign_positions(
        exploded_df,
        bucket,
        _compute_bucket_offsets(exploded_df, bucket),
        [sort_key, key],
        global_spans,
    )
    return numbered_df.withColumn(
        "position", F.col("position") - F.col("_turn").cast("long") * total
    ).drop("_turn")


def _bucket_count(rows: DataFrame) -> int:
    return min(
        _MAX_BUCKETS, _BUCKETS_PER_TASK * estimate_task_count(rows, _BYTES_PER_TASK)
    )


def _compute_bucket_offsets(rows: DataFrame, bucket: Column) -> np.ndarray:
    """Return the start offset of each bucket, followed by the total row count."""
    sizes = dict(rows.groupBy(bucket.alias("bucket")).count().collect())
    return np.cumsum(
        [0]
        + [sizes.get(bucket_id, 0) for bucket_id in range(max(sizes, default=0) + 1)]
    )


def _bucket_offset(bucket: Column, starts: np.ndarray) -> Column:
    return F.get(constant_array(starts.tolist(), "long"), bucket)


def _assign_positions(
    rows: DataFrame,
    bucket: Column,
    starts: np.ndarray,
    order_by: Sequence[Column | str],
    spans: Sequence[tuple[int, int]] | None,
) -> DataFrame:
    """Assign global positions bucket by bucket, and keep the rows within any half-open (start, end) span."""
    rows = rows.withColumn("_bucket", bucket)
    if spans is not None:
        overlaps_span = np.any(
            [(starts[:-1] < end) & (starts[1:] > start) for start, end in spans], axis=0
        )
        rows = rows.filter(
            F.get(constant_array(overlaps_span.tolist(), "boolean"), "_bucket")
        )
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_by))
    numbered_df = rows.withColumn(
        "position", _bucket_offset(F.col("_bucket"), starts) + rank - 1
    ).drop("_bucket")
    if spans is None:
        return numbered_df
    span_array = constant_array(spans, "array<long>")
    position = F.col("position")
    return numbered_df.filter(
        F.exists(span_array, lambda span: (span[0] <= position) & (position < span[1]))
    )
