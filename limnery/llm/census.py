"""Finding the few keys that occur more than once among very many, such as one for every fourth word.

As rows, such records would weigh several times the corpus. So they cross the shuffle as arrays, one
row for each chunk of input and bucket of keys. Where buckets are so many that those arrays would be
short, the records reach their bucket in several hops.

A key may be on any share of the records. Of a crowd of equal keys in a chunk, only the least record
travels to the key's bucket. The others are known to be repeats, and are dealt out evenly.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from limnery.llm.documents import slice_batches
from limnery.llm.words import build_list_column, mix64, is_run_start
from limnery.runtime.session import MAX_TASKS, task_slots

Records = dict[str, np.ndarray]

RECORDS_PER_BUCKET = 1_000_000
FAN_OUT = 1024

_HOT_KEY_THRESHOLD = 16
_BUCKETS_PER_HOT_KEY = 64

# Values of ``role``: a record without a hot key, the smallest record of a hot key, or any other record of a hot key.
PLAIN, _LEADER, _FOLLOWER = range(3)


def find_duplicate_records(
    texts_df: DataFrame,
    extract_records: Callable[[pa.RecordBatch], Records],
    fields: str,
    estimated_count: int,
    output_cols: Sequence[str],
    keep: Callable[[Records], np.ndarray] | None = None,
    keys: Sequence[str] = ("key",),
) -> DataFrame:
    """Return the ``output_cols`` of each record whose ``key``, a 64-bit hash, occurs more than once.

    ``extract_records`` builds records with the DDL schema ``fields`` from a batch of ``texts_df``, which has
    ``doc_id`` and ``text`` columns. ``estimated_count`` is the approximate record count, used to size buckets.
    ``keep`` optionally filters the result. It receives all duplicates of a key together, except that hot-key
    records (``role`` other than ``PLAIN``) may arrive separately. A hot-key group matches on all of ``keys``.
    """
    schema = StructType.fromDDL(f"{fields}, role BYTE")
    chunk_size = RECORDS_PER_BUCKET
    num_buckets = max(
        task_slots(texts_df.sparkSession), math.ceil(estimated_count / chunk_size)
    )
    widths = [1]
    while widths[0] * FAN_OUT < num_buckets:
        widths.insert(0, widths[0] * FAN_OUT)

    def extract_and_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = (
            {**part, "role": np.zeros(len(part["key"]), np.int8)}
            for part in map(extract_records, slice_batches(batches))
        )
        return _scatter_to_buckets(
            _rebatch_records(parts, chunk_size), keys, num_buckets, widths[0]
        )

    def rebucket(
        width: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for parts in _group_by_bucket(batches):
            yield from _scatter_to_buckets(
                _rebatch_records(parts, chunk_size), keys, num_buckets, width
            )

    def emit_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in _group_by_bucket(batches):
            for duplicates in _find_bucket_duplicates(
                _rebatch_records(parts, 2 * chunk_size), keys
            ):
                duplicates = (
                    _take_records(duplicates, keep(duplicates)) if keep else duplicates
                )
                yield pa.record_batch({name: duplicates[name] for name in output_cols})

    def shuffle_by_bucket(blocks_df: DataFrame) -> DataFrame:
        partitioned_df = blocks_df.repartitionById(
            min(num_buckets, MAX_TASKS), F.col("bucket")
        )
        return partitioned_df.sortWithinPartitions("bucket", F.xxhash64(*schema.names))

    # Every stage's input is sorted, so a retried task assigns its records to the same buckets.
    block_ddl = ", ".join(
        [
            "bucket INT",
            *(
                f"{field.name} ARRAY<{field.dataType.simpleString()}>"
                for field in schema
            ),
        ]
    )
    blocks_df = texts_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        extract_and_scatter, block_ddl
    )
    for width in widths[1:]:
        blocks_df = shuffle_by_bucket(blocks_df).mapInArrow(
            partial(rebucket, width), block_ddl
        )
    return shuffle_by_bucket(blocks_df).mapInArrow(
        emit_duplicates, StructType([schema[name] for name in output_cols])
    )


def later_copies(records: Records, keys: Sequence[str]) -> np.ndarray:
    """Return a mask of records that duplicate the ``keys`` of a smaller record, comparing fields in order."""
    is_duplicate = records["role"] == _FOLLOWER
    order = np.lexsort(list(records.values())[::-1])
    is_duplicate[order[~is_run_start(*(records[name][order] for name in keys))]] = True
    return is_duplicate


def _scatter_to_buckets(
    chunks: Iterable[Records], keys: Sequence[str], num_buckets: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Route each record to a bucket in the range of ``width`` buckets that contains its key's final bucket."""
    for chunk_index, chunk in enumerate(chunks):
        salt = int(
            mix64(
                np.array(
                    [TaskContext.get().partitionId() << 32 | chunk_index], np.uint64
                )
            )[0]
            >> 1
        )
        _mark_hot_keys(chunk, keys)
        range_start = chunk["key"] % num_buckets // width * width
        bucket_ids = range_start + salt % np.minimum(width, num_buckets - range_start)
        followers = np.flatnonzero(chunk["role"] == _FOLLOWER)
        bucket_ids[followers] = (
            salt % num_buckets + np.arange(len(followers)) % _BUCKETS_PER_HOT_KEY
        ) % num_buckets
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
        )
        unique_buckets, counts = np.unique(bucket_ids, return_counts=True)
        arrays = {
            name: build_list_column(counts, column[order])
            for name, column in chunk.items()
        }
        yield pa.record_batch({"bucket": unique_buckets.astype(np.int32), **arrays})


def _find_bucket_duplicates(
    chunks: Iterable[Records], keys: Sequence[str]
) -> Iterator[Records]:
    """Yield the duplicate records in one bucket. Hot-key duplicates are emitted eagerly to limit memory use."""
    buffered: list[Records] = []
    for chunk in chunks:
        records = _concat_records([*buffered, chunk])
        _mark_hot_keys(records, keys)
        is_follower = records["role"] == _FOLLOWER
        yield _take_records(records, is_follower)
        buffered = [_take_records(records, ~is_follower)]
    for records in buffered:
        yield _take_records(
            records, _occurs_more_than(records["key"], 1) | (records["role"] == _LEADER)
        )


def _mark_hot_keys(records: Records, keys: Sequence[str]) -> None:
    hot_rows = np.flatnonzero(
        _occurs_more_than(records["key"], _HOT_KEY_THRESHOLD)
        & (records["role"] != _FOLLOWER)
    )
    records["role"][hot_rows] = np.where(
        later_copies(_take_records(records, hot_rows), keys), _FOLLOWER, _LEADER
    )


def _occurs_more_than(values: np.ndarray, times: int) -> np.ndarray:
    sorted_values = np.sort(values)
    frequent = sorted_values[times:][sorted_values[times:] == sorted_values[:-times]]
    return pc.is_in(values, pa.array(frequent[is_run_start(frequent)])).to_numpy(
        zero_copy_only=False
    )


def _group_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[Records]]:
    """Yield an iterator over the records of each bucket. The input must be sorted by bucket."""

    def iter_bucket_slices() -> Iterator[tuple[int, Records]]:
        for batch in batches:
            buckets, starts, counts = np.unique(
                batch["bucket"].to_numpy(), return_index=True, return_counts=True
            )
            for bucket, start, count in zip(buckets, starts, counts):
                blocks = batch.slice(start, count).drop_columns("bucket")
                yield bucket, {
                    name: blocks[name].flatten().to_numpy()
                    for name in blocks.column_names
                }

    for _, group in itertools.groupby(iter_bucket_slices(), key=lambda item: item[0]):
        yield (records for _, records in group)


def _rebatch_records(parts: Iterable[Records], size: int) -> Iterator[Records]:
    buffered, count = [], 0
    for part in parts:
        buffered.append(part)
        count += len(part["key"])
        if count >= size:
            chunk = _concat_records(buffered)
            buffered = []
            count = 0
            yield chunk
    if count:
        yield _concat_records(buffered)


def _concat_records(parts: Sequence[Records]) -> Records:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _take_records(records: Records, indexer: np.ndarray) -> Records:
    return {name: column[indexer] for name, column in records.items()}
