"""Apply Python functions to a DataFrame: per row, per batch, in resumable waves, or as a distributed sum."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from limnery.errors import require_positive
from limnery.runtime.session import MAX_TASKS, MEGABYTE, estimate_task_count, task_slots
from limnery.runtime.store import stage

BatchFunction = Callable[..., Sequence[pa.Array | list]]
BatchAggregator = Callable[[pa.RecordBatch], np.ndarray]

_HEAVY_BYTES_PER_TASK = 16 * MEGABYTE
_TASKS_PER_SLOT_AND_WAVE = 4
_MAX_WAVES = 200


def map_batches(
    df: DataFrame,
    input_cols: Sequence[str],
    output_ddl: str,
    load_fn: Callable[[], BatchFunction],
    batch_size: int,
) -> DataFrame:
    """Apply a batch function, replacing ``input_cols`` with the columns declared in ``output_ddl``.

    ``load_fn`` is called once per non-empty partition. The function it returns takes one Arrow array
    per input column, of at most ``batch_size`` rows, and returns one array or list per output column.
    Results are streamed batch by batch, so they may be much larger than their inputs.
    """
    require_positive(batch_size=batch_size)
    passthrough_cols = [name for name in df.columns if name not in input_cols]
    output_schema = StructType.fromDDL(output_ddl)
    output_types = to_arrow_schema(output_schema).types
    result_cols = passthrough_cols + output_schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_fn = None
        for batch in _rebatch(batches, batch_size):
            batch_fn = batch_fn or load_fn()
            results = batch_fn(*(batch[name] for name in input_cols))
            columns = [
                pa.array(result, dtype)
                for result, dtype in zip(results, output_types, strict=True)
            ]
            yield pa.record_batch(
                [batch[name] for name in passthrough_cols] + columns, names=result_cols
            )

    return df.mapInArrow(
        process_partition,
        StructType(
            [df.schema[name] for name in passthrough_cols] + output_schema.fields
        ),
    )


def map_rows(
    df: DataFrame,
    input_cols: Sequence[str],
    output_ddl: str,
    row_fn: Callable[..., dict],
    batch_size: int = 128,
) -> DataFrame:
    """Like ``map_batches``, but ``row_fn`` maps one row's inputs to a dict. Missing outputs become null."""
    output_cols = StructType.fromDDL(output_ddl).names

    def process_batch(*columns: pa.Array) -> list[list]:
        results = [
            row_fn(*values)
            for values in zip(*(column.to_pylist() for column in columns))
        ]
        return [[result.get(name) for result in results] for name in output_cols]

    return map_batches(df, input_cols, output_ddl, lambda: process_batch, batch_size)


def hash_repartition(
    df: DataFrame, num_partitions: int, *keys: Column | str
) -> DataFrame:
    """Repartition into exactly ``num_partitions`` partitions, colocating rows with equal keys.

    Partitions by a hash of the keys. Spark would optimize away a repartition on the keys themselves
    after an aggregation on them, and could then coalesce the partitions.
    """
    return df.repartition(num_partitions, F.xxhash64(*keys))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores for compute-heavy work such as decoding.

    Spark sizes tasks by bytes, so only small inputs need this; large inputs are not reshuffled.
    """
    slots = task_slots(df.sparkSession)
    return (
        hash_repartition(df, slots, *keys)
        if estimate_heavy_task_count(df) == slots
        else df
    )


def estimate_heavy_task_count(df: DataFrame) -> int:
    """Estimate the task count for work on ``df`` that is compute-heavy relative to its size in bytes."""
    return estimate_task_count(df, _HEAVY_BYTES_PER_TASK)


def split_into_waves(
    df: DataFrame, row_count: int, keys: Sequence[Column | str], rows_per_task: int
) -> Iterator[DataFrame]:
    """Split ``row_count`` rows into waves, each sized to run a few tasks per task slot.

    A job that commits each wave before starting the next loses at most one wave if interrupted.
    Rows with equal ``keys`` go to the same wave and partition. Empty input yields one empty wave,
    so the job's output table is still created.
    """
    require_positive(rows_per_task=rows_per_task)
    if not row_count:
        yield df.limit(0)
        return
    slots = task_slots(df.sparkSession)
    num_waves, tasks_per_wave = plan_waves(df.sparkSession, row_count, rows_per_task)
    if num_waves > 1:
        assigned_df = df.withColumn("wave", F.pmod(F.xxhash64(*keys), F.lit(num_waves)))
        bucket = F.pmod(
            F.hash(*keys), F.lit(slots)
        )  # Each wave is staged as one file per core.
        df = stage(
            hash_repartition(
                assigned_df, min(MAX_TASKS, num_waves * slots), "wave", bucket
            ),
            ["wave"],
        )
    for wave_index in range(num_waves):
        wave_df = (
            df.where(F.col("wave") == wave_index).drop("wave") if num_waves > 1 else df
        )
        yield hash_repartition(wave_df, tasks_per_wave, *keys)


def plan_waves(
    spark: SparkSession, row_count: int, rows_per_task: int
) -> tuple[int, int]:
    """Return the number of waves and the number of tasks per wave for ``row_count`` rows."""
    slots = task_slots(spark)
    tasks_per_slot = max(row_count, 1) / (slots * rows_per_task)
    num_waves = min(_MAX_WAVES, math.ceil(tasks_per_slot / _TASKS_PER_SLOT_AND_WAVE))
    return num_waves, slots * math.ceil(tasks_per_slot / num_waves)


def sum_over_tasks(
    df: DataFrame,
    num_tasks: int,
    load_fn: Callable[[], BatchAggregator],
    batch_size: int | None = None,
    fan_in: int = 32,
) -> np.ndarray | None:
    """Sum the fixed-length 1-D float arrays computed from each batch. Return None for empty input.

    ``load_fn`` is called once per task and returns the batch aggregator. Each of the ``num_tasks``
    partitions produces a partial sum, and these are tree-reduced until at most ``fan_in`` remain to
    collect. They are added in partition order, so the result is bitwise reproducible.
    """
    sums = _compute_partial_sums(
        df.withColumn("_task", F.spark_partition_id()), load_fn, batch_size
    )
    while num_tasks > fan_in:
        num_tasks = math.ceil(num_tasks / fan_in)
        repartitioned_df = sums.repartition(num_tasks, "_task").sortWithinPartitions(
            "_task"
        )
        sums = _compute_partial_sums(
            repartitioned_df, lambda: _merge_partial_sums, None
        )
    collected = sums.toArrow().sort_by("_task")
    return _merge_partial_sums(collected) if len(collected) else None


def _compute_partial_sums(
    df: DataFrame, load_fn: Callable[[], BatchAggregator], batch_size: int | None
) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aggregator, total = None, 0.0
        for batch in (
            _rebatch(batches, batch_size) if batch_size else filter(len, batches)
        ):
            aggregator = aggregator or load_fn()
            total = total + aggregator(batch)
        if aggregator:
            yield pa.record_batch(
                {"_task": batch["_task"][:1], "total": [total.tobytes()]}
            )

    return df.mapInArrow(sum_partition, "_task INT, total BINARY")


def _merge_partial_sums(sums: pa.RecordBatch | pa.Table) -> np.ndarray:
    return sum(np.frombuffer(total.as_py()) for total in sums["total"])


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Yield batches of exactly ``size`` rows, except for the last, which may be shorter."""
    remainder = None
    for batch in batches:
        batch = pa.concat_batches([remainder, batch]) if remainder else batch
        aligned_length = len(batch) - len(batch) % size
        yield from (
            batch.slice(start, size) for start in range(0, aligned_length, size)
        )
        remainder = batch.slice(aligned_length)
    if remainder:
        yield remainder
