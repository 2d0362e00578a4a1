"""Helpers for running streaming queries over all available data, checkpointed in the job's output folder."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from limnery.errors import require_positive
from limnery.operators.sampling import top_n_rows
from limnery.runtime import storage
from limnery.runtime.session import session_settings, task_slots
from limnery.runtime.store import OutputFolder

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Duplicates can arrive arbitrarily late, so deduplication state cannot be expired with a watermark.
# RocksDB keeps that state off-heap and checkpoints only the changes from each micro-batch.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on the non-null column ``key``, regardless of how late duplicates arrive.

    Spark's stateful deduplication has no map-side combine, so each Arrow batch is deduplicated before
    the shuffle. This keeps a heavily duplicated key from skewing one state partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def take_first_distinct(
    stream_df: DataFrame, key: str, size: int, folder: OutputFolder
) -> DataFrame:
    """Store the first ``size`` rows with distinct keys in ``kept``, oldest files first, and return them.

    That table is the only state. Rows are selected without reading their other columns, and once the
    table is full, new files are not scanned.
    """
    require_positive(size=size)
    sample_table = folder.table("kept")

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        remaining = size - (sample_table.read().count() if sample_table.exists() else 0)
        if remaining > 0:
            new_keys_df = sample_table.missing(
                batch_df.groupBy(key).agg(F.min("delivery").alias("delivery")), [key]
            )
            selected_keys_df = top_n_rows(new_keys_df, remaining, "delivery", key)
            sample_table.append(
                batch_df.drop("delivery")
                .dropDuplicates([key])
                .join(selected_keys_df, key, "left_semi")
            )

    file_order = F.struct("_metadata.file_modification_time", "_metadata.file_path")
    for_each_batch(
        stream_df.withColumn("delivery", file_order), folder, process_batch, "append"
    )
    return sample_table.read()


def append_to_table(
    stream_df: DataFrame,
    folder: OutputFolder,
    name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append the stream to the Parquet table ``name`` with exactly-once semantics, and return the full table."""
    _run_query(
        stream_df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", folder.path(name)),
        folder,
    )
    return (
        folder.spark.read.schema(stream_df.schema)
        .parquet(folder.path(name))
        .select(stream_df.columns)
    )


def for_each_batch(
    stream_df: DataFrame,
    folder: OutputFolder,
    batch_handler: Callable[[DataFrame, int], object],
    output_mode: str,
) -> None:
    """Call ``batch_handler`` with each micro-batch and its id. The last batch may be replayed after a restart.

    If no data has arrived yet, the handler gets an empty batch with id -1 so that it creates its output tables.
    """
    _run_query(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(batch_handler),
        folder,
    )
    if not has_stream_started(folder):
        batch_handler(folder.spark.createDataFrame([], stream_df.schema).limit(0), -1)


def has_stream_started(folder: OutputFolder) -> bool:
    """Return whether the stream's checkpoint in this folder has recorded any offsets."""
    return bool(
        storage.list_matching_names(
            folder.spark, folder.path("progress/offsets/[0-9]*")
        )
    )


def _run_query(writer: DataStreamWriter, folder: OutputFolder) -> None:
    spark = folder.spark
    # State partitions are never coalesced, so default to one per core unless a count is configured.
    num_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) or str(
        task_slots(spark)
    )
    with session_settings(
        spark, {**_STATE_STORE_CONFIG, _SHUFFLE_PARTITIONS_KEY: num_partitions}
    ):
        query = (
            writer.option("checkpointLocation", folder.path("progress"))
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
