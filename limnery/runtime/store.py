"""Job outputs stored as Parquet tables with atomic commits, so an interrupted job never leaves a partial table.

Each write goes to a new folder ``commit=<number>-<kind>`` and becomes visible once Spark writes its
``_SUCCESS`` marker. Commits are never overwritten or deleted: readers of an earlier snapshot are
unaffected, and expiring old commits is left to the storage retention policy.
"""

import json
import logging
import math
import re
import weakref
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from limnery.errors import SettingsChangedError
from limnery.runtime import storage
from limnery.runtime.session import (
    MEGABYTE,
    estimated_bytes,
    fits_broadcast,
    new_scratch_path,
    session_settings,
)

log = logging.getLogger(__name__)

# A compacted commit supersedes all commits from ``first`` up to itself; ``tier`` is its compaction level.
_COMMIT_FOLDER_PATTERN = re.compile(
    r"commit=(?P<number>\d+)-(?:tier(?P<tier>\d+)from(?P<first>\d+)|.+)"
)

# Commit kinds that supersede earlier commits: a full snapshot, and all deltas since the last full snapshot.
_FULL_COMMIT = "full"
_MERGED_COMMIT = "merged"

# Compaction thresholds: the number of commits to merge, and the delta-to-base size ratio for a keyed table rewrite.
_MERGE_AFTER_COMMITS = 16
_REWRITE_THRESHOLD_RATIO = 0.25

# Target file size for compaction. Commits that are already this large do not benefit from it.
_COMPACTED_FILE_BYTES = 64 * MEGABYTE

_ROW_GROUP_LIMIT_OPTION = "parquet.block.row.count.limit"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Maps each DataFrame returned by ``stage`` to its scratch folder.
_staged_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def stage(
    rows: DataFrame, partition_by: Sequence[str] = (), group_rows: int | None = None
) -> DataFrame:
    """Materialize ``rows`` in the shared scratch folder and read them back.

    This truncates the lineage in a way that survives executor loss and gives the optimizer
    accurate size statistics. Upstream shuffle files are cleaned up immediately. See
    ``StoredTable`` for ``group_rows``.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "stage")
    writer = (
        rows.write.option(_ROW_GROUP_LIMIT_OPTION, group_rows)
        if group_rows
        else rows.write
    )
    with eager_shuffle_cleanup(spark):
        writer.parquet(folder, partitionBy=list(partition_by), compression="zstd")
    staged_df = spark.read.schema(rows.schema).parquet(folder)
    staged_df = staged_df.select(rows.columns) if partition_by else staged_df
    _staged_folders[staged_df] = folder
    return staged_df


def drop_staged(*staged_dfs: DataFrame) -> None:
    """Delete the files of staged DataFrames that will not be read again. DataFrames not from ``stage`` are ignored."""
    for df in staged_dfs:
        if folder := _staged_folders.pop(df, None):
            storage.remove_scratch_folder(df.sparkSession, folder)


def drop_staged_partition(
    staged_df: DataFrame, column: str, partition_value: int
) -> None:
    """Like ``drop_staged``, but delete a single partition of a staged DataFrame partitioned by ``column``."""
    if (folder := _staged_folders.get(staged_df)) and column in staged_df.columns:
        storage.remove_scratch_folder(
            staged_df.sparkSession, f"{folder}/{column}={partition_value:d}"
        )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each write cleans up its shuffle files on completion."""
    return session_settings(spark, _SHUFFLE_CLEANUP_CONF)


def create_small_dataframe(
    spark: SparkSession, columns: Mapping[str, object]
) -> DataFrame:
    """Create a single-partition DataFrame from in-memory columns, so a model or report is written as one file."""
    return spark.createDataFrame(pa.table(columns)).coalesce(1)


def commit_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that emits the ``_SUCCESS`` marker even on clusters that disable it."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def _parse_commit_name(commit: str) -> re.Match:
    """Parse a commit's folder name or full path into its components."""
    return _COMMIT_FOLDER_PATTERN.fullmatch(commit.rpartition("/")[2])


def _first_covered_commit(commit: str) -> int:
    parts = _parse_commit_name(commit)
    return int(parts["first"] or parts["number"])


class StoredTable:
    """A table consisting of its latest full snapshot and all appends committed since.

    Spark reads thousands of rows per batch, but a batch never spans Parquet row groups. For rows
    with large arrays, ``group_rows`` caps the rows per row group to limit reader memory usage.
    ``file_rows`` caps the rows per output file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        group_rows: int | None = None,
        file_rows: int | None = None,
    ):
        self.spark = spark
        self.path = path
        limits = {_ROW_GROUP_LIMIT_OPTION: group_rows, "maxRecordsPerFile": file_rows}
        self._options = {option: limit for option, limit in limits.items() if limit}
        self._finished: set[str] = set()
        self._schema: StructType | None = None

    def commits(self) -> list[str]:
        """Return the commit folders that make up the current snapshot, oldest first."""
        active_commits, covered_from = [], math.inf
        for name in reversed(self._folder_names()):
            is_full = name.endswith(_FULL_COMMIT)
            if (
                is_full or int(_parse_commit_name(name)["number"]) < covered_from
            ) and self._is_finished(name):
                active_commits.append(f"{self.path}/{name}")
                covered_from = (
                    0 if name.endswith(_MERGED_COMMIT) else _first_covered_commit(name)
                )
                if is_full:
                    break
        return active_commits[::-1]

    def exists(self) -> bool:
        """Return whether the table has at least one completed commit."""
        return bool(self.commits())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the result."""
        return self._read(self.commits()).drop("commit")

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table's contents with ``rows`` and return them as read back from storage."""
        return self._write(rows, _FULL_COMMIT, partition_by)

    def append(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Append ``rows`` to the table."""
        self._write(rows, "added", partition_by)

    def append_once(self, rows: DataFrame, batch_id: int) -> None:
        """Idempotently append a streaming micro-batch, skipping it if an earlier attempt committed it.

        Compaction runs before the write, so the batch that the stream may replay keeps its own commit.
        """
        kind = f"batch{batch_id}"
        if not any(folder.endswith(f"-{kind}") for folder in self.commits()):
            self.compact()
            self._write(rows, kind, ())

    def compact(self) -> None:
        """Compact the latest appends to an unpartitioned table into one commit once enough small ones accumulate.

        Only commits in the same tier are merged. Over many small appends, both the number of folders
        to read and the number of rewrites per row therefore grow logarithmically.
        """
        while (
            len(candidates := self._additions()[-_MERGE_AFTER_COMMITS:])
            == _MERGE_AFTER_COMMITS
        ):
            tiers = {
                int(_parse_commit_name(folder)["tier"] or 0) for folder in candidates
            }
            if len(tiers) > 1:
                return
            df = self._read(candidates)
            num_files = max(1, math.ceil(estimated_bytes(df) / _COMPACTED_FILE_BYTES))
            if num_files >= len(candidates):
                return
            kind = f"tier{tiers.pop() + 1}from{_first_covered_commit(candidates[0])}"
            self._write(df.drop("commit").coalesce(num_files), kind, ())

    def read_for(
        self, rows: DataFrame, keys: Sequence[str], *columns: str
    ) -> DataFrame:
        """Read ``keys`` and ``columns`` from the table for a join with ``rows`` on those keys.

        If only the keys of ``rows`` fit in a broadcast, prefilter with a semi join to avoid shuffling the whole table.
        """
        stored_df = self.read().select(*keys, *columns)
        keys_df = rows.select(*keys)
        if fits_broadcast(keys_df) and not fits_broadcast(stored_df):
            return stored_df.join(F.broadcast(keys_df), list(keys), "left_semi")
        return stored_df

    def missing(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the subset of ``rows`` whose keys are not yet in the table."""
        return (
            rows.join(self.read_for(rows, keys), list(keys), "left_anti")
            if self.exists()
            else rows
        )

    def next_folder(self, kind: str = _FULL_COMMIT) -> str:
        """Return the path for the next commit. Numbers of incomplete commits are never reused."""
        commit_numbers = [
            int(_parse_commit_name(name)["number"]) for name in self._folder_names()
        ]
        return f"{self.path}/commit={max(commit_numbers, default=0) + 1:08d}-{kind}"

    def _additions(self) -> list[str]:
        return [
            folder for folder in self.commits() if not folder.endswith(_FULL_COMMIT)
        ]

    def _is_finished(self, name: str) -> bool:
        """Check for the ``_SUCCESS`` marker. Completion is permanent, so it is cached to spare streams rechecks."""
        if name not in self._finished and storage.exists(
            self.spark, f"{self.path}/{name}/_SUCCESS"
        ):
            self._finished.add(name)
        return name in self._finished

    def _folder_names(self) -> list[str]:
        names = storage.list_matching_names(self.spark, f"{self.path}/commit=*")
        return [name for name in names if _COMMIT_FOLDER_PATTERN.fullmatch(name)]

    def _write(
        self, rows: DataFrame, kind: str, partition_by: Sequence[str]
    ) -> DataFrame:
        folder = self.next_folder(kind)
        writer = commit_writer(rows).options(**self._options)
        if partition_by:
            # Save the schema: folder names lose partition column types, and an empty write produces no data files.
            storage.create_file_atomically(
                self.spark, f"{folder}/_schema.json", rows.schema.json().encode()
            )
            writer = writer.mode("append").partitionBy(*partition_by)
        writer.parquet(folder)
        self._schema = rows.schema
        return self._read([folder]).drop("commit")

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            raise FileNotFoundError(f"no finished table at {self.path}")
        if self._schema is None:
            self._schema = self._stored_schema(folders[-1])
        schema = StructType(list(self._schema)).add("commit", StringType())
        return (
            self.spark.read.option("basePath", self.path)
            .schema(schema)
            .parquet(*folders)
            .select(schema.names)
        )

    def _stored_schema(self, folder: str) -> StructType:
        if storage.exists(self.spark, f"{folder}/_schema.json"):
            return StructType.fromJson(
                json.loads(storage.read_text(self.spark, f"{folder}/_schema.json"))
            )
        return self.spark.read.parquet(folder).schema


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, taken from the latest commit that contains the key.

    An upsert writes only the changed rows, and reads apply these deltas to the last full snapshot.
    To keep reads cheap, deltas are compacted periodically and merged into the base once they are large.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = list(keys)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        commits = self.commits()
        base_df = self._read(commits[:1]).drop("commit")
        if len(commits) == 1:
            return base_df
        unchanged_df = base_df.join(
            self._read(commits[1:]).select(*self.keys), self.keys, "left_anti"
        )
        return self._newest(commits[1:]).unionByName(unchanged_df)

    def upsert(self, rows: DataFrame) -> None:
        """Insert or update ``rows``, which must have unique keys."""
        self._write(rows, "added" if self.exists() else _FULL_COMMIT, ())
        self.compact()

    def compact(self) -> None:
        """Once enough deltas accumulate, merge them into one commit, or rewrite the table if they are large."""
        if len(self._additions()) < _MERGE_AFTER_COMMITS:
            return
        base, *deltas = self.commits()
        if estimated_bytes(
            self._read(deltas)
        ) >= _REWRITE_THRESHOLD_RATIO * estimated_bytes(self._read([base])):
            self.replace(self.read())
        else:
            self._write(self._newest(deltas), _MERGED_COMMIT, ())

    def _newest(self, deltas: Sequence[str]) -> DataFrame:
        df = self._read(deltas)
        columns = df.drop("commit").columns
        if len(deltas) > 1:
            latest_values = [
                F.max_by(name, "commit").alias(name)
                for name in columns
                if name not in self.keys
            ]
            df = df.groupBy(*self.keys).agg(*latest_values)
        return df.select(columns)


class OutputFolder:
    """The root folder for a job's outputs. Defaults to a new scratch folder if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None, job: str = "job"):
        self.spark = spark
        self.root = path.rstrip("/") if path else new_scratch_path(spark, job)
        if not path:
            log.info("%s writes to %s", job, self.root)

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the output folder."""
        return f"{self.root}/{name}"

    def table(self, name: str, group_rows: int | None = None) -> StoredTable:
        """Return the stored table ``name``, which may not exist yet."""
        return StoredTable(self.spark, self.path(name), group_rows)

    def keyed_table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        """Return the keyed table ``name``, which may not exist yet."""
        return KeyedTable(self.spark, self.path(name), keys)

    def pin(self, settings: Mapping[str, object], resuming: bool) -> None:
        """Persist a run's settings. When ``resuming``, they must match the most recently saved settings."""
        current = json.dumps(settings, sort_keys=True)
        versions = storage.list_matching_names(self.spark, self.path("settings/*.json"))
        saved = (
            storage.read_text(self.spark, self.path(f"settings/{versions[-1]}"))
            if versions
            else None
        )
        if saved == current:
            return
        if resuming:
            raise SettingsChangedError(
                f"{self.root} holds work begun with {saved}; use a new output for {current}"
            )
        storage.create_file_atomically(
            self.spark,
            self.path(f"settings/{len(versions):08d}.json"),
            current.encode(),
        )
