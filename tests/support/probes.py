"""Test helpers for injecting failures and inspecting Spark tasks and query plans."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from limnery.runtime.store import StoredTable


class TaskLog:
    """File-backed log that Spark tasks write to and tests read afterwards."""

    def __init__(self, folder: Path):
        self.folder = folder / f"diary-{uuid.uuid4().hex}"
        self.folder.mkdir()

    def note(self, entry: object) -> None:
        (self.folder / uuid.uuid4().hex).write_text(json.dumps(entry))

    def entries(self) -> list:
        return [json.loads(path.read_text()) for path in self.folder.iterdir()]


def fail_first_attempt(func, task_log: TaskLog):
    """Wrap ``func`` so that it raises on the second call in each task's first attempt."""
    calls = []

    def wrapper(*args):
        calls.append(None)
        if len(calls) == 2 and TaskContext.get().attemptNumber() == 0:
            task_log.note("died")
            raise OSError("made-up loss of an executor")
        return func(*args)

    return wrapper


def crash_after_commits(monkeypatch, table_name: str, num_commits: int) -> None:
    """Simulate a crash mid-write once the table has ``num_commits`` commits, leaving a partial file behind."""
    original_next_folder = StoredTable.next_folder

    def next_folder_or_crash(table: StoredTable, *args: str) -> str:
        folder = original_next_folder(table, *args)
        if (
            table.path.endswith(f"/{table_name}")
            and len(list(Path(table.path).glob("*/_SUCCESS"))) >= num_commits
        ):
            Path(folder).mkdir(parents=True)
            (Path(folder) / "part-00000.parquet").write_text(
                "made-up remains of a write that never finished"
            )
            raise InterruptedError("stopped")
        return folder

    monkeypatch.setattr(StoredTable, "next_folder", next_folder_or_crash)


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the ``with`` block."""
    plans, original_write = [], ClassicDataFrame.write

    def record_write(frame: DataFrame) -> DataFrameWriter:
        plans.append(get_physical_plan(frame))
        return original_write.fget(frame)

    with mock.patch.object(ClassicDataFrame, "write", property(record_write)):
        yield plans


@contextmanager
def writing_tasks() -> Iterator[list[int]]:
    """Capture the partition count of every DataFrame written inside the ``with`` block."""
    partition_counts = []
    original_write = ClassicDataFrame.write

    def record_write(frame: DataFrame) -> DataFrameWriter:
        partition_counts.append(frame.rdd.getNumPartitions())
        return original_write.fget(frame)

    with mock.patch.object(ClassicDataFrame, "write", property(record_write)):
        yield partition_counts


@contextmanager
def written_frames() -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written inside the ``with`` block."""
    frames = []
    original_write = ClassicDataFrame.write

    def record_write(frame: DataFrame) -> DataFrameWriter:
        frames.append(frame)
        return original_write.fget(frame)

    with mock.patch.object(ClassicDataFrame, "write", property(record_write)):
        yield frames


def count_shuffled_rows(column: str, frame: DataFrame) -> int:
    """Execute the DataFrame and count the rows written by shuffles that include ``column``."""
    shuffles = [
        node
        for node in _find_executed_plan_nodes(frame, "Exchange")
        if column in node.schema().fieldNames()
    ]
    return sum(node.longMetric("shuffleRecordsWritten").value() for node in shuffles)


def rows_seen_by_python(frame: DataFrame) -> int:
    """Execute the DataFrame and count the rows processed by its Arrow UDFs."""
    return sum(
        node.longMetric("pythonNumRowsReceived").value()
        for node in _find_executed_plan_nodes(frame, "ArrowEvalPython")
    )


def get_max_broadcast_rows(frame: DataFrame) -> int:
    """Execute the DataFrame and return the row count of its largest broadcast table."""
    return max(
        (
            node.longMetric("numOutputRows").value()
            for node in _find_executed_plan_nodes(frame, "BroadcastExchange")
        ),
        default=0,
    )


def _find_executed_plan_nodes(frame: DataFrame, node_name: str) -> Iterator:
    frame.collect()
    nodes = [frame._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == node_name:
            yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes.extend(
                node.children().apply(index) for index in range(node.children().size())
            )


def count_shuffles(column: str, plans: list[str]) -> int:
    """Count the shuffle exchanges in ``plans`` whose input includes ``column``."""
    return sum(
        len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plan)) for plan in plans
    )


def get_physical_plan(frame: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return frame.sparkSession._jvm.PythonSQLUtils.explainString(
        frame._jdf.queryExecution(), "formatted"
    )
