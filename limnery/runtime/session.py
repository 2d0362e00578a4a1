"""Spark session setup, the shared scratch directory, and size estimates for broadcasting and partitioning."""

import math
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

MEGABYTE = 1 << 20
MAX_TASKS = 200_000

# The size the optimizer reports for an input without statistics.
_UNKNOWN_SIZE_BYTES = 2**63 - 1

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("limnery").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Name a new folder that every executor can reach, below ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/limnery/{purpose}-{uuid.uuid4().hex[:12]}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="limnery-"))
    return sc.getCheckpointDir()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply runtime settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently.

    With dynamic allocation, few executors may be running yet, so the shuffle partition count is used as a lower bound.
    """
    slots = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return max(slots, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return slots


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. It is far too high after a join or without statistics."""
    return _estimate_plan_bytes(rows._jdf.queryExecution().optimizedPlan())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` stays within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def estimate_task_count(rows: DataFrame, bytes_per_task: int) -> int:
    """Estimate the number of tasks needed to use every core and give each task about ``bytes_per_task`` of ``rows``.

    Assumes a join is no larger than its inputs. Falls back to the shuffle partition count if the size is unknown.
    """
    spark = rows.sparkSession
    leaf_plans = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        _estimate_plan_bytes(leaf_plans.apply(index))
        for index in range(leaf_plans.size())
    )
    if input_bytes >= _UNKNOWN_SIZE_BYTES:
        target_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    else:
        target_tasks = math.ceil(
            min(estimated_bytes(rows), input_bytes) / bytes_per_task
        )
    return max(task_slots(spark), min(MAX_TASKS, target_tasks))


def _estimate_plan_bytes(plan) -> int:
    return int(plan.stats().sizeInBytes())
