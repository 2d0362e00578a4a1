"""Derive the state of each cell from the attempts reported by render workers.

A cell is one combination of prompt, checkpoint, step count and guidance scale. An attempt with a null
image has failed. A cell's current render is its latest successful attempt, with ties broken by the highest id.
"""

import functools
import itertools
import operator
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnery.runtime.store import KeyedTable

CELL_KEY = ("entry_id", "checkpoint_step", "num_steps", "guidance")


class RenderSetting(NamedTuple):
    """The render parameters of a cell, excluding the prompt."""

    checkpoint_step: int
    num_steps: int
    guidance: float

    def matches(self) -> Column:
        """Return a predicate that matches rows rendered with this setting."""
        return functools.reduce(
            operator.and_,
            (F.col(name) == value for name, value in self._asdict().items()),
        )

    def as_struct(self) -> Column:
        """Return this setting as a struct literal matching the render table's schema."""
        return F.struct(*map(F.lit, self)).cast(
            "struct<checkpoint_step: bigint, num_steps: int, guidance: double>"
        )


def build_settings_grid(
    checkpoint_steps: Sequence[int],
    step_counts: Sequence[int],
    guidance_scales: Sequence[float],
) -> list[RenderSetting]:
    """Return the deduplicated Cartesian product of the given values, with guidance scale varying fastest."""
    combinations = itertools.product(checkpoint_steps, step_counts, guidance_scales)
    return [RenderSetting(*values) for values in dict.fromkeys(combinations)]


def filter_by_settings(
    attempts: DataFrame, settings: Iterable[RenderSetting]
) -> DataFrame:
    """Keep the attempts that match any of the given settings."""
    return attempts.filter(
        functools.reduce(operator.or_, (setting.matches() for setting in settings))
    )


def get_latest_renders(attempts: DataFrame) -> DataFrame:
    """Return the latest successful render for each cell that has one.

    Uses an aggregate instead of a window, so retries and duplicates are dropped before the shuffle.
    """
    agg_exprs = [
        F.max_by(name, _recency_key()).alias(name)
        for name in ("render_id", "finished_at", "image")
    ]
    return _filter_successful(attempts).groupBy(*CELL_KEY).agg(*agg_exprs)


def pivot_latest_render_ids(
    attempts: DataFrame, column_settings: Mapping[str, RenderSetting]
) -> DataFrame:
    """Pivot to one row per prompt, with a named column per setting holding its latest successful ``render_id``."""
    agg_exprs = [
        F.max_by("render_id", F.when(setting.matches(), _recency_key())).alias(name)
        for name, setting in column_settings.items()
    ]
    return (
        filter_by_settings(_filter_successful(attempts), column_settings.values())
        .groupBy("entry_id")
        .agg(*agg_exprs)
    )


def find_pending_cells(
    prompts: DataFrame, attempts: DataFrame, settings: Sequence[RenderSetting]
) -> DataFrame:
    """Return the ``prompts`` x ``settings`` cells with no successful render, and their ``failed_attempts`` count."""
    outcomes = (
        filter_by_settings(attempts, settings)
        .select("render_id", *CELL_KEY, F.col("image").isNotNull().alias("done"))
        .distinct()
    )
    attempt_stats = outcomes.groupBy(*CELL_KEY).agg(
        F.bool_or("done").alias("done"), F.count("*").alias("failed_attempts")
    )
    expected_cells = prompts.select(
        "*",
        F.inline(
            F.array(*(setting.as_struct() for setting in dict.fromkeys(settings)))
        ),
    )
    cells = expected_cells.join(attempt_stats, list(CELL_KEY), "left").fillna(
        {"done": False, "failed_attempts": 0}
    )
    return cells.filter(~F.col("done")).drop("done")


def upsert_latest_renders(table: KeyedTable, attempts: DataFrame) -> None:
    """Upsert each cell's latest render in a single commit, writing only renders newer than the stored ones."""
    updates_df = get_latest_renders(attempts).withColumn(
        "image_bytes", F.length("image").cast("long")
    )
    if table.exists():
        existing_df = table.read_for(
            updates_df, CELL_KEY, "finished_at", "render_id"
        ).select(*CELL_KEY, _recency_key().alias("stored"))
        is_newer = F.col("stored").isNull() | (_recency_key() > F.col("stored"))
        updates_df = (
            updates_df.join(existing_df, list(CELL_KEY), "left")
            .filter(is_newer)
            .drop("stored")
        )
    table.upsert(updates_df)


def _filter_successful(attempts: DataFrame) -> DataFrame:
    return attempts.filter(F.col("image").isNotNull())


def _recency_key() -> Column:
    return F.struct("finished_at", "render_id")
