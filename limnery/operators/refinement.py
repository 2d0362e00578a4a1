"""Warm-start k-means. Cluster ids are preserved, so manually assigned labels stay valid."""

import functools
import itertools
from collections.abc import Callable, Iterator
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnery.errors import require_positive
from limnery.operators.centers import (
    MAX_PAGE_BYTES,
    Centers,
    iter_center_pages,
    recompute_centers,
)
from limnery.operators.vector_blocks import VectorBlocks
from limnery.runtime.store import StoredTable, stage


class _Iteration(NamedTuple):
    """Result of one iteration: the total squared center movement and a callable returning the centers DataFrame."""

    movement: float
    model: Callable[[], DataFrame]


def refine_centers(
    vectors: DataFrame,
    centers: DataFrame,
    model_table: StoredTable,
    *,
    dims: int,
    max_rounds: int,
    tolerance: float | None,
    save_every: int,
    page_bytes: int = MAX_PAGE_BYTES,
) -> DataFrame:
    """Run up to ``max_rounds`` k-means iterations, until the total squared center movement is at most ``tolerance``.

    Without a tolerance, exactly ``max_rounds`` iterations run. The state (``cluster_id``, ``size``, ``center``,
    ``rounds``, ``finished``) is checkpointed to ``model_table`` every ``save_every`` iterations and at the end.
    If ``model_table`` holds an unfinished checkpoint, the run resumes from it and produces the same result.
    """
    require_positive(max_rounds=max_rounds, save_every=save_every)
    iteration = get_resume_iteration(model_table)
    with closing(
        _steps(vectors, model_table.read() if iteration else centers, dims, page_bytes)
    ) as steps:
        while True:
            step, iteration = next(steps), iteration + 1
            finished = iteration >= max_rounds or (
                tolerance is not None and step.movement <= tolerance
            )
            if finished or iteration % save_every == 0:
                saved_df = model_table.replace(
                    step.model().withColumns(
                        {"rounds": F.lit(iteration), "finished": F.lit(finished)}
                    )
                )
                if finished:
                    return saved_df.drop("finished")


def get_resume_iteration(model_table: StoredTable) -> int:
    """Return the number of iterations completed by an unfinished checkpoint, or 0 if there is nothing to resume."""
    state = model_table.read().first() if model_table.exists() else None
    return state.rounds if state and "finished" in state and not state.finished else 0


def _steps(
    vectors: DataFrame, centers: DataFrame, dims: int, page_bytes: int
) -> Iterator[_Iteration]:
    pages = list(itertools.islice(iter_center_pages(centers, dims, page_bytes), 2))
    if len(pages) == 1:
        yield from _iterate_in_memory(vectors, pages[0])
    else:
        yield from _iterate_distributed(stage(vectors), centers, dims, page_bytes)


def _iterate_in_memory(vectors: DataFrame, centers: Centers) -> Iterator[_Iteration]:
    """Iterate on a model that fits in one page, with a single pass over the cached blocks per iteration."""
    with VectorBlocks(vectors) as blocks:
        while True:
            (stats,) = blocks.tally([centers.points])
            centers = Centers(centers.ids, stats.means)
            build_model_df = functools.partial(
                centers.to_frame, vectors.sparkSession, size=stats.sizes
            )
            yield _Iteration(float(stats.movement.sum()), build_model_df)


def _iterate_distributed(
    vectors: DataFrame, centers: DataFrame, dims: int, page_bytes: int
) -> Iterator[_Iteration]:
    """Iterate on a model of any size, aggregating and materializing the new centers with Spark."""
    while True:
        updated_df = stage(recompute_centers(vectors, centers, dims, page_bytes))
        centers = updated_df.select(
            "cluster_id", "size", F.col("new_center").alias("center")
        )
        movement = updated_df.agg(F.sum(F.col("shift") ** 2)).first()[0]
        yield _Iteration(movement or 0.0, lambda df=centers: df)
