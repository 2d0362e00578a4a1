"""Depth-first ordering of reply trees of any size and depth, using only joins.

An Euler tour enters and exits every message once, and each step is determined by a message's first
child, next sibling and parent. Pointer jumping computes every message's distance to the end of the
tour in a logarithmic number of rounds. No two steps have the same successor, so no join is skewed.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnery.operators.ordering import with_sorted_position
from limnery.runtime.store import drop_staged, stage


def order_depth_first(messages: DataFrame) -> DataFrame:
    """Return each ``message`` with its 0-based ``position`` in its conversation and its ``depth`` (0 for the root).

    The input has ``message`` (a non-negative id), ``parent`` (a smaller id, or null for the single root
    of a conversation) and the conversation's ``size``. Siblings are ordered by id.
    """
    steps = stage(_build_euler_tour(messages))
    max_size = steps.agg(F.max("size")).first()[0] or 0
    finished, jump_length = [], 1
    while jump_length < 2 * max_size:
        successors = steps.select("place", "next", "entries", "exits").toDF(
            "next", "beyond", "more_entries", "more_exits"
        )
        doubled = steps.join(successors, "next", "left").select(
            "place",
            F.coalesce("beyond", _end_sentinel()).alias("next"),
            *(
                (F.col(name) + F.zeroifnull(F.col(f"more_{name}"))).alias(name)
                for name in ("entries", "exits")
            ),
            "size",
        )
        jump_length *= 2
        previous_steps, steps = steps, stage(doubled)
        drop_staged(previous_steps)
        # Short conversations converge long before the longest one, so filter them out every few rounds.
        if jump_length.bit_length() % 4 == 1 and jump_length < 2 * max_size:
            is_done = 2 * F.col("size") <= jump_length
            finished.append(steps.filter(is_done))
            steps = steps.filter(~is_done)
    entry_steps = reduce(DataFrame.union, finished, steps).filter(
        F.col("place") % 2 == 0
    )
    position = F.col("size") - F.col("entries")
    depth = F.col("exits") - F.col("entries")
    return entry_steps.select(
        F.shiftright("place", 1).alias("message"),
        position.alias("position"),
        depth.alias("depth"),
    )


def _build_euler_tour(messages: DataFrame) -> DataFrame:
    """Build the steps of the Euler tour. Message ``m`` is entered at ``place`` ``2m`` and exited at ``2m + 1``."""
    siblings = with_sorted_position(
        messages.select("message", "parent", "size"), "parent", "message"
    )
    next_siblings = siblings.select(
        "parent",
        (F.col("position") - 1).alias("position"),
        F.col("message").alias("sibling"),
    )
    first_replies = (
        siblings.groupBy("parent").agg(F.min("message")).toDF("message", "reply")
    )
    linked = siblings.join(next_siblings, ["position", "parent"], "left").join(
        first_replies, "message", "left"
    )

    entry_id = 2 * F.col("message")
    exit_id = 2 * F.col("message") + 1
    after_entry = F.coalesce(2 * F.col("reply"), exit_id)
    after_exit = F.coalesce(2 * F.col("sibling"), 2 * F.col("parent") + 1)
    edges = [
        F.struct(src.alias("place"), dst.alias("next"))
        for src, dst in ((entry_id, after_entry), (exit_id, after_exit))
    ]
    is_exit = F.col("place") % 2
    steps = linked.select(F.inline(F.array(*edges)), "size").withColumn(
        "next", F.coalesce("next", _end_sentinel())
    )
    return steps.select(
        "place", "next", (1 - is_exit).alias("entries"), is_exit.alias("exits"), "size"
    )


def _end_sentinel() -> Column:
    """Return an end-of-tour marker. Unlike null it is unique per row, so finished rows do not skew the join."""
    return -1 - F.col("place")
