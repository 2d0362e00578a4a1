"""Tests for the generic operators: row positions, sampling, skew-safe joins and task-level processing."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from limnery.errors import InputError
from limnery.operators import joins, ordering
from limnery.operators.copies import split_unique_and_duplicates
from limnery.operators.sampling import (
    first_n_by_key,
    top_n_rows,
    sample_per_group,
    seeded_sample,
    top_per_group,
)
from limnery.plans.labels import sample_per_cluster
from limnery.runtime.session import session_settings, estimate_task_count, task_slots
from limnery.runtime.tasks import split_into_waves, map_batches, spread, sum_over_tasks
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.probes import get_max_broadcast_rows, get_physical_plan
from tests.support.tables import read_rows


def get_max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def collect_ids_by_position(ranked_df) -> list[int]:
    """Return the ids ordered by position, asserting that positions are contiguous from 0."""
    positions, ids = zip(*sorted((row.position, row.id) for row in ranked_df.collect()))
    assert positions == tuple(range(len(ids)))
    return list(ids)


def test_sorted_positions_are_contiguous_across_partitions(spark, as_if_large):
    df = spark.range(5_000).withColumn("weight", F.col("id") % 3)
    ranked_df = ordering.with_sorted_position(df, F.desc("weight"), "id")
    assert len(ranked_df.inputFiles()) > 1
    expected = sorted(range(5_000), key=lambda i: (-(i % 3), i))
    assert collect_ids_by_position(ranked_df) == expected


@pytest.mark.parametrize("size", [20_000, 2**40])
def test_large_top_n_stays_distributed_across_partitions(spark, as_if_large, size):
    df = spark.range(29_999, -1, -1)
    expected_count = min(size, 30_000)
    assert collect_ids_by_position(first_n_by_key(df, "id", size)) == list(
        range(expected_count)
    )
    assert get_max_partition_rows(top_n_rows(df, size, "id")) < expected_count * 2 / 3


@pytest.mark.parametrize("partitions", [1, 7, 32])
def test_seeded_order_is_independent_of_partitioning(spark, partitions):
    ranked_df = ordering.with_shuffled_position(
        spark.range(-50, 950, numPartitions=partitions), "id", 7
    )
    assert collect_ids_by_position(ranked_df) == plain.shuffle_keys(range(-50, 950), 7)


@pytest.mark.parametrize(
    "claimed_bytes", [1, 10**6, 10**15, 10**400], ids=["tiny", "fair", "huge", "joined"]
)
@pytest.mark.parametrize("size", [1, 300, 2_000, 2_001])
def test_seeded_sample_is_exact_regardless_of_size_estimate(
    spark, monkeypatch, claimed_bytes, size
):
    monkeypatch.setattr(ordering, "estimated_bytes", lambda _: claimed_bytes)
    sample_df = seeded_sample(spark.range(2_000), "id", size, 42)
    assert (
        collect_ids_by_position(sample_df)
        == plain.shuffle_keys(range(2_000), 42)[:size]
    )


def test_seeded_sample_requires_positive_size(spark):
    with pytest.raises(InputError, match="size"):
        seeded_sample(spark.range(3), "id", 0, 42)


def test_with_epoch_position_returns_only_requested_spans(spark):
    spans = [(9, 0, 1), (9, 490, 500), (2, 100, 230), (2, 200, 260)]
    result_df = ordering.with_epoch_position(spark.range(500), "id", 42, 500, spans)
    expected = {
        (plain.shuffle_keys(range(500), 42, epoch)[position], epoch, position)
        for epoch, start, end in spans
        for position in range(start, end)
    }
    assert sorted(result_df.collect()) == sorted(expected)


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_per_group_with_and_without_window_group_limit(spark, threshold):
    df = spark.range(3_000).withColumn("group", F.least(F.col("id") % 10, F.lit(2)))
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        top_rows = (
            top_per_group(df, "group", ["id"], 3, "rank")
            .select("group", "rank", "id")
            .collect()
        )
    expected = {0: [0, 10, 20], 1: [1, 11, 21], 2: [2, 3, 4]}
    assert sorted(top_rows) == [
        (group, rank + 1, key)
        for group in expected
        for rank, key in enumerate(expected[group])
    ]


def test_cluster_samples_have_expected_size_and_membership(spark, any_dir):
    source_counts = Counter(read_rows(any_dir, "cluster_rows"))
    sizes = Counter(row[2] for row in source_counts.elements())
    sample = collect_rows(sample_per_cluster(spark, any_dir))
    assert sorted(
        (row["cluster_id"], row["sample_rank"], row["cluster_size"]) for row in sample
    ) == [
        (cluster, rank + 1, size)
        for cluster, size in sorted(sizes.items())
        for rank in range(min(3, size))
    ]
    assert (
        Counter((row["image_id"], row["caption"], row["cluster_id"]) for row in sample)
        <= source_counts
    )


def test_sample_per_group_depends_on_seed_not_input_order(spark):
    df = spark.range(600).selectExpr("nullif(id % 4, 3) AS group", "id % 50 AS value")
    sample = sorted(map(repr, sample_per_group(df, "group", 3, 42).collect()))
    assert len(sample) == 12
    reordered_df = df.orderBy(F.rand(1)).repartition(5)
    assert (
        sorted(map(repr, sample_per_group(reordered_df, "group", 3, 42).collect()))
        == sample
    )
    assert sorted(map(repr, sample_per_group(df, "group", 3, 43).collect())) != sample


def test_sample_per_group_samples_duplicate_rows_uniformly(spark):
    num_groups = 6_000
    df = spark.range(num_groups).selectExpr(
        "id AS group", "explode(split('aaaaaabbbc', '')) AS value"
    )
    sample_df = (
        sample_per_group(df, "group", 2, 42)
        .groupBy("group")
        .pivot("sample_rank", [1, 2])
        .agg(F.first("value"))
    )
    pair_counts = Counter((row["1"], row["2"]) for row in sample_df.collect())
    value_counts = {"a": 6, "b": 3, "c": 1}
    for first in value_counts:
        for second in value_counts:
            expected = (
                num_groups
                * value_counts[first]
                / 10
                * (value_counts[second] - (first == second))
                / 9
            )
            assert abs(pair_counts[first, second] - expected) <= 4 * expected**0.5


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_reduces_skew_and_matches_regular_join(spark, as_if_large, how):
    df = spark.range(24_000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 5 > 0 THEN id % 900 END AS key"
    )
    lookup_df = spark.range(800).selectExpr("id AS key", "id * 2 AS value")
    salted_df = joins.salted_join(df, lookup_df, ["key"], how, rows_per_split=100)
    assert_same_rows(salted_df, df.join(lookup_df, "key", how))
    assert (
        get_max_partition_rows(salted_df)
        < 6_000
        < 12_000
        <= get_max_partition_rows(df.join(lookup_df, "key", how))
    )


def test_salted_join_can_count_hot_keys_without_evaluating_input(spark, as_if_large):
    keys_df = spark.range(24_000).selectExpr("id", "if(id % 2 = 0, 7, id % 900) AS key")
    lookup_df = spark.range(800).selectExpr("id AS key", "id * 2 AS value")
    joins.salted_join(
        keys_df.filter("assert_true(id < 0) IS NULL"),
        lookup_df,
        ["key"],
        counted=keys_df,
    )
    salted_df = joins.salted_join(
        keys_df, lookup_df, ["key"], rows_per_split=100, counted=keys_df.select("key")
    )
    assert_same_rows(salted_df, keys_df.join(lookup_df, "key", "left"))
    assert get_max_partition_rows(salted_df) < 6_000


def test_lookup_respects_broadcast_threshold(spark):
    df = spark.range(10)
    lookup_df = spark.range(1_000).withColumn("value", F.lit(1))
    assert "BroadcastHashJoin" in get_physical_plan(joins.lookup(df, lookup_df, ["id"]))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in get_physical_plan(joins.lookup(df, lookup_df, ["id"]))


@pytest.mark.parametrize("max_ranges", [1, 50])
def test_split_finds_all_duplicate_keys_with_bounded_broadcast(
    spark, as_if_large, max_ranges
):
    df = spark.range(1_200).selectExpr("id", "nullif(id % 1000, 7) AS key")
    unique_df, remaining_df = split_unique_and_duplicates(df, ["key"], max_ranges)
    assert 0 < get_max_broadcast_rows(unique_df) <= max_ranges
    assert unique_df.filter("key IS NULL OR key < 200").isEmpty()
    assert_same_rows(unique_df.unionByName(remaining_df), df)


def test_map_batches_fills_batches_across_arrow_batch_boundaries(spark):
    df = spark.range(100, numPartitions=1).withColumn("input", F.col("id"))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "13"}
    ):
        mapped_df = map_batches(
            df,
            ["input"],
            "echo BIGINT, size INT",
            lambda: lambda batch: [batch, [len(batch)] * len(batch)],
            30,
        )
        assert mapped_df.collect() == [(i, i, 30 if i < 90 else 10) for i in range(100)]


def test_spread_repartitions_small_input_after_aggregation_on_same_key(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": str(task_slots(spark))}
    ):
        keys_df = spark.range(1_000).selectExpr("id % 500 AS key").distinct()
        assert spread(keys_df, "key").rdd.getNumPartitions() == task_slots(spark)


def test_task_count_scales_with_input_size_and_ignores_inflated_estimates(spark):
    large_df = spark.range(10**9)
    no_stats_df = spark.createDataFrame([(1, "a")], "id BIGINT, name STRING")
    assert estimate_task_count(large_df, 8 * 10**6) == 1_000
    assert estimate_task_count(large_df.join(large_df, "id"), 8 * 10**6) == 2_000
    assert estimate_task_count(no_stats_df.select("id"), 8 * 10**6) == max(
        8, task_slots(spark)
    )


def test_waves_include_each_row_once_and_keep_groups_together(spark):
    total = 100 * task_slots(spark)
    waves = [
        wave.collect()
        for wave in split_into_waves(
            spark.range(total).selectExpr("id", "id DIV 4 AS group"),
            total,
            ["group"],
            10,
        )
    ]
    assert len(waves) == 3
    assert sorted(row.id for wave in waves for row in wave) == list(range(total))
    assert sum(len({row.group for row in wave}) for wave in waves) == total // 4


@pytest.mark.parametrize("fan_in", [2, 32])
def test_sum_over_tasks_with_and_without_tree_aggregation(spark, fan_in):
    def count_and_sum(batch):
        return np.array([len(batch), batch["id"].to_numpy().sum()], float)

    df = spark.range(1_000, numPartitions=9)
    assert sum_over_tasks(
        df.filter("id < 700"), 9, lambda: count_and_sum, fan_in=fan_in
    ).tolist() == [700, sum(range(700))]
    assert (
        sum_over_tasks(df.filter("id < 0"), 9, lambda: count_and_sum, fan_in=fan_in)
        is None
    )
