"""Test that results are unaffected by task failures, cache eviction and Spark cluster size."""

import pytest
from limnery.operators.vector_blocks import VectorBlocks
from limnery.plans.clustering import cluster_captions, kmeans_vectors
from limnery.plans.encodings import embed_captions
from limnery.plans.generation import generate_parameter_grids
from limnery.runtime import session
from limnery.streaming.captions import (
    prepare_streamed_training_set,
    stream_embed_captions,
)
from tests.support.compare import assert_same_rows


def test_kmeans_is_unaffected_by_cache_eviction(spark, data_dir, monkeypatch):
    expected_df = kmeans_vectors(spark, data_dir, k=5)
    original_tally = VectorBlocks.tally

    def clear_cache_and_tally(blocks, center_sets):
        spark.catalog.clearCache()
        return original_tally(blocks, center_sets)

    monkeypatch.setattr(VectorBlocks, "tally", clear_cache_and_tally)
    assert_same_rows(kmeans_vectors(spark, data_dir, k=5), expected_df)


def test_kmeans_is_independent_of_task_slot_count(spark, data_dir, monkeypatch):
    expected_df = kmeans_vectors(spark, data_dir, k=5)
    monkeypatch.setattr(session, "task_slots", lambda _: 35)
    assert_same_rows(kmeans_vectors(spark, data_dir, k=5), expected_df)
