"""Tests for exact top-k inner product search against a brute-force reference."""

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest

from limnery.llm import inner_products
from limnery.llm.inner_products import (
    Rotation,
    quantize_vector,
    search_tile,
    top_inner_products,
)
from tests.llm.corpus import add_conflicting_columns


def table(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "vec_id LONG, vector ARRAY<LONG>").coalesce(2)
    )


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(map(math.prod, zip(query, vector))), key)
            for key, vector in candidates
            if key != query_id
        )
        results += [
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("spread", [0, 1.5])
def test_matches_brute_force_across_many_tiles(spark, spread):
    rng = np.random.default_rng(5)
    vectors = (
        (rng.normal(2, 3, (600, 8)) * rng.lognormal(0, spread, (600, 1)))
        .astype(int)
        .tolist()
    )
    vectors += [vectors[0]] * 300 + [[0] * 8, [], [7], [-9] * 8]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    queries = rows[::30] + rows[-3:]
    result_df = top_inner_products(
        table(spark, queries), table(spark, rows), block_rows=16, shard_bytes=100 * 64
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        queries, rows, 5
    )


def test_handles_duplicates_nulls_overflow_and_empty_candidates(spark):
    vectors_df = table(
        spark,
        [
            (1, [2]),
            (1, [2]),
            (2, [3]),
            (2, [4]),
            (3, None),
            (4, [None]),
            (None, [9]),
            (5, [2**62]),
        ],
    )
    result_df = top_inner_products(vectors_df.filter("vec_id = 1"), vectors_df)
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 5, 2**63 - 1),
        (1, 2, 2, 6),
    ]
    assert top_inner_products(vectors_df, table(spark, [])).collect() == []


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [1.0, math.nan], [-math.inf], [None], None, []]
    df = spark.createDataFrame(
        [(vector,) for vector in vectors], "embedding ARRAY<FLOAT>"
    )
    assert [
        row[0] for row in df.select(quantize_vector("embedding", 256)).collect()
    ] == [[128, -1], None, None, None, None, []]


def test_bounds_prune_most_exact_score_computations(monkeypatch):
    scored_counts = []
    original_exact_scores = inner_products._exact_scores
    monkeypatch.setattr(
        inner_products,
        "_exact_scores",
        lambda *args: scored_counts.append(len(args[1]))
        or original_exact_scores(*args),
    )
    vectors = np.random.default_rng(1).normal(0, 50, (5000, 32)).astype(np.int64)
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    columns = {
        "vec_id": range(5000),
        "vector": list(vectors),
        "length": np.linalg.norm(vectors, axis=1),
    }
    shard = pa.table({**columns, "floor": list(itertools.repeat(-math.inf, 5000))})
    assert (
        len(
            search_tile(
                shard.slice(2000, 50), shard, Rotation.of_gram(vectors.T @ vectors), 5
            )
        )
        == 250
    )
    assert sum(scored_counts) < 0.1 * 50 * 5000
