"""Tests for the pigeonhole-based Jaccard similarity join against a brute-force reference."""

import itertools
import random

import numpy as np
import pytest

from limnery.llm import jaccard
from limnery.llm.components import connected_components
from limnery.llm.jaccard import find_near_duplicate_groups
from limnery.llm.segments import SizeBands
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words
from tests.support.compare import collect_by_key, collect_rows


def brute_force_jaccard_groups(texts, width, percent):
    token_lists = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in token_lists
    ]
    roots = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= percent * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return {
        doc_id: (len(shingles[doc_id]), roots[doc_id]) for doc_id in range(len(texts))
    }


def apply_random_edits(words, rng, num_edits):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = [
            f"x{rng.random()}"
        ] * rng.randrange(2)
    return words


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (1, 60)])
def test_groups_match_brute_force(spark, as_if_large, width, percent):
    rng = random.Random(7)
    boilerplate = random_words(0, 60)
    base_texts = [
        random_words(seed, rng.choice([3, 6, 9, 14, 25, 60, 200]))
        for seed in range(1, 60)
    ]
    texts = [
        apply_random_edits(words, rng, rng.randrange(2 + len(words) // (5 * width)))
        for words in base_texts
        for _ in range(4)
    ]
    texts += [
        random_words(100, size) for size in (8, 9, 20, 24, 84, 104, 130, 404, 504)
    ]
    texts += [
        boilerplate + random_words(seed, rng.randrange(4, 30))
        for seed in range(200, 240)
    ]
    texts += [
        random_words(300, 400)[start : start + 100] for start in range(0, 300, 10)
    ]
    texts += [
        random_words(seed, rng.randrange(1, 14), vocabulary=2)
        for seed in range(400, 440)
    ]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2 + ["ONE", "É"]
    rng.shuffle(texts)
    rows = collect_by_key(
        "doc_id", find_near_duplicate_groups(documents(spark, texts), width, percent)
    )
    assert {
        key: (row["n_shingles"], row["component_id"]) for key, row in rows.items()
    } == brute_force_jaccard_groups(texts, width, percent)


def test_large_group_with_varying_similarity_needs_few_comparisons(spark, monkeypatch):
    pair_counts = []
    original_verified = jaccard._verified
    monkeypatch.setattr(
        jaccard,
        "_verified",
        lambda pairs_df, *args: pair_counts.append(pairs_df.count())
        or original_verified(pairs_df, *args),
    )
    rng = random.Random(1)
    texts = [
        apply_random_edits(random_words(1, 150), rng, i % 12) + [str(i)]
        for i in range(700)
    ]
    texts = [
        " ".join(words)
        for words in texts + [apply_random_edits(words, rng, 2) for words in texts[:60]]
    ]
    rows = collect_by_key("doc_id", find_near_duplicate_groups(documents(spark, texts)))
    assert {
        key: (row["n_shingles"], row["component_id"]) for key, row in rows.items()
    } == brute_force_jaccard_groups(texts, 5, 80)
    assert sum(pair_counts) < 20 * len(texts)


def test_handles_edge_case_ids_and_very_long_texts(spark):
    long_text = " ".join(random_words(1, 200_000))
    docs_df = documents(
        spark,
        [
            (None, long_text),
            (5, long_text),
            (5, long_text),
            (-2, f"{long_text} more"),
            (7, long_text),
            (8, "a"),
            (8, "b"),
        ],
    )
    rows = collect_by_key("doc_id", find_near_duplicate_groups(docs_df))
    expected = {-2: (-2, -2), 5: (-2, 5), 7: (-2, 5), 8: (8, 8)}
    assert {
        key: (row["component_id"], row["copy_of"]) for key, row in rows.items()
    } == expected


def test_empty_input_returns_no_groups(spark):
    assert collect_rows(find_near_duplicate_groups(documents(spark, []))) == []


@pytest.mark.parametrize("percent", [30, 80, 95, 100])
def test_similar_sized_sets_share_primary_band_of_larger_set(percent):
    bands = SizeBands(percent)
    sizes = np.arange(1, 2001)
    set_indices, band_ids, is_primary = bands.visits(sizes)
    for size in sizes[:600]:
        primary_bands = band_ids[is_primary][
            (sizes >= size) & (percent * sizes <= 100 * size)
        ]
        assert set(primary_bands) == set(band_ids[set_indices == size - 1])


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain_nodes = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
        (901, None),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a LONG, b LONG"))
    assert dict(components_df.collect()) == dict.fromkeys(
        range(1, 60), 0
    ) | dict.fromkeys([*range(101, 200), 500], 100)
