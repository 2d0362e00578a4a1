"""Tests for recompression and the substring deduplication built on it."""

import random

import numpy as np
import pytest

from limnery.llm import recompression
from limnery.llm.substrings import remove_repeated_passages
from limnery.llm.words import mix64
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words
from tests.support.compare import collect_by_key, collect_rows


def brute_force_deduplicate_substrings(texts, width):
    seen, results = set(), []
    for text in texts:
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            removed.update(range(start, start + width) if window in seen else ())
            seen.add(window)
        results.append(
            (
                [word for index, word in enumerate(words) if index not in removed],
                len(removed),
            )
        )
    return results


@pytest.mark.parametrize("alphabet", [1, 2, 3, 50])
@pytest.mark.parametrize("width", [1, 2, 6, 20, 64])
def test_equal_windows_share_interior_symbol_regardless_of_context(alphabet, width):
    rng = np.random.default_rng(alphabet * width)
    source = rng.integers(1, alphabet + 1, 300)
    tokens = np.concatenate(
        [source[start : start + 90] for start in rng.integers(0, 250, 80)]
    )
    window_starts = np.arange(len(tokens) - width + 1)
    starts, lengths = recompression.find_interior_symbols(
        mix64(tokens.astype(np.uint64)), window_starts, width
    )
    assert (starts >= window_starts).all() and (
        starts + lengths <= window_starts + width
    ).all()
    spans_by_window = {}
    for window_start, start, length in zip(window_starts, starts, lengths):
        span = start - window_start, length
        assert (
            spans_by_window.setdefault(
                tokens[window_start : window_start + width].tobytes(), span
            )
            == span
        )


def test_most_adjacent_windows_share_an_anchor():
    tokens = mix64(np.arange(1, 20_020, dtype=np.uint64))
    groups, _ = recompression.group_windows_by_anchor(tokens, np.arange(20_000), 20)
    assert len(groups) < 20_000 / 3


@pytest.mark.parametrize("width", [3, 20])
def test_deduplication_matches_brute_force(spark, as_if_large, width):
    rng = random.Random(3)
    passage = random_words(0, 120)
    texts = [
        random_words(seed, 30)
        + passage[rng.randrange(60) :][: rng.randrange(15, 60)]
        + random_words(-seed, 9)
        for seed in range(1, 90)
    ]
    texts += [
        ["same"] * 19,
        ["same"] * 21,
        ["a", "b"] * 40,
        passage * 3,
        random_words(99, 250_000) + passage,
    ]
    texts += [random_words(seed, 400, vocabulary=2) for seed in range(20)] + [
        [word.upper() for word in passage]
    ] * 40
    texts = [
        rng.choice([" ", "\n", " \t "]).join(words) for words in texts
    ] + EDGE_CASE_TEXTS
    rng.shuffle(texts)
    rows = collect_by_key(
        "doc_id", remove_repeated_passages(documents(spark, texts), width)
    )
    actual = [
        (rows[doc_id]["kept_text"].encode().split(), rows[doc_id]["n_removed"])
        for doc_id in range(len(texts))
    ]
    assert actual == brute_force_deduplicate_substrings(texts, width)


def test_deduplicates_by_doc_id_and_preserves_whitespace(spark):
    docs = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, "x\n\na  b c\ty"),
        (3, "p q r s"),
        (3, "z p q r"),
    ]
    rows = collect_by_key("doc_id", remove_repeated_passages(documents(spark, docs), 3))
    assert {key: row["n_removed"] for key, row in rows.items()} == {1: 0, 2: 3, 3: 0}
    assert (rows[2]["kept_text"], rows[2]["removed_spans"]) == (
        "x\n\n\ty",
        [{"start": 1, "end": 4}],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_passages(documents(spark, []))) == []
