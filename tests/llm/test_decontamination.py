"""Tests for the suffix automaton and benchmark decontamination."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from limnery.llm.decontamination import decontaminate
from limnery.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words
from tests.support.compare import collect_by_key, collect_rows

TOKENS = st.lists(st.integers(0, 2), max_size=12)
BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven twelve"


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id LONG, text STRING").coalesce(1)


@settings(max_examples=500)
@given(
    st.lists(st.tuples(TOKENS, st.integers(1, 5)), max_size=5),
    st.lists(st.integers(0, 3), max_size=30),
)
def test_automaton_matches_brute_force_search(items, text):
    sequences = [tokens for tokens, _ in items]
    widths = [min(width, len(tokens)) for tokens, width in items]
    automaton = SuffixAutomaton(sequences, widths)
    actual = {
        (start, end, item)
        for start, end, match_id, _ in automaton.occurrences(text)
        for item in automaton.sequences_of[match_id]
    }
    ngram_sets = [
        {tuple(tokens[a:b]) for b in range(len(tokens) + 1) for a in range(b)}
        for tokens in sequences
    ]
    spans = [(start, end) for end in range(len(text) + 1) for start in range(end)]
    matches = {
        (a, b, item)
        for a, b in spans
        for item, ngrams in enumerate(ngram_sets)
        if tuple(text[a:b]) in ngrams
    }
    assert actual == {
        (start, end, item)
        for start, end, item in matches
        if end - start == widths[item]
    }
    expected_lengths = [
        max((b - a for a, b, _ in matches if b == end), default=0)
        for end in range(1, len(text) + 1)
    ]
    assert [length for _, length in automaton.longest_matches(text)] == expected_lengths


@pytest.mark.parametrize("page_bytes", [60, 1 << 20])
def test_counts_and_removes_matches_regardless_of_page_size(spark, page_bytes):
    items = [
        (9, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (10, BENCHMARK_ITEM.upper()),
        (3, "Größe x"),
        (None, "no id"),
        (4, None),
        (5, "..."),
    ]
    nine_words = " ".join(BENCHMARK_ITEM.split()[:9])
    long_text = " ".join(random_words(1, 300_000))
    texts = [
        f"Before: {BENCHMARK_ITEM.title().replace(' ', ', ')}! After",
        nine_words,
        "größe-x GRÖßE x no id",
        f"{long_text} {BENCHMARK_ITEM}",
    ]
    result_df = decontaminate(
        documents(spark, texts + EDGE_CASE_TEXTS),
        benchmark(spark, items),
        page_bytes=page_bytes,
    )
    rows = collect_by_key("doc_id", result_df)

    assert [(rows[n]["n_words"], rows[n]["n_hit"]) for n in range(4)] == [
        (14, 12),
        (9, 0),
        (6, 4),
        (300_012, 12),
    ]
    assert (rows[0]["item_ids"], rows[0]["longest_match"], rows[0]["kept_text"]) == (
        ["10", "9"],
        12,
        "Before: ! After",
    )
    assert (rows[2]["item_ids"], rows[2]["kept_text"]) == (["3"], " GRÖßE x ")
    assert rows[3]["hit_spans"] == [{"start": 300_000, "end": 300_012}]
    assert [
        rows[4 + n]["kept_text"] for n in range(len(EDGE_CASE_TEXTS))
    ] == EDGE_CASE_TEXTS
    assert rows[0]["earlier"] == rows[0]["digest"] == "extra"


def test_short_match_counts_when_it_meets_min_coverage(spark):
    docs_df = documents(
        spark,
        [(None, "two three four five six seven")] * 2
        + [(1, "one two three four five")],
    )
    rows = collect_rows(
        decontaminate(
            docs_df, benchmark(spark, [(1, BENCHMARK_ITEM)]), min_coverage=0.5
        )
    )
    assert sorted(row["n_hit"] for row in rows) == [0, 6, 6]


def test_handles_empty_tables(spark):
    assert (
        collect_rows(
            decontaminate(documents(spark, [BENCHMARK_ITEM]), benchmark(spark, []))
        )[0]["kept_text"]
        == BENCHMARK_ITEM
    )
    assert (
        collect_rows(
            decontaminate(documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)]))
        )
        == []
    )
