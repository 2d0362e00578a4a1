"""Tests for word tokenization and the duplicate key detection built on it."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from limnery.llm import census
from limnery.llm.documents import slice_batches
from limnery.llm.words import NON_SPACE, TokenizedTexts, window_hashes
from tests.llm.corpus import documents, random_words


@settings(deadline=None)
@given(
    st.lists(
        st.text("aAbé \n\0日", max_size=60) | st.text("ab", min_size=30, max_size=40),
        max_size=6,
    )
)
def test_tokenization_matches_regex_split_without_hash_collisions(texts):
    words = TokenizedTexts(pa.array(texts, pa.string()), NON_SPACE, lower=True)
    expected = [re.findall(rb"[^ \n]+", text.encode().lower()) for text in texts]
    flattened = sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == flattened
    assert (
        len(set(zip(flattened, words.hashes())))
        == len(set(flattened))
        == len(set(words.hashes()))
    )


@given(st.lists(st.integers(1, 2), max_size=60), st.integers(1, 21))
def test_window_hashes_match_only_for_equal_windows(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = window_hashes(np.array(values, np.uint64), width)
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_slice_batches_does_not_split_texts():
    batch = pa.record_batch({"text": ["ab", "", "c" * 50, "de", "f"]})
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in slice_batches([batch, batch.slice(0, 0)], size=5)
    ]
    assert len(slices) > 2 and sum(slices, []) == batch["text"].to_pylist()


@pytest.mark.parametrize("fan_out", [3, 1024])
def test_finds_exactly_the_duplicate_keys_for_any_fan_out(spark, monkeypatch, fan_out):
    monkeypatch.setattr(census, "RECORDS_PER_BUCKET", 300)
    monkeypatch.setattr(census, "FAN_OUT", fan_out)
    texts = [random_words(seed, 40, 3000) + ["hot"] * 20 for seed in range(50)]

    def extract_records(batch):
        words = TokenizedTexts(batch["text"], NON_SPACE)
        return {
            "key": words.hashes().view(np.int64),
            "doc_id": batch["doc_id"].to_numpy()[words.owners()],
        }

    docs_df = documents(spark, [" ".join(text) for text in texts]).select(
        "doc_id", "text"
    )
    duplicates_df = census.find_duplicate_records(
        docs_df, extract_records, "key LONG, doc_id LONG", 3000, ["doc_id"]
    )
    word_counts = Counter(sum(texts, []))
    expected = Counter(
        doc_id
        for doc_id, text in enumerate(texts)
        for word in text
        if word_counts[word] > 1
    )
    assert Counter(duplicates_df.toArrow()["doc_id"].to_pylist()) == expected
