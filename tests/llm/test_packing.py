"""Tests for tokenization and sequence packing."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from limnery.errors import InputError
from limnery.llm.jobs import default_tokenizer_file
from limnery.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
)
from limnery.llm.token_ids import TOKEN_ID_DTYPE, CachingTokenizer, tokenize_into_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    add_conflicting_columns,
)
from tests.support.compare import collect_rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "the",
    "É",
    "日本",
    "12",
    "!",
    ".",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_tokenizers(request):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return tokenizer, CachingTokenizer(tokenizer.to_str())


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_caching_tokenizer_matches_reference_tokenizer(both_tokenizers, texts):
    tokenizer, caching_tokenizer = both_tokenizers
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, counts = caching_tokenizer.encode(pa.array(texts))
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.mark.parametrize(
    "capacity",
    [
        SequenceCapacity(100),
        SequenceCapacity(100, max_pieces=3),
        SequenceCapacity(100, attention_share=0.3),
    ],
)
def test_packing_respects_capacity_limits(capacity):
    lengths = np.sort(np.random.default_rng(1).integers(1, 70, 1000))[::-1]
    sequence_ids, _ = pack_best_fit(lengths, capacity)
    tokens, pieces, attention = (
        np.bincount(sequence_ids, lengths**power) for power in (1, 0, 2)
    )
    max_tokens, max_pieces, max_attention = capacity.limits()
    assert (
        tokens.max() <= max_tokens
        and pieces.max() <= max_pieces
        and attention[pieces > 1].max() <= max_attention
    )
    if capacity == SequenceCapacity(100):
        assert len(tokens) <= 1.01 * lengths.sum() / 100


def test_weights_determine_best_fit_sequence():
    lengths = np.array([80, 35, 35, 10])
    assert pack_best_fit(lengths, SequenceCapacity(100, max_pieces=3))[0].tolist() == [
        0,
        1,
        1,
        0,
    ]
    assert pack_best_fit(lengths, SequenceCapacity(100, max_pieces=3, piece_weight=1))[
        0
    ].tolist() == [0, 1, 1, 1]


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [" ".join(random_words(seed, seed)) for seed in range(80)] + [
        "a" + " a" * count for count in (62, 63, 126, 50_000)
    ]
    texts += EDGE_CASE_TEXTS
    pieces_df = tokenize_into_pieces(
        documents(spark, texts), default_tokenizer_file(), max_tokens=64
    )
    packed_df = pack_pieces(
        add_conflicting_columns(pieces_df), SequenceCapacity(64), group_size=40
    )
    sequences = {
        row["sequence_id"]: np.frombuffer(row["token_ids"], TOKEN_ID_DTYPE)
        for row in collect_rows(assemble_sequences(packed_df))
    }
    restored = [[] for _ in texts]
    for row in sorted(collect_rows(packed_df), key=lambda row: row["piece"]):
        assert row["start"] == len(restored[row["doc_id"]]) and (
            row["piece"] == 0 or row["length"] == 64
        )
        restored[row["doc_id"]] += sequences[row["sequence_id"]][row["offset"] :][
            : row["length"]
        ].tolist()

    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    assert restored == [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]
    sizes = list(map(len, sequences.values()))
    assert (
        max(sizes) == 64
        and sum(sizes) == sum(map(len, restored))
        and len(sizes) <= sum(sizes) / 64 + 8
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    def tokenize_and_pack(rows):
        return collect_rows(
            pack_pieces(
                tokenize_into_pieces(
                    documents(spark, rows, 1), default_tokenizer_file()
                )
            )
        )

    rows = tokenize_and_pack([(1, "a"), (1, "a"), (None, "a")])
    assert Counter(row["doc_id"] for row in rows) == {1: 2, None: 1} and {
        row["offset"] for row in rows
    } == {0, 2, 4}
    assert tokenize_and_pack([]) == []


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces_df = spark.createDataFrame(
        [(1, 0, 2000), (2, 0, None), (3, 0, 5)], "doc_id LONG, piece INT, length LONG"
    )
    with pytest.raises(InputError, match="2 pieces"):
        pack_pieces(pieces_df)
