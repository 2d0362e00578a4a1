"""Tokenize documents and split them into pieces no longer than a training sequence.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers, which a trainer
can memory-map directly.
"""

import itertools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from limnery.errors import require_positive
from limnery.llm.documents import clean_text, slice_batches
from limnery.llm.words import byte_class, offsets, owners, concat_ranges
from limnery.runtime import storage

TOKEN_ID_DTYPE = np.dtype("<u4")

# UTF-8 leading bytes that never start a whitespace character.
_VISIBLE_BYTES = byte_class(rb"[\x21-\x7E\xC3-\xE0\xE4-\xF4]")
_LETTER_BYTES = byte_class(rb"[A-Za-z]")
_WORD_END_CHARS = ".,;:!?\n"
_WORD_END_BYTES = byte_class(f"[{_WORD_END_CHARS}]".encode())

_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_BYTES = 64


class CachingTokenizer:
    """A tokenizer that caches token ids per word when doing so cannot change the result.

    Byte-level BPE never merges across a space before a visible character, between a letter and
    punctuation, or across a single newline. Other tokenizer types bypass the cache and encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, without special tokens, and the token count per text."""
        utf8_texts = texts.cast(pa.large_binary()).to_pylist()
        if self._token_bytes is None:
            return self._tokenize(utf8_texts)
        raw = b"".join(utf8_texts)
        text_offsets = offsets(_lengths(utf8_texts))
        is_boundary = _find_word_boundaries(raw)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), pa.py_buffer(raw)],
        )
        dict_encoded = words.dictionary_encode()

        packed = self._packed_ids(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        token_counts = _lengths(packed) // TOKEN_ID_DTYPE.itemsize
        word_indices = dict_encoded.indices.to_numpy()
        ids = np.frombuffer(b"".join(packed), TOKEN_ID_DTYPE)[
            concat_ranges(
                offsets(token_counts)[word_indices], token_counts[word_indices]
            )
        ]
        return ids, np.diff(
            offsets(token_counts[word_indices])[
                np.searchsorted(word_offsets, text_offsets)
            ]
        )

    def _packed_ids(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        packed = list(map(self._known.get, words))
        miss_indices = [index for index, ids in enumerate(packed) if ids is None]
        uncached_words = [words[index] for index in miss_indices]

        # Per-call overhead exceeds the cost of a word, so concatenate words that have their own leading space.
        leading_space_flags = (
            word[1:] and word[0] == ord(" ") and _VISIBLE_BYTES[word[1]]
            for word in uncached_words
        )
        group_starts = [
            index
            for index, has_space in enumerate(leading_space_flags)
            if not (index and has_space)
        ]
        ids, _ = self._tokenize(
            [
                b"".join(uncached_words[start:end])
                for start, end in zip(
                    group_starts, [*group_starts[1:], len(uncached_words)]
                )
            ]
        )
        byte_offsets = (
            np.searchsorted(
                offsets(self._token_bytes[ids]), offsets(_lengths(uncached_words))
            )
            * TOKEN_ID_DTYPE.itemsize
        ).tolist()
        id_bytes = ids.tobytes()
        for index, word, start, end in zip(
            miss_indices, uncached_words, byte_offsets, byte_offsets[1:]
        ):
            packed[index] = id_bytes[start:end]
            if len(word) <= _MAX_CACHED_WORD_BYTES:
                self._known[word] = packed[index]
        return packed

    def _tokenize(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(
            itertools.chain.from_iterable(ids), TOKEN_ID_DTYPE
        ), _lengths(ids)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 1024, end_id: int = 2
) -> DataFrame:
    """Tokenize each (``doc_id``, ``text``) into one row per piece: ``piece``, ``start``, ``length``, ``token_ids``.

    Each document is encoded in full and followed by ``end_id``, so null or empty text yields one token.
    Only documents longer than ``max_tokens`` are split: the first piece holds the remainder and all
    others are full length. Duplicate rows and rows with a null id are processed like any other.
    ``tokenizer_file`` is a ``tokenizers`` JSON file, given as a local path or a URI that Spark can read.
    """
    require_positive(max_tokens=max_tokens)
    spark = docs.sparkSession
    tokenizer_uri = (
        tokenizer_file
        if "://" in tokenizer_file
        else f"file://{os.path.abspath(tokenizer_file)}"
    )
    storage.require_path_exists(spark, tokenizer_uri, "tokenizer")
    tokenizer_broadcast = spark.sparkContext.broadcast(
        storage.read_text(spark, tokenizer_uri)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in slice_batches(batches):
            tokenizer = tokenizer or CachingTokenizer(tokenizer_broadcast.value)
            ids, token_counts = tokenizer.encode(batch["text"])
            ids = np.insert(ids, offsets(token_counts)[1:], end_id)
            piece_counts = token_counts // max_tokens + 1
            doc_index = owners(piece_counts)
            piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            end = (token_counts % max_tokens + 1)[doc_index] + piece_index * max_tokens
            length = np.minimum(end, max_tokens)
            byte_offsets = pa.py_buffer(
                (offsets(length) * TOKEN_ID_DTYPE.itemsize).astype(np.int32)
            )
            packed = pa.Array.from_buffers(
                pa.binary(), len(length), [None, byte_offsets, pa.py_buffer(ids)]
            )
            columns = [
                batch["doc_id"].take(doc_index),
                piece_index.astype(np.int32),
                end - length,
                length,
                packed,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "piece", "start", "length", "token_ids"]
            )

    texts = docs.select(F.col("doc_id").cast("long"), clean_text())
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id LONG, piece INT, start LONG, length LONG, token_ids BINARY",
    )


def _find_word_boundaries(raw: bytes) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(raw)`` inclusive, marking where byte-level BPE is guaranteed to split."""
    padded = b" " + raw + b"  "
    data = np.frombuffer(padded, np.uint8)
    lookup_tables = _VISIBLE_BYTES, _LETTER_BYTES, _WORD_END_BYTES
    is_visible, is_letter, is_word_end = (
        np.frombuffer(padded.translate(table), bool) for table in lookup_tables
    )
    is_boundary = (data[1:-1] == ord(" ")) & is_visible[2:] | is_letter[
        :-2
    ] & is_word_end[1:-1]
    is_boundary[1:] |= is_visible[:-3] & (data[1:-2] == ord("\n")) & is_visible[2:-1]
    return is_boundary


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return each token's length in bytes, indexed by id, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or model.get("type") != "BPE"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return None
    affixes = (
        pre_tokenizer["add_prefix_space"],
        model.get("continuing_subword_prefix"),
        model.get("end_of_word_suffix"),
    )
    crosses_boundary = (
        set(token["content"]) & set(f" {_WORD_END_CHARS}")
        or token["lstrip"]
        or token["rstrip"]
        for token in added_tokens
    )
    if (
        config["normalizer"]
        or any(affixes)
        or any(crosses_boundary)
        or set(ByteLevel.alphabet()) - set(model["vocab"])
    ):
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(np.int64)


def _lengths(items: list) -> np.ndarray:
    return np.fromiter(map(len, items), np.int64, len(items))
