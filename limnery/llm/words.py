"""Vectorized tokenization of text batches into NumPy arrays of byte offsets and hashes. Runs on executors."""

import re

import numpy as np
import pyarrow as pa
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Length limit for vectorized hashing. Longer words are rare and are hashed individually.
_SHORT_WORD_BYTES = 32


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


class TokenizedTexts:
    """Non-null texts tokenized into maximal runs of ``word_bytes``. ``lower`` lowercases ASCII only.

    The texts are concatenated in ``raw``; text ``i`` starts at byte offset ``borders[i]`` and has
    ``counts[i]`` words, starting at word index ``first[i]``. Word ``j`` is ``raw[starts[j]:ends[j]]``.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes, lower: bool = False):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        # Pad the buffer so that an 8-byte read from the start of any word stays in bounds.
        joined = b"\n".join([b"", *encoded, b"\n" * 7])
        self.raw = joined.lower() if lower else joined
        self.borders = 1 + offsets(
            np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
        )
        is_word_byte = self.bytes_in(word_bytes)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.first = np.searchsorted(self.starts, self.borders)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def bytes_in(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``raw`` that match a ``byte_class`` table."""
        return np.frombuffer(self.raw.translate(table), bool)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return owners(self.counts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        lengths = self.ends - self.starts
        content = np.frombuffer(self.raw, np.uint8)[concat_ranges(self.starts, lengths)]
        buffers = [None, pa.py_buffer(offsets(lengths)), pa.py_buffer(content)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a platform-independent 64-bit hash of each word, or of its first ``prefix_bytes`` bytes."""
        lengths = self.ends - self.starts
        if prefix_bytes:
            lengths = np.minimum(lengths, prefix_bytes)
        uint64_view = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))
        hashes = mix64(
            (uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * _HASH_MULTIPLIER
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = combine_hashes(hashes[pending], chunk)
            pending = pending[remaining > 8]
        for word_idx, start, length in zip(
            pending.tolist(), self.starts[pending].tolist(), lengths[pending].tolist()
        ):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.raw[start : start + length]
            )
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine the hashes in ``left`` with the integers in ``right`` into order-sensitive hashes."""
    return mix64(
        left * _HASH_MULTIPLIER + np.asarray(right).astype(np.uint64, copy=False)
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values by repeatedly doubling the span."""
    span = 1
    while span < width:
        step = min(span, width - span)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        span += step
    return hashes


def offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous group, followed by the total size."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of contiguous groups."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    range_offsets = offsets(counts)
    return np.repeat(starts - range_offsets[:-1], counts) + np.arange(range_offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def build_list_column(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from flattened values and the length of each list."""
    return pa.ListArray.from_arrays(offsets(counts).astype(np.int32), values)
