"""Shingle sets and their partitioning into segments for the pigeonhole filter. Runs on executors.

Similar sets differ in at most ``H`` shingles. Shingles are hash-partitioned into segments, and each segment
is allocated 0, 1 or 2 units, ``H + 1`` in total. Two similar sets then either match exactly on a one-unit
segment or differ by at most one shingle on a two-unit segment (Deng, Li, Wen and Feng, 2015).
"""

import numpy as np
import pyarrow as pa

from limnery.llm.words import (
    NON_SPACE,
    TokenizedTexts,
    combine_hashes,
    mix64,
    offsets,
    owners,
    concat_ranges,
    is_run_start,
    window_hashes,
)

_MAX_SET_SIZE = 1 << 31


class SizeBands:
    """Ranges of set sizes. Similar sets are in the same or adjacent bands, and are compared in the larger set's band."""

    def __init__(self, percent: int):
        self.percent = percent
        upper_bounds = [1]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(
                max(upper_bounds[-1] + 1, upper_bounds[-1] * 100 // min(percent, 80))
            )
        self.tops = np.array(upper_bounds)
        # Extra segments let most sets skip their empty and high-frequency segments.
        required_units = self.units(self.tops, self.tops)
        self.segments = required_units + required_units // 6 + 2

    def units(self, size, partner_size):
        """Return the maximum symmetric difference between similar sets of up to these sizes, plus one."""
        return (size + partner_size) * (100 - self.percent) // (100 + self.percent) + 1

    def visits(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign sets to bands, returning each assignment's set index, band, and whether it is the set's home band."""
        home_band = np.searchsorted(self.tops, sizes)
        set_index, band_offset = np.nonzero(
            np.stack(
                [sizes > 0, sizes * 100 // self.percent > self.tops[home_band]], axis=1
            )
        )
        return set_index, home_band[set_index] + band_offset, band_offset == 0


class ShingleSets:
    """The distinct shingles of each text as sorted 64-bit hashes, concatenated in ``hashes``."""

    def __init__(self, texts: pa.Array, width: int):
        words = TokenizedTexts(texts, NON_SPACE, lower=True)
        padded, window_starts, counts = _pad_word_values(words, words.hashes(), width)
        hashes = window_hashes(padded, width)[window_starts]
        text_offsets = offsets(counts).tolist()
        for start, end in zip(text_offsets, text_offsets[1:]):
            hashes[start:end].sort()
        text_index = owners(counts)
        is_first = is_run_start(text_index, hashes)
        self.hashes = hashes[is_first]
        self.sizes = np.bincount(text_index[is_first], minlength=len(counts))

    def digest(self, seed: int) -> np.ndarray:
        """Return a 64-bit hash of each set."""
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(combine_hashes(self.hashes, seed))]
        )
        return np.diff(prefix_sums[offsets(self.sizes)]).view(np.int64)


class Segments:
    """Shingle sets partitioned into segments, once for each band they are assigned to.

    A segment's key is a sum over its shingles, so removing a shingle from the key takes one subtraction.
    """

    def __init__(self, sets: ShingleSets, bands: SizeBands):
        self.text, band, self.is_home = bands.visits(sets.sizes)
        sizes = sets.sizes[self.text]
        self.counts = bands.segments[band]
        # Units required to filter against every candidate in the band, including larger sets.
        self.units = bands.units(
            sizes, np.minimum(bands.tops[band], sizes * 100 // bands.percent)
        )
        self.visit_of = owners(self.counts)
        self.number = concat_ranges(np.zeros_like(self.counts), self.counts)

        hashes = sets.hashes[concat_ranges(offsets(sets.sizes)[self.text], sizes)]
        local_segment = (hashes >> np.uint64(32)).view(np.int64) * np.repeat(
            self.counts, sizes
        ) >> 32
        self.segment_of = np.repeat(offsets(self.counts)[:-1], sizes) + local_segment
        self._terms = mix64(hashes)
        self._sums = combine_hashes(
            mix64(band.astype(np.uint64) + np.uint64(1))[self.visit_of], self.number
        )
        np.add.at(self._sums, self.segment_of, self._terms)
        self.is_filled = np.zeros(len(self.number), bool)
        self.is_filled[self.segment_of] = True

    def keys(self) -> np.ndarray:
        """Return the key of every segment, including empty ones."""
        return self._sums.view(np.int64)

    def deletion_keys(self) -> np.ndarray:
        """Return, for each shingle, the key of its segment (``segment_of``) with that shingle removed."""
        return (self._sums[self.segment_of] - self._terms).view(np.int64)


def are_similar(
    left: pa.Array, right: pa.Array, width: int, percent: int
) -> np.ndarray:
    """Return whether each pair of texts meets the Jaccard threshold, comparing exact words rather than hashes."""
    words = TokenizedTexts(pa.concat_arrays([left, right]), NON_SPACE, lower=True)
    padded, window_starts, counts = _pad_word_values(
        words, words.strings().dictionary_encode().indices.to_numpy() + 1, width
    )
    word_ids = padded[window_starts[:, None] + np.arange(width)]
    shingles = pa.Array.from_buffers(
        pa.binary(word_ids.itemsize * width),
        len(word_ids),
        [None, pa.py_buffer(word_ids)],
    )
    side, pair_index = np.divmod(owners(counts), len(left))
    packed_keys = np.sort(
        (pair_index << 32 | shingles.dictionary_encode().indices.to_numpy()) << 1 | side
    )
    packed_keys = packed_keys[is_run_start(packed_keys)] >> 1
    is_first = is_run_start(packed_keys)
    union, intersection = (
        np.bincount(packed_keys[mask] >> 32, minlength=len(left))
        for mask in (is_first, ~is_first)
    )
    return (100 * intersection >= percent * union) & (union > 0)


def _pad_word_values(
    words: TokenizedTexts, values: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word values zero-padded after each text, the shingle start offsets, and the shingle count per text.

    The padding completes the single shingle of a text with fewer than ``width`` words.
    """
    padded = np.zeros(len(values) + (width - 1) * len(words.counts), values.dtype)
    text_starts = words.first[:-1] + (width - 1) * np.arange(len(words.counts))
    padded[concat_ranges(text_starts, words.counts)] = values
    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return padded, concat_ranges(text_starts, shingle_counts), shingle_counts
