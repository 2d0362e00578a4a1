"""Recompression of token sequences, used to select an anchor symbol for every window.

Rounds alternate between block compression, which replaces each run of a symbol with a new symbol,
and pair compression, which replaces each adjacent "left" and "right" symbol with one. Symbol ids and
left/right assignments are content hashes, so all tasks agree on them without a shared dictionary.

Two identical windows may be parsed differently at their boundaries, where their context differs.
Each round affects at most one more symbol at either boundary, so the remaining interior symbols are
the same in both. The longest interior symbol is the window's anchor. Identical windows therefore
have identical anchors, and adjacent windows usually share one.
"""

import numpy as np

from limnery.llm.words import combine_hashes, is_run_start, window_hashes

# A symbol's rank is bit-packed from its length, the high bits of its id, and its inverted position.
_PLACE_BITS, _NAME_BITS = 32, 16
_MAX_POSITION = (1 << _PLACE_BITS) - 1
MAX_WIDTH = (1 << 63 - _PLACE_BITS - _NAME_BITS) - 1


def find_interior_symbols(
    tokens: np.ndarray, window_starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start token index and length of the longest interior symbol in each window.

    Ties are broken by symbol id, then by leftmost position. A window of only one or two runs has no
    interior symbol, so its own start and a length of 0 are returned.
    """
    symbol_ids = tokens
    positions = np.arange(len(tokens))
    best_ranks = _MAX_POSITION - window_starts
    active_windows = np.arange(len(window_starts))
    low = window_starts
    high = window_starts + width
    level = 0
    while len(active_windows):
        level += 1
        if level % 2:
            is_symbol_start = is_run_start(symbol_ids)
            trim_first = trim_last = 1
            symbol_starts = np.flatnonzero(is_symbol_start)
            symbol_ids = combine_hashes(
                symbol_ids[symbol_starts],
                np.diff(symbol_starts, append=len(symbol_ids)),
            )
        else:
            is_left = combine_hashes(symbol_ids, level) >> np.uint64(63) == 1
            is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
            is_symbol_start = ~np.roll(is_pair_start, 1)
            trim_first = ~is_left[low]
            trim_last = is_left[high - 1]
            symbol_starts = np.flatnonzero(is_symbol_start)
            symbol_ids = combine_hashes(
                symbol_ids[symbol_starts],
                np.roll(symbol_ids, -1)[symbol_starts] * is_pair_start[symbol_starts],
            )
        positions = positions[symbol_starts]

        # A boundary symbol that could have merged with one outside the window is no longer interior.
        merged_index = np.cumsum(is_symbol_start) - 1
        low = merged_index[low] + trim_first
        high = merged_index[high - 1] + 1 - trim_last
        has_interior = low < high
        active_windows = active_windows[has_interior]
        low = low[has_interior]
        high = high[has_interior]

        lengths = np.minimum(np.diff(positions, append=len(tokens)), MAX_WIDTH)
        id_bits = (symbol_ids >> np.uint64(64 - _NAME_BITS)).astype(np.int64)
        ranks = (lengths << _NAME_BITS | id_bits) << _PLACE_BITS | (
            _MAX_POSITION - positions
        )
        best_ranks[active_windows] = np.maximum(
            best_ranks[active_windows], _range_maxima(ranks, low, high)
        )
    return _MAX_POSITION - (best_ranks & _MAX_POSITION), best_ranks >> (
        _PLACE_BITS + _NAME_BITS
    )


def group_windows_by_anchor(
    tokens: np.ndarray, window_starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group adjacent windows by anchor, returning each group's first index in ``window_starts`` and its key.

    The key hashes half a window of tokens around the anchor symbol, so a common phrase alone does
    not make two groups collide. Identical windows always belong to groups with the same key.
    """
    starts, lengths = find_interior_symbols(tokens, window_starts, width)
    context_width = (width + 1) // 2
    starts = np.clip(
        starts + (lengths - context_width) // 2,
        window_starts,
        window_starts + width - context_width,
    )
    group_starts = np.flatnonzero(is_run_start(starts))
    return group_starts, window_hashes(tokens, context_width)[starts[group_starts]]


def _range_maxima(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the maximum of each non-empty ``values[low:high]`` from two power-of-two ranges (sparse table)."""
    maxima = np.empty(len(low), values.dtype)
    lengths = high - low
    span = 1
    while span <= lengths.max(initial=0):
        query_indices = np.flatnonzero((lengths >= span) & (lengths < 2 * span))
        maxima[query_indices] = np.maximum(
            values[low[query_indices]], values[high[query_indices] - span]
        )
        values = np.maximum(values[:-span], values[span:])
        span *= 2
    return maxima
