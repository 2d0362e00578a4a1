"""A generalised suffix automaton for finding windows of indexed token sequences in other sequences."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Accepts every substring of the given ``sequences``, using at most two states per token.

    The windows of sequence ``i`` are its substrings of ``widths[i]`` tokens. Identical windows share an
    id, and ``sequences_of[window_id]`` holds the indices of the sequences that contain that window.
    """

    def __init__(self, sequences: Sequence[Sequence[int]], widths: Sequence[int]):
        self._moves: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

        self.sequences_of: list[set[int]] = []
        self._windows_at: dict[int, dict[int, int]] = {}
        for sequence_index, (sequence, width) in enumerate(zip(sequences, widths)):
            self._mark_windows(sequence_index, sequence, width)

        # For each state, the nearest state on its suffix link chain that has windows, or 0 if there is none.
        self._marked = [0] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            self._marked[state] = (
                state if state in self._windows_at else self._marked[self._link[state]]
            )

    def longest_matches(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest accepted substring ending at each token."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        state = length = 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def occurrences(self, tokens: Iterable[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield (start, end, window id, length of the longest match at end) for each window found in ``tokens``."""
        nearest_marked = self._marked
        for end, (state, length) in enumerate(self.longest_matches(tokens), 1):
            state = nearest_marked[state]
            while state:
                for width, window_id in self._windows_at[state].items():
                    if width <= length:
                        yield end - width, end, window_id, length
                state = nearest_marked[self._link[state]]

    def _extend(self, last_state: int, token: int) -> int:
        if token in self._moves[last_state]:
            return self._exact_successor(last_state, token)
        new_state = self._add_state(self._longest[last_state] + 1, 0, {})
        state = last_state
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state reached on ``token``, cloning it first if it also represents longer substrings."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            self._longest[state] + 1, self._link[target], dict(self._moves[target])
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._longest.append(max_length)
        self._link.append(suffix_link)
        self._moves.append(transitions)
        return len(self._moves) - 1

    def _mark_windows(
        self, sequence_index: int, sequence: Sequence[int], width: int
    ) -> None:
        state = 0
        for end, token in enumerate(sequence, 1):
            state = self._moves[state][token]
            while self._longest[self._link[state]] >= width:
                state = self._link[state]
            if end >= width:
                window_id = self._windows_at.setdefault(state, {}).setdefault(
                    width, len(self.sequences_of)
                )
                if window_id == len(self.sequences_of):
                    self.sequences_of.append(set())
                self.sequences_of[window_id].add(sequence_index)
