"""A word-level generalised suffix automaton that indexes the n-gram windows of benchmark items.

Every contiguous word sequence in an item corresponds to a path from the root. Scanning a text
yields the longest match ending at each word, in amortised constant time per word.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from logweir.llm.ranges import Range

Item = tuple[str | None, Sequence[bytes]]

_ROOT = 0


class MatchResult(NamedTuple):
    """Matched window ranges, their source item ids, and the longest single-item match length."""

    ranges: list[Range]
    items: set[str | None]
    longest: int


class SuffixAutomaton:
    """Index of item *windows*: n-grams of ``window`` words, or the whole item if it is shorter."""

    def __init__(self, items: Sequence[Item], window: int) -> None:
        self._window = window
        self._moves: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for _, words in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)

        # Maps state -> window length in words -> ids of the items containing that window.
        self._windows: dict[int, dict[int, set[str | None]]] = {}
        for item_id, words in items:
            self._mark_windows(item_id, words, min(window, len(words)))

        # For each state, precompute the minimum window length on its suffix link chain and the
        # nearest ancestor on that chain that has a window.
        self._shortest = [math.inf] * len(self._link)
        self._next_marked = [_ROOT] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            link = self._link[state]
            self._shortest[state] = min(
                [self._shortest[link], *self._windows.get(state, ())]
            )
            self._next_marked[state] = (
                link if link in self._windows else self._next_marked[link]
            )

    def search(self, words: Iterable[bytes]) -> MatchResult:
        """Find all indexed windows that occur in ``words``."""
        ranges, matched_windows, longest = [], set(), 0
        for end, state, match_len in self._matches(words):
            while state != _ROOT:
                for length in self._windows.get(state, ()):
                    if length <= match_len:
                        ranges.append((end - length, end))
                        matched_windows.add((state, length))
                        longest = max(
                            longest, match_len if length == self._window else length
                        )
                state = self._next_marked[state]
        item_ids = set().union(
            *(self._windows[state][length] for state, length in matched_windows)
        )
        return MatchResult(ranges, item_ids, longest)

    def _matches(self, words: Iterable[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, state, length)`` for each longest match long enough to contain a window."""
        transitions = self._moves
        link = self._link
        max_len = self._longest
        min_window_len = self._shortest
        vocabulary = transitions[_ROOT]
        state = match_len = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = match_len = 0
                continue
            while word not in transitions[state]:
                state = link[state]
                match_len = max_len[state]
            state = transitions[state][word]
            match_len += 1
            if match_len >= min_window_len[state]:
                yield end, state, match_len

    def _mark_windows(
        self, item_id: str | None, words: Sequence[bytes], length: int
    ) -> None:
        state = _ROOT
        for end, word in enumerate(words, 1):
            state = self._moves[state][word]
            if end >= length:
                while self._longest[self._link[state]] >= length:
                    state = self._link[state]
                self._windows.setdefault(state, {}).setdefault(length, set()).add(
                    item_id
                )

    def _extend(self, last: int, word: bytes) -> int:
        if word in self._moves[last]:
            return self._exact_successor(last, word)
        new_state = self._add_state({}, _ROOT, self._longest[last] + 1)
        while last >= 0 and word not in self._moves[last]:
            self._moves[last][word] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._exact_successor(last, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest sequence is that of ``state`` followed by ``word``.

        Clone the transition's target state if necessary.
        """
        target = self._moves[state][word]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._link[target], length)
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(self, transitions: dict[bytes, int], link: int, max_len: int) -> int:
        self._moves.append(transitions)
        self._link.append(link)
        self._longest.append(max_len)
        return len(self._link) - 1
