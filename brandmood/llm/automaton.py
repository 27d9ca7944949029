"""A generalised suffix automaton over the words of many items, for matching their n-gram windows in a word stream."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass
from operator import itemgetter

ROOT = 0


@dataclass
class Matches:
    """The result of matching a text against the indexed items.

    Attributes:
        spans: the maximal word ranges ``[start, end)`` covered by matched windows, in order.
        items: the ids of the items with at least one matched window.
        longest: the length in words of the longest match with a single item that ends in a matched window.
    """

    spans: list[tuple[int, int]]
    items: set[Hashable]
    longest: int

    def united(self, other: Matches) -> Matches:
        """Return the union of two match results for the same text."""
        spans: list[tuple[int, int]] = []
        for start, end in sorted(self.spans + other.spans, key=itemgetter(1)):
            _add_span(spans, start, end)
        return Matches(
            spans, self.items | other.items, max(self.longest, other.longest)
        )


class SuffixAutomaton:
    """Accepts every contiguous word sequence of any item, using at most two states per word.

    An item's windows are its n-grams of ``window_words`` words. A shorter item is one window; an empty one has none.
    """

    def __init__(
        self, items: Sequence[tuple[Hashable, Sequence[bytes]]], window_words: int
    ):
        self._moves: list[dict[bytes, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        for _, words in items:
            state = ROOT
            for word in words:
                state = self._extend(state, word)
        self._window_items = self._locate_windows(items, window_words)
        self._endings = self._windows_by_state()

    def match(self, words: Iterable[bytes]) -> Matches:
        """Stream the words through the automaton, tracking the longest match ending at each position."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        state_windows = self._endings
        vocabulary = transitions[ROOT]
        spans: list[tuple[int, int]] = []
        matched_windows = set()
        state = length = longest = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = length = 0
                continue
            while word not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state][word]
            length += 1
            if state_windows[state]:
                for window in state_windows[state]:
                    if window[1] <= length:
                        matched_windows.add(window)
                        longest = max(longest, length)
                        _add_span(spans, end - window[1], end)
        return Matches(
            spans, set().union(*map(self._window_items.get, matched_windows)), longest
        )

    def _extend(self, last_state: int, word: bytes) -> int:
        if word in self._moves[last_state]:
            return self._exact_target(last_state, word)
        new_state = self._add_state({}, ROOT, self._lengths[last_state] + 1)
        state = last_state
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: bytes) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self._moves[state][word]
        if self._lengths[target] == self._lengths[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._links[target], self._lengths[state] + 1
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1

    def _locate_windows(
        self, items: Sequence[tuple[Hashable, Sequence[bytes]]], window_words: int
    ) -> dict[tuple[int, int], set[Hashable]]:
        """Map each distinct window, keyed by ``(state, length)``, to the ids of the items that contain it."""
        window_items: dict[tuple[int, int], set[Hashable]] = {}
        for item_id, words in items:
            window_size = min(window_words, len(words))
            state = ROOT
            for end, word in enumerate(words, 1):
                state = self._moves[state][word]
                while self._lengths[self._links[state]] >= window_size:
                    state = self._links[state]
                if end >= window_size:
                    window_items.setdefault((state, window_size), set()).add(item_id)
        return window_items

    def _windows_by_state(self) -> list[tuple[tuple[int, int], ...]]:
        """Return the windows that are suffixes of each state's longest sequence, at most one per length."""
        state_windows: list[tuple[tuple[int, int], ...]] = [()] * len(self._moves)
        for window in self._window_items:
            state_windows[window[0]] += (window,)
        for state in sorted(
            range(1, len(state_windows)), key=self._lengths.__getitem__
        ):
            state_windows[state] += state_windows[self._links[state]]
        return state_windows


def _add_span(spans: list[tuple[int, int]], start: int, end: int) -> None:
    """Append a span, merging it with overlapping or adjacent ones. It must not end before any existing span."""
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append((start, end))
