"""Generalised suffix automaton over sequences of numbered words."""

from __future__ import annotations


class SuffixAutomaton:
    """Accepts every run of words of the added sequences.

    A state stands for runs that end at the same places. ``length`` is that of
    its longest run, and ``link`` leads to the state of the longest suffix that
    ends at more places.
    """

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def add(self, words: list[int]) -> list[int]:
        """Add a sequence and return the state of each of its beginnings."""
        last, states = 0, []
        for word in words:
            last = self._extend(last, word)
            states.append(last)
        return states

    def suffix_state(self, state: int, length: int) -> int:
        """State of the last ``length`` words of a run that ends in ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            if self.length[known] == self.length[last] + 1:
                return known
            return self._split(last, word, known)
        state = self._new(self.length[last] + 1, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last < 0:
            self.link[state] = 0
        else:
            known = self.next[last][word]
            self.link[state] = (known if self.length[known] == self.length[last] + 1
                                else self._split(last, word, known))
        return state

    def _new(self, length: int, follow: dict[int, int]) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(0)
        return len(self.length) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the shorter sequences of ``known`` a state of their own."""
        twin = self._new(self.length[last] + 1, dict(self.next[known]))
        self.link[twin], self.link[known] = self.link[known], twin
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = twin
            last = self.link[last]
        return twin
