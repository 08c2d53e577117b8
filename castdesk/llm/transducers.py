"""Weighted finite-state transducers over small alphabets, and their composition."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass

#: What a step writes, the state it leads to, and the factor it puts on the path.
Arc = tuple[Hashable, Hashable, float]


@dataclass(frozen=True)
class Transducer:
    """Rewrites a sequence of symbols in every way that its arcs allow.

    ``arcs`` lists the steps for a state and a symbol read; ``final`` holds the
    factor of each state in which a sequence may end. A path weighs the product of
    its factors.
    """

    start: Hashable
    arcs: dict[tuple[Hashable, Hashable], list[Arc]]
    final: dict[Hashable, float]

    @classmethod
    def of(cls, start: Hashable, alphabet: Iterable[Hashable],
           step: Callable[[Hashable, Hashable], list[Arc]],
           final: Callable[[Hashable], float]) -> Transducer:
        """Tabulate ``step`` and ``final`` for all states that can be reached."""
        alphabet = list(alphabet)
        arcs, seen, todo = {}, {start}, [start]
        while todo:
            state = todo.pop()
            for symbol in alphabet:
                arcs[state, symbol] = found = [a for a in step(state, symbol) if a[2]]
                new = {after for _, after, _ in found} - seen
                seen |= new
                todo += new
        return cls(start, arcs, {state: final(state) for state in seen if final(state)})

    def alphabet(self) -> set[Hashable]:
        return {symbol for _, symbol in self.arcs}

    def then(self, other: Transducer) -> Transducer:
        """One transducer that does what ``other`` does with all that this one writes."""
        def step(state, symbol):
            return [(written, (left, right), first * second)
                    for between, left, first in self.arcs[state[0], symbol]
                    for written, right, second in other.arcs.get((state[1], between), [])]

        return Transducer.of((self.start, other.start), self.alphabet(), step, lambda state: (
            self.final.get(state[0], 0.0) * other.final.get(state[1], 0.0)))

    def rewrite(self, symbols: Iterable[Hashable]) -> dict[tuple[Hashable, ...], float]:
        """Everything that can be written for ``symbols``, with the sum of its paths' weights."""
        paths: dict[tuple, float] = {((), self.start): 1.0}
        for symbol in symbols:
            longer: dict[tuple, float] = {}
            for (done, state), weight in paths.items():
                for written, after, factor in self.arcs.get((state, symbol), []):
                    path = ((*done, written), after)
                    longer[path] = longer.get(path, 0.0) + weight * factor
            paths = longer
        total: dict[tuple, float] = {}
        for (done, state), weight in paths.items():
            if state in self.final:
                total[done] = total.get(done, 0.0) + weight * self.final[state]
        return total
