"""Deterministic weighted finite-state transducers, and their composition.

An arc's weight is a product of named factors. Each arc stores its factors as a bitmask, so their
values can be learned after the transducer is built.
"""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    state: Hashable
    output: int
    factors: int = 0


@dataclass(frozen=True)
class Transducer:
    """A start state and a transition function from (state, input symbol) to an arc."""

    start: Hashable
    step: Callable[[Hashable, int], Arc]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, which consumes this transducer's output. Weights are multiplied."""

        def composed_step(states: tuple, symbol: int) -> Arc:
            first = self.step(states[0], symbol)
            second = other.step(states[1], first.output)
            return Arc(
                (first.state, second.state),
                second.output,
                first.factors | second.factors,
            )

        return Transducer((self.start, other.start), composed_step)

    def table(self, symbols: Iterable[int]) -> list[dict[int, Arc]]:
        """Build the transition table for all reachable states, with the start state numbered 0."""
        states = [self.start]
        state_ids = {self.start: 0}
        transitions = []
        for state in states:
            arcs = {int(symbol): self.step(state, symbol) for symbol in symbols}
            for arc in arcs.values():
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
            transitions.append(
                {
                    symbol: arc._replace(state=state_ids[arc.state])
                    for symbol, arc in arcs.items()
                }
            )
        return transitions
