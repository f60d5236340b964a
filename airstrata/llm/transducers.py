"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed across paths. See Mohri, Pereira and Riley,
"Weighted Finite-State Transducers in Speech Recognition" (2002).
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence

# (output symbol, weight, next state)
Arc = tuple[str, float, Hashable]


class Transducer:
    """Transition table of all states reachable from ``start`` via ``transition(state, symbol)``."""

    def __init__(
        self,
        alphabet: Sequence[str],
        start: Hashable,
        transition: Callable[[Hashable, str], Iterable[Arc]],
        is_final: Callable[[Hashable], bool] = lambda state: True,
    ):
        self.alphabet = alphabet
        self.start = start
        self.arcs: dict[Hashable, dict[str, list[Arc]]] = {}
        stack = [start]
        while stack:
            state = stack.pop()
            if state not in self.arcs:
                outgoing_arcs = {
                    symbol: list(transition(state, symbol)) for symbol in alphabet
                }
                self.arcs[state] = outgoing_arcs
                stack += [
                    target for arcs in outgoing_arcs.values() for _, _, target in arcs
                ]
        self.finals = set(filter(is_final, self.arcs))

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, which takes this transducer's output as its input."""

        def transition(states: tuple[Hashable, Hashable], symbol: str) -> Iterator[Arc]:
            for intermediate, weight, target in self.arcs[states[0]][symbol]:
                for output, other_weight, other_target in other.arcs[states[1]][
                    intermediate
                ]:
                    yield output, weight * other_weight, (target, other_target)

        return Transducer(
            self.alphabet,
            (self.start, other.start),
            transition,
            lambda states: states[0] in self.finals and states[1] in other.finals,
        )

    def weight(self, symbols: Iterable[str]) -> float:
        """Return the total weight of the paths that accept ``symbols``."""
        state_weights = {self.start: 1.0}
        for symbol in symbols:
            previous_weights, state_weights = state_weights, defaultdict(float)
            for state, weight in previous_weights.items():
                for _, arc_weight, target in self.arcs[state][symbol]:
                    state_weights[target] += weight * arc_weight
        return sum(
            (weight for state, weight in state_weights.items() if state in self.finals),
            0.0,
        )
