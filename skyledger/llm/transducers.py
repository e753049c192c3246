"""Weighted finite-state transducers that emit one output symbol per input symbol.

The weight of a path is the product of its arc weights and the final weight of its last state.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass

# (next state, output symbol, weight)
Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """A weighted finite-state transducer.

    ``arcs`` returns the transitions for a state and input symbol. A state with a ``final`` weight
    of 0 is non-accepting.
    """

    start: Hashable
    arcs: Callable[[Hashable, int], Iterable[Arc]]
    final: Callable[[Hashable], float] = lambda state: 1.0


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second``."""

    def arcs(state: tuple, symbol: int) -> Iterator[Arc]:
        for next_first, intermediate, first_weight in first.arcs(state[0], symbol):
            for next_second, output, second_weight in second.arcs(
                state[1], intermediate
            ):
                yield (next_first, next_second), output, first_weight * second_weight

    def final(state: tuple) -> float:
        return first.final(state[0]) * second.final(state[1])

    return Transducer((first.start, second.start), arcs, final)


class Acceptor:
    """A transition table over a transducer's reachable states, with output symbols dropped."""

    def __init__(self, transducer: Transducer, alphabet: Sequence[int]):
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        self._arcs = []
        for state in states:
            self._arcs.append({int(symbol): [] for symbol in alphabet})
            for symbol in alphabet:
                for next_state, _, weight in transducer.arcs(state, symbol):
                    if next_state not in state_ids:
                        state_ids[next_state] = len(states)
                        states.append(next_state)
                    self._arcs[-1][symbol].append((state_ids[next_state], weight))
        self._final = [transducer.final(state) for state in states]

    def total_weight(self, symbols: Iterable[int]) -> float:
        """Sum the weights of all paths that accept ``symbols``, using the forward algorithm."""
        weights = {0: 1.0}
        for symbol in symbols:
            previous_weights, weights = weights, {}
            for state, weight in previous_weights.items():
                for next_state, arc_weight in self._arcs[state][symbol]:
                    weights[next_state] = (
                        weights.get(next_state, 0.0) + weight * arc_weight
                    )
        return sum(weight * self._final[state] for state, weight in weights.items())
