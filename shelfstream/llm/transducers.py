"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights use the max-plus semiring: they are summed along a path, and the maximum-weight path is selected.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    target: Hashable
    output: Hashable
    weight: float = 0.0


@dataclass(frozen=True)
class Transducer:
    """A transducer with outgoing arcs in `arcs[state][symbol]`. States are integers, and 0 is the start state."""

    arcs: list[dict[Hashable, list[Arc]]]
    finals: frozenset[int]

    @classmethod
    def build(
        cls,
        alphabet: Sequence[Hashable],
        start: Hashable,
        transition_fn: Callable[[Hashable, Hashable], Iterable[Arc]],
        is_final: Callable[[Hashable], bool] = lambda state: True,
    ) -> "Transducer":
        """Build the transition table for all states reachable from `start` via `transition_fn`."""
        states, state_ids, arcs = [start], {start: 0}, []

        def intern_state(state: Hashable) -> int:
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            return state_ids[state]

        for state in states:
            outgoing = {sym: list(transition_fn(state, sym)) for sym in alphabet}
            arcs.append(
                {
                    sym: [
                        arc._replace(target=intern_state(arc.target))
                        for arc in outgoing[sym]
                    ]
                    for sym in outgoing
                }
            )
        return cls(
            arcs, frozenset(state_ids[state] for state in states if is_final(state))
        )

    @property
    def inputs(self) -> list[Hashable]:
        return list(self.arcs[0])

    @property
    def outputs(self) -> list[Hashable]:
        return list(
            {
                arc.output: None
                for outgoing in self.arcs
                for arcs in outgoing.values()
                for arc in arcs
            }
        )

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into `other`."""

        def compose_arcs(states: tuple[int, int], symbol: Hashable) -> Iterator[Arc]:
            for first in self.arcs[states[0]][symbol]:
                for second in other.arcs[states[1]].get(first.output, ()):
                    yield Arc(
                        (first.target, second.target),
                        second.output,
                        first.weight + second.weight,
                    )

        return self.build(
            self.inputs,
            (0, 0),
            compose_arcs,
            lambda s: s[0] in self.finals and s[1] in other.finals,
        )

    def best_path(
        self, symbols: Iterable[Hashable]
    ) -> tuple[float, list[Hashable]] | None:
        """Return the weight and output of the maximum-weight accepting path (Viterbi), or None if there is none."""
        paths = {0: (0.0, None)}
        for symbol in symbols:
            next_paths = {}
            for state, (weight, backpointer) in paths.items():
                for target, output, arc_weight in self.arcs[state].get(symbol, ()):
                    if (
                        target not in next_paths
                        or weight + arc_weight > next_paths[target][0]
                    ):
                        next_paths[target] = weight + arc_weight, (output, backpointer)
            paths = next_paths
        accepting_paths = [
            path for state, path in paths.items() if state in self.finals
        ]
        if not accepting_paths:
            return None
        (weight, backpointer), outputs = (
            max(accepting_paths, key=lambda path: path[0]),
            [],
        )
        while backpointer is not None:
            output, backpointer = backpointer
            outputs.append(output)
        return weight, outputs[::-1]
