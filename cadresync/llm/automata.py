"""Probabilistic automata over ASCII, learned from examples by ALERGIA (Carrasco and Oncina, 1994)."""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np

ALPHABET_SIZE = 128
END_SYMBOL = 0

# Smoothing estimates a state's unseen characters from its observed characters of the same class.
_CHARACTER_CLASSES = (
    string.digits,
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
)
_CLASS_WEIGHT = 8.0
_UNIFORM_WEIGHT = 0.5


@dataclass(frozen=True)
class Automaton:
    """Log2 emission probabilities and transitions, indexed by state and symbol. State 0 is the initial state."""

    log_probabilities: list[list[float]]
    successors: list[list[int]]

    def log_likelihood(self, text: bytes) -> float:
        """Return the log2 probability of emitting exactly `text` followed by `END_SYMBOL`."""
        state, total = 0, 0.0
        for symbol in text:
            total += self.log_probabilities[state][symbol]
            state = self.successors[state][symbol]
        return total + self.log_probabilities[state][END_SYMBOL]


@dataclass(eq=False, slots=True)
class _State:
    visits: int = 0
    emitted: Counter = field(default_factory=Counter)
    children: dict[int, _State] = field(default_factory=dict)


def build_bigram_automaton(bigram_counts: np.ndarray) -> Automaton:
    """Build an automaton from bigram counts, with the last symbol as state. `END_SYMBOL` marks both ends of a text."""
    smoothed = bigram_counts + _UNIFORM_WEIGHT
    probabilities = smoothed / smoothed.sum(axis=1, keepdims=True)
    return Automaton(
        np.log2(probabilities).tolist(), [list(range(ALPHABET_SIZE))] * ALPHABET_SIZE
    )


def infer_automaton(examples: Iterable[bytes], significance: float = 0.05) -> Automaton:
    """Build a prefix tree from the examples and merge compatible states using red-blue state merging.

    The most visited frontier (blue) state is merged into the maximum-likelihood red state among those
    compatible under a Hoeffding test at `significance`. If none is compatible, it is promoted to red.
    """
    red_states = [_build_prefix_tree(examples)]
    while frontier := list(_iter_frontier(red_states)):
        parent, symbol, state = max(frontier, key=lambda edge: edge[2].visits)
        compatible = [
            other for other in red_states if _are_compatible(other, state, significance)
        ]
        if compatible:
            parent.children[symbol] = max(
                compatible, key=lambda other: _counts(state) @ _log_probabilities(other)
            )
            _merge_states(parent.children[symbol], state)
        else:
            red_states.append(state)
    state_ids = {state: state_id for state_id, state in enumerate(red_states)}
    return Automaton(
        [_log_probabilities(state).tolist() for state in red_states],
        [
            [state_ids[successor] for successor in _successors(state)]
            for state in red_states
        ],
    )


def _build_prefix_tree(examples: Iterable[bytes]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in (*example, END_SYMBOL):
            state.visits += 1
            state.emitted[symbol] += 1
            if symbol != END_SYMBOL:
                state = state.children.setdefault(symbol, _State())
    return root


def _iter_frontier(red_states: list[_State]) -> Iterator[tuple[_State, int, _State]]:
    red_set = set(red_states)
    for parent in red_states:
        yield from (
            (parent, symbol, child)
            for symbol, child in parent.children.items()
            if child not in red_set
        )


def _are_compatible(red_state: _State, subtree: _State, significance: float) -> bool:
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    pairs = [(red_state, subtree)]
    while pairs:
        a, b = pairs.pop()
        bound = hoeffding_factor * (a.visits**-0.5 + b.visits**-0.5)
        if any(
            abs(a.emitted[s] / a.visits - b.emitted[s] / b.visits) > bound
            for s in {*a.emitted, *b.emitted}
        ):
            return False
        testable = (
            (symbol, child)
            for symbol, child in b.children.items()
            if child.visits > hoeffding_factor**2
        )
        pairs += [
            (a.children[symbol], child)
            for symbol, child in testable
            if symbol in a.children
        ]
    return True


def _merge_states(red_state: _State, subtree: _State) -> None:
    pairs = [(red_state, subtree)]
    while pairs:
        target, source = pairs.pop()
        target.visits += source.visits
        target.emitted.update(source.emitted)
        for symbol, child in source.children.items():
            if target.children.setdefault(symbol, child) is not child:
                pairs.append((target.children[symbol], child))


def _counts(state: _State) -> np.ndarray:
    counts = np.zeros(ALPHABET_SIZE)
    counts[list(state.emitted)] = list(state.emitted.values())
    return counts


def _log_probabilities(state: _State) -> np.ndarray:
    counts = _counts(state)
    class_means = counts.copy()
    for class_symbols in (
        list(characters.encode()) for characters in _CHARACTER_CLASSES
    ):
        class_means[class_symbols] = counts[class_symbols].mean()
    smoothed = (
        counts
        + _CLASS_WEIGHT * class_means / max(state.visits, 1)
        + _UNIFORM_WEIGHT / ALPHABET_SIZE
    )
    return np.log2(smoothed / smoothed.sum())


def _successors(state: _State) -> list[_State]:
    """Return the next state for each symbol. Unseen symbols follow the most frequent transition."""
    default_successor = (
        state.children[max(state.children, key=state.emitted.get)]
        if state.children
        else state
    )
    return [
        state.children.get(symbol, default_successor) for symbol in range(ALPHABET_SIZE)
    ]
