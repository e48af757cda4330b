"""Probabilistic automata for string formats, inferred from examples by state merging (Carrasco and Oncina, 1994).

Each state stores emission counts for individual characters and the end symbol. Transitions are keyed by character
class, so the random parts of credentials share states while a fixed prefix retains its exact characters.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

_END_SYMBOL = ""

# Credential character classes: digits, hex and non-hex letters in each case, and one class per punctuation mark.
_CHAR_CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
    *"+/_.=-",
)
ALPHABET = "".join(_CHAR_CLASSES)
_CHAR_TO_CLASS = {
    character: char_class for char_class in _CHAR_CLASSES for character in char_class
}


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    following: dict[str, "_State"] = field(default_factory=dict)

    def bits(self, symbol: str) -> float:
        """Return the symbol's log2 probability, smoothed by one pseudocount split over all symbols to avoid zeros."""
        return math.log2(
            (self.counts[symbol] + 1 / (len(ALPHABET) + 1)) / (self.counts.total() + 1)
        )

    def shares(self) -> Counter:
        """Return the relative frequency of each symbol and character class."""
        frequencies = Counter()
        total = self.counts.total()
        for symbol, count in self.counts.items():
            for event in {symbol, _CHAR_TO_CLASS.get(symbol, _END_SYMBOL)}:
                frequencies[event] += count / total
        return frequencies


@dataclass(frozen=True)
class Automaton:
    """Transition table mapping each state and symbol to (log2 probability, next state). The start state is 0."""

    states: tuple[dict[str, tuple[float, int]], ...]

    @classmethod
    def infer(cls, examples: Iterable[str], significance: float = 0.05) -> "Automaton":
        """Infer an automaton from example strings over ``ALPHABET``. With no examples, all symbols are equally likely.

        Runs red-blue state merging on the prefix tree. At each step, the most visited frontier (blue) state is merged
        into the compatible red state with the highest likelihood, or promoted to red if none is compatible.
        """
        red_states = [_build_prefix_tree(examples)]
        while frontier := [
            (parent, label, child)
            for parent in red_states
            for label, child in parent.following.items()
            if child not in red_states
        ]:
            parent, label, child = max(
                frontier, key=lambda edge: edge[2].counts.total()
            )
            if candidates := [
                state
                for state in red_states
                if _are_states_compatible(state, child, significance)
            ]:
                merge_target = max(
                    candidates,
                    key=lambda state: sum(
                        n * state.bits(s) for s, n in child.counts.items()
                    ),
                )
                parent.following[label] = merge_target
                _merge_subtree_counts(merge_target, child)
            else:
                red_states.append(child)

        def build_transitions(state: _State) -> dict[str, tuple[float, int]]:
            targets = {
                symbol: state.following.get(_CHAR_TO_CLASS.get(symbol), state)
                for symbol in [*ALPHABET, _END_SYMBOL]
            }
            return {
                symbol: (state.bits(symbol), red_states.index(target))
                for symbol, target in targets.items()
            }

        return cls(tuple(map(build_transitions, red_states)))

    def log_likelihood(self, value: str) -> float:
        """Return the log2 probability of the complete string, including the end symbol."""
        total, state = 0.0, 0
        for character in value:
            log_prob, state = self.states[state][character]
            total += log_prob
        return total + self.states[state][_END_SYMBOL][0]


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for character in example:
            state.counts[character] += 1
            state = state.following.setdefault(_CHAR_TO_CLASS[character], _State())
        state.counts[_END_SYMBOL] += 1
    return root


def _are_states_compatible(state: _State, subtree: _State, significance: float) -> bool:
    """Return whether two states and all their corresponding successors pass the Hoeffding compatibility test."""
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    stack = [(state, subtree)]
    while stack:
        state, subtree = stack.pop()
        tolerance = hoeffding_factor * (
            state.counts.total() ** -0.5 + subtree.counts.total() ** -0.5
        )
        if tolerance < 1:
            freqs_a, freqs_b = state.shares(), subtree.shares()
            if any(
                abs(freqs_a[event] - freqs_b[event]) > tolerance
                for event in freqs_a.keys() | freqs_b.keys()
            ):
                return False
            common_labels = state.following.keys() & subtree.following.keys()
            stack += [
                (state.following[label], subtree.following[label])
                for label in common_labels
            ]
    return True


def _merge_subtree_counts(state: _State, subtree: _State) -> None:
    """Merge ``subtree`` into ``state``, summing counts along matching paths and attaching unmatched branches."""
    stack = [(state, subtree)]
    while stack:
        state, subtree = stack.pop()
        state.counts.update(subtree.counts)
        for label, child in subtree.following.items():
            if label in state.following:
                stack.append((state.following[label], child))
            else:
                state.following[label] = child
