"""Infer a probabilistic automaton from example strings by merging the states of their prefix tree.

Implements ALERGIA (Carrasco and Oncina, "Learning stochastic regular grammars by means of a state
merging method", 1994). Arcs are labelled with character classes so that random strings share
paths, while each state counts individual characters so that fixed prefixes stay distinct.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

_END, _FOREIGN = "", "?"
_CLASSES = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "+/_.=-",
    _FOREIGN,
)
_CLASS_OF = {
    character: char_class for char_class in _CLASSES for character in char_class
}
ALPHABET_SIZE = len(_CLASS_OF)


@dataclass(frozen=True)
class Automaton:
    """Transition table from state and character to (log probability, next state). Starts at 0."""

    steps: list[dict[str, tuple[float, int]]]

    def log_likelihood(self, text: str) -> float:
        transitions, state, total = self.steps, 0, 0.0
        for character in text:
            log_probability, state = (
                transitions[state].get(character) or transitions[state][_FOREIGN]
            )
            total += log_probability
        return total + transitions[state][_END][0]


@dataclass(eq=False, slots=True)
class _State:
    seen: Counter = field(default_factory=Counter)
    arcs: dict[str, "_State"] = field(default_factory=dict)


def infer_automaton(examples: Iterable[str], significance: float = 0.01) -> Automaton:
    """Merge each state into the closest earlier state that is compatible under a Hoeffding test."""
    tolerance = math.sqrt(math.log(2 / significance) / 2)
    retained_states = [_build_prefix_tree(sorted(examples))]
    while frontier := [
        (source, label, target)
        for source in retained_states
        for label, target in source.arcs.items()
        if target not in retained_states
    ]:
        source, label, state = max(frontier, key=lambda arc: arc[2].seen.total())
        if compatible := [
            other
            for other in retained_states
            if _are_compatible(other, state, tolerance)
        ]:
            source.arcs[label] = min(
                compatible, key=lambda other: _distance(other, state)
            )
            _merge_states(source.arcs[label], state)
        else:
            retained_states.append(state)
    # Append a sink state with no observations to handle unseen transitions.
    state_ids = {
        state: state_id for state_id, state in enumerate([*retained_states, _State()])
    }
    return Automaton([_smoothed_transitions(state, state_ids) for state in state_ids])


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for character in example:
            character = character if character in _CLASS_OF else _FOREIGN
            state.seen[character] += 1
            if (label := _CLASS_OF[character]) not in state.arcs:
                state.arcs[label] = _State()
            state = state.arcs[label]
        state.seen[_END] += 1
    return root


def _distance(first: _State, second: _State) -> float:
    """Return the maximum relative frequency difference of any character, class or end symbol."""
    first_total = first.seen.total()
    second_total = second.seen.total()
    max_diff, diff_by_class = 0.0, Counter()
    for symbol in sorted(first.seen.keys() | second.seen.keys()):
        diff = first.seen[symbol] / first_total - second.seen[symbol] / second_total
        max_diff = max(max_diff, abs(diff))
        diff_by_class[_CLASS_OF.get(symbol)] += diff
    return max(max_diff, *map(abs, diff_by_class.values()))


def _are_compatible(retained_state: _State, subtree: _State, tolerance: float) -> bool:
    stack = [(retained_state, subtree)]
    while stack:
        first, second = stack.pop()
        bound = tolerance * (first.seen.total() ** -0.5 + second.seen.total() ** -0.5)
        if bound >= 1:
            continue
        if _distance(first, second) > bound:
            return False
        stack += [
            (first.arcs[k], target)
            for k, target in second.arcs.items()
            if k in first.arcs
        ]
    return True


def _merge_states(retained_state: _State, subtree: _State) -> None:
    stack = [(retained_state, subtree)]
    while stack:
        destination, source = stack.pop()
        destination.seen.update(source.seen)
        for label, target in source.arcs.items():
            if label in destination.arcs:
                stack.append((destination.arcs[label], target))
            else:
                destination.arcs[label] = target


def _smoothed_transitions(
    state: _State, state_ids: dict[_State, int]
) -> dict[str, tuple[float, int]]:
    """Build transitions from P(end) and P(class) * P(character | class), additively smoothed."""
    total = state.seen.total() + 1
    prior = 1 / (ALPHABET_SIZE + 1)
    transitions = {_END: (math.log((state.seen[_END] + prior) / total), 0)}
    for char_class in _CLASSES:
        class_count = sum(state.seen[character] for character in char_class)
        class_prob = (class_count + prior * len(char_class)) / total
        target = state_ids.get(state.arcs.get(char_class), len(state_ids) - 1)
        for character in char_class:
            conditional_prob = (state.seen[character] + 0.5) / (
                class_count + 0.5 * len(char_class)
            )
            transitions[character] = (math.log(class_prob * conditional_prob), target)
    return transitions
