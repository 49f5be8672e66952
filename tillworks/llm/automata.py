"""Probabilistic automata inferred from example strings (ALERGIA; Carrasco and Oncina, 1994).

Builds a prefix tree from the examples and merges states whose suffix distributions are compatible
under a Hoeffding test. Edges are labelled with character classes, so few examples are needed. Each
state also counts individual characters, so fixed prefixes are still learned.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

# Any character outside these classes is a class of its own.
CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
)
SIGNIFICANCE = 0.05

_CHAR_TO_CLASS = {
    char: char_class for char_class in CHAR_CLASSES for char in char_class
}
_END = ""


@dataclass(frozen=True)
class Automaton:
    """Automaton with start state 0. `steps[state][char]` is (next state, log-probability)."""

    steps: list[dict[str, tuple[int, float]]]
    endings: list[float]

    def log_likelihood(self, text: str) -> float:
        """Return the log-probability of `text`, or -inf if the automaton cannot generate it."""
        state, log_prob = 0, 0.0
        for char in text:
            transition = self.steps[state].get(char)
            if transition is None:
                return -math.inf
            state = transition[0]
            log_prob = log_prob + transition[1]
        return log_prob + self.endings[state]


@dataclass(eq=False, slots=True)
class _State:
    """A state's visit count and its outgoing transition counts by class and by character."""

    visits: int = 0
    classes: Counter = field(default_factory=Counter)
    characters: Counter = field(default_factory=Counter)
    children: dict = field(default_factory=dict)


def infer_automaton(
    examples: Iterable[str], significance: float = SIGNIFICANCE
) -> Automaton:
    """Infer an automaton from `examples`, in any order. Lower `significance` merges more states."""
    states = [_build_prefix_tree(sorted(examples))]
    tolerance = math.sqrt(math.log(2 / significance) / 2)
    while frontier := _frontier_edges(states):
        parent, edge, state = max(frontier, key=lambda entry: entry[2].visits)
        compatible = [
            other for other in states if _is_compatible(other, state, tolerance)
        ]
        if compatible:
            parent.children[edge] = min(
                compatible, key=lambda other: _max_frequency_difference(other, state)
            )
            _merge_subtree(parent.children[edge], state)
        else:
            states.append(state)

    state_ids = {state: state_id for state_id, state in enumerate(states)}
    end_probs = [state.classes[_END] / max(state.visits, 1) for state in states]
    return Automaton(
        [_estimate_transitions(state, state_ids) for state in states],
        [math.log(prob) if prob else -math.inf for prob in end_probs],
    )


def _build_prefix_tree(examples: list[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for char in example:
            edge = _CHAR_TO_CLASS.get(char, char)
            state.visits += 1
            state.classes[edge] += 1
            state.characters[char] += 1
            if edge not in state.children:
                state.children[edge] = _State()
            state = state.children[edge]
        state.visits += 1
        state.classes[_END] += 1
    return root


def _frontier_edges(states: list[_State]) -> list[tuple[_State, str, _State]]:
    """Return the edges from `states` to subtrees that have not been processed yet."""
    processed = set(states)
    edges = (
        (parent, edge, child)
        for parent in states
        for edge, child in parent.children.items()
    )
    return [entry for entry in edges if entry[2] not in processed]


def _max_frequency_difference(left: _State, right: _State) -> float:
    """Return the largest relative frequency difference for any class, character or end marker."""
    return max(
        abs(left_counts[outcome] / left.visits - right_counts[outcome] / right.visits)
        for left_counts, right_counts in (
            (left.classes, right.classes),
            (left.characters, right.characters),
        )
        for outcome in left_counts.keys() | right_counts.keys()
    )


def _is_compatible(state: _State, subtree: _State, tolerance: float) -> bool:
    stack = [(state, subtree)]
    while stack:
        left, right = stack.pop()
        bound = tolerance * (left.visits**-0.5 + right.visits**-0.5)
        if bound < 1:
            if _max_frequency_difference(left, right) > bound:
                return False
            shared_edges = left.children.keys() & right.children.keys()
            stack += [
                (left.children[edge], right.children[edge]) for edge in shared_edges
            ]
    return True


def _merge_subtree(state: _State, subtree: _State) -> None:
    stack = [(state, subtree)]
    while stack:
        target, source = stack.pop()
        target.visits += source.visits
        target.classes.update(source.classes)
        target.characters.update(source.characters)
        for edge, child in source.children.items():
            if target.children.setdefault(edge, child) is not child:
                stack.append((target.children[edge], child))


def _estimate_transitions(
    state: _State, state_ids: dict[_State, int]
) -> dict[str, tuple[int, float]]:
    """Estimate transitions, smoothing each class with one pseudocount split over its characters."""
    transitions = {}
    for edge, child in state.children.items():
        class_count = state.classes[edge]
        for char in edge:
            char_prob = (state.characters[char] + 1 / len(edge)) / (class_count + 1)
            transitions[char] = state_ids[child], math.log(
                class_count / state.visits * char_prob
            )
    return transitions
