"""Edit costs for repairing a conversation into an optional system turn and user-assistant pairs.

A cost vector holds the minimum remaining cost from each state of that grammar. Vectors that differ
by a constant lead to the same choices, so each is normalised by subtracting its minimum. Only a few
normalised vectors exist. They are enumerated up front, so a backward Viterbi step is a lookup in
BACKWARD and a forward traceback step is a lookup in FORWARD_TRANSITIONS.
"""

from itertools import product
from typing import NamedTuple

import numpy as np

STATES = START, INSTRUCTED, ASKED, ANSWERED = range(4)
INSERT_COST = 2
REROLE_COST = 2
DELETE_COST = 3
TRUNCATION_COST = 1

# Turn kinds: system, user, assistant, any other role, and turns that must be deleted.
KINDS = ("s", "u", "a", "other", "unusable")
VALID_ROLE_PAIRS = ("su", "ua", "au")

# Maps each state to (expected role, next state).
_EXPECTED_TURN = {
    START: ("user", ASKED),
    INSTRUCTED: ("user", ASKED),
    ASKED: ("assistant", ANSWERED),
    ANSWERED: ("user", ASKED),
}

# Cost of completing a conversation from each state after its last turn.
_CLOSING_COSTS = (0, 2 * INSERT_COST, INSERT_COST, 0)

Costs = tuple[int, ...]


class Symbol(NamedTuple):
    """An input symbol: the attributes of a turn that the grammar depends on."""

    kind: str
    truncated: bool
    is_last: bool


class Edit(NamedTuple):
    """An edit code (D/I/K/R for delete, insert, keep, reassign role), assigned role and cost."""

    edit: str
    role: str | None
    cost: int


SYMBOLS = [Symbol(*parts) for parts in product(KINDS, (False, True), (False, True))]


def viterbi_backward_step(symbol: Symbol, next_costs: Costs) -> Costs:
    """Compute the cost vector before a turn from the cost vector after it."""
    return tuple(_find_min_cost_edits(symbol, next_costs, state)[0] for state in STATES)


def _find_min_cost_edits(
    symbol: Symbol, next_costs: Costs, state: int
) -> tuple[int, str, tuple[Edit, ...], int]:
    """Return (remaining cost, edit codes, edits, next state) for the cheapest path through a turn.

    Two insertions before a turn only return to a state that expects a user turn, so at most one
    insertion needs to be considered.
    """
    next_costs = _CLOSING_COSTS if symbol.is_last else next_costs
    role, state_after_insert = _EXPECTED_TURN[state]
    candidates = []
    for insertions, from_state in (
        ((), state),
        ((Edit("I", role, INSERT_COST),), state_after_insert),
    ):
        for edit, next_state in _allowed_edits(symbol, from_state):
            edits = (*insertions, edit)
            cost = sum(step.cost for step in edits) + next_costs[next_state]
            candidates.append(
                (cost, "".join(step.edit for step in edits), edits, next_state)
            )
    return min(candidates)


def _allowed_edits(symbol: Symbol, state: int) -> list[tuple[Edit, int]]:
    """Return the valid (edit, next state) pairs for a turn in the given state."""
    edits = [(Edit("D", None, DELETE_COST), state)]
    if symbol.kind == "unusable":
        return edits
    role, next_state = _EXPECTED_TURN[state]
    penalty = TRUNCATION_COST * symbol.truncated
    if symbol.kind == role[0]:
        return [*edits, (Edit("K", None, penalty), next_state)]
    if symbol.kind == "s" and state == START:
        edits.append((Edit("K", None, penalty), INSTRUCTED))
    return [*edits, (Edit("R", role, REROLE_COST + penalty), next_state)]


def _traceback_step(
    symbol: Symbol, next_costs: Costs, state: int
) -> tuple[tuple[Edit, ...], int]:
    """Return a turn's edits and the next state. The last turn also gets any closing insertions."""
    *_, edits, state = _find_min_cost_edits(symbol, next_costs, state)
    while symbol.is_last and _CLOSING_COSTS[state]:
        role, state = _EXPECTED_TURN[state]
        edits += (Edit("I", role, INSERT_COST),)
    return edits, START if symbol.is_last else state


def _build_backward_transitions() -> tuple[list[Costs], np.ndarray]:
    """Enumerate cost vectors reachable from the all-zero speculative one, and their transitions."""
    vectors, transitions = [(0,) * len(STATES)], []
    for next_costs in vectors:
        for symbol in SYMBOLS:
            costs = viterbi_backward_step(symbol, next_costs)
            normalised = tuple(cost - min(costs) for cost in costs)
            if normalised not in vectors:
                vectors.append(normalised)
            transitions.append(vectors.index(normalised))
    return (
        vectors,
        np.array(transitions, np.int32).reshape(len(vectors), len(SYMBOLS)).T,
    )


# BACKWARD[symbol, vector after the turn] is the index of the vector before the turn.
VECTORS, BACKWARD = _build_backward_transitions()
SPECULATIVE_VECTOR = 0

# For each (symbol, vector after the turn, state), EDITS holds the edits and FORWARD_TRANSITIONS
# holds the next state.
EDITS, _NEXT_STATES = zip(
    *(_traceback_step(*case) for case in product(SYMBOLS, VECTORS, STATES))
)
FORWARD_TRANSITIONS = np.array(_NEXT_STATES, np.int32).reshape(-1, len(STATES))
