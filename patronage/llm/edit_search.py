"""Depth-first branch and bound for the minimum-cost edits that make a conversation's roles match ``(s?(ua)+)?``.

A conversation is encoded as a *pattern* with two characters per row: the role's initial and a fault code. A search
node is the number of rows processed plus a grammar state. An *edit script* (the ``audit`` field) lists the edits in
order: D (delete), I (insert), K (keep) and R (rerole, i.e. reassign the role).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

SOUND, BLANK, DUPLICATE, TRUNCATED = ".bdt"
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, ENDED = STATES = range(5)

# Maps each state to the role that a rerole or insertion must assign, and the resulting state.
_EXPECTED_TRANSITIONS = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a row is free; ``truncated`` is a penalty for each truncated row not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(f"Every edit but keeping has to cost something: {self}")


class Move(NamedTuple):
    audit: str
    cost: int
    state: int


class Solution(NamedTuple):
    cost: float
    audit: str


NO_SOLUTION = Solution(math.inf, "")


def find_min_cost_edits(
    pattern: str, costs: EditCosts, start_state: int = START, goal_state: int = ENDED
) -> Solution:
    """Return the minimum-cost edit script from ``start_state`` to ``goal_state``, breaking ties in ASCII order.

    Branches are explored in ASCII order, so when two prefixes reach a node at equal cost, the first one wins.
    The dominance table therefore stores only a cost per node, and no node is expanded twice at the same cost.
    """
    rows = list(zip(pattern[::2], pattern[1::2], strict=True))
    moves_by_row = {row: _row_moves(*row, costs) for row in set(rows)}
    steps = [*(moves_by_row[row] for row in rows), _final_moves(goal_state, costs)]
    bounds = suffix_lower_bounds(steps)
    incumbent = _greedy_solution(steps, bounds, start_state)
    dominance = {}
    stack = [(0, start_state, 0, "")]
    while stack:
        depth, state, cost, edits = stack.pop()
        if (cost + bounds[depth][state], edits) >= incumbent or dominance.get(
            (depth, state), math.inf
        ) <= cost:
            continue
        dominance[depth, state] = cost
        if depth == len(steps):
            incumbent = Solution(cost, edits)
        else:
            for move in reversed(steps[depth][state]):
                stack.append(
                    (depth + 1, move.state, cost + move.cost, edits + move.audit)
                )
    return incumbent


def suffix_lower_bounds(steps: Sequence[Sequence[Sequence[Move]]]) -> list[list[float]]:
    """Return a lower bound on the remaining cost for each depth and state.

    The bounds come from a relaxed grammar that only tracks whether an assistant reply is pending, and so allows a
    system turn wherever no reply is pending.
    """
    bounds = [[0] * len(STATES)]
    for step in reversed(steps):
        min_costs = [
            min(
                (move.cost + bounds[-1][move.state] for move in moves), default=math.inf
            )
            for moves in step
        ]
        relaxed_cost = min(min_costs[state] for state in STATES if state != AFTER_USER)
        bounds.append(
            [
                min_costs[state] if state == AFTER_USER else relaxed_cost
                for state in STATES
            ]
        )
    return bounds[::-1]


def replay_edits(
    pattern: str, edits: str, state: int = START
) -> Iterator[tuple[int | None, str | None]]:
    """Apply ``edits`` and yield each resulting turn's row index (None if inserted) and new role (None if kept)."""
    row_index = 0
    for edit in edits:
        if edit != "D":
            role, next_state = _EXPECTED_TRANSITIONS[state]
            yield None if edit == "I" else row_index, None if edit == "K" else role
            state = (
                AFTER_SYSTEM
                if edit == "K" and pattern[2 * row_index] == "s"
                else next_state
            )
        row_index += edit != "I"


def _greedy_solution(
    steps: Sequence[Sequence[Sequence[Move]]], bounds: list[list[float]], state: int
) -> Solution:
    """Build the initial incumbent by always taking the branch with the lowest bound."""
    cost, edits = 0, ""
    for step, next_bounds in zip(steps, bounds[1:], strict=True):
        if not step[state]:
            return NO_SOLUTION
        _, move = min(
            (move.cost + next_bounds[move.state], move) for move in step[state]
        )
        cost, edits, state = cost + move.cost, edits + move.audit, move.state
    return Solution(cost, edits)


def _row_moves(role_initial: str, fault: str, costs: EditCosts) -> list[list[Move]]:
    """Return the possible moves for one row from each state, in ASCII order.

    An insertion is only tried directly before a retained row, since ``DI`` is equivalent to ``ID`` and sorts first.
    Two insertions before a row are not tried because they never change what may follow.
    """
    penalty = costs.truncated if fault == TRUNCATED else 0

    def keep_or_rerole_moves(state: int) -> Iterator[Move]:
        role, next_state = _EXPECTED_TRANSITIONS[state]
        yield (
            Move("K", penalty, next_state)
            if role_initial == role[0]
            else Move("R", costs.rerole + penalty, next_state)
        )
        if state == START and role_initial == "s":
            yield Move("K", penalty, AFTER_SYSTEM)

    moves = [[] for _ in STATES]
    for state, (_, next_state) in _EXPECTED_TRANSITIONS.items():
        moves[state].append(Move("D", costs.delete, state))
        if fault not in (BLANK, DUPLICATE):
            moves[state] += keep_or_rerole_moves(state)
            for move in keep_or_rerole_moves(next_state):
                moves[state].append(
                    Move("I" + move.audit, costs.insert + move.cost, move.state)
                )
    return [sorted(options) for options in moves]


def _final_moves(goal_state: int, costs: EditCosts) -> list[list[Move]]:
    """Return the insertions that complete a conversation from each state.

    A goal other than ``ENDED`` must already have been reached.
    """
    missing_turns = (
        {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}
        if goal_state == ENDED
        else {goal_state: 0}
    )
    moves = [[] for _ in STATES]
    for state, count in missing_turns.items():
        moves[state].append(Move("I" * count, count * costs.insert, goal_state))
    return moves
