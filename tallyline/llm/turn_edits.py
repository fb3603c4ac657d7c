"""The cheapest edits that turn a sequence of chat turns into alternating user and assistant turns.

A repaired conversation may open with a system turn and then alternates, beginning with the user and ending
with the assistant; it may also be empty.  Where it stands is one of four states.  The least costs from here to
the end, one per state, form a vector that is computed backwards.  Only every so many turns is it kept; the
vectors in between are computed again while the edits are read off forwards, so ``n`` turns need
memory for about ``2 * sqrt(n)`` vectors.

Turns are letters: ``s``, ``u``, ``a`` and ``o`` for the roles system, user, assistant and any other, upper-case where
the text breaks off, and ``x`` for a turn that has to go.  Edits are letters too: ``D`` deletes a turn, ``K`` keeps
it, ``R`` gives it the role that is due, and ``I`` inserts an empty turn of that role before it.
"""

from __future__ import annotations

import math
from functools import lru_cache

Costs = tuple[float, float, float, float]

DELETE, INSERT, RENAME, BROKEN_OFF = 4, 3, 3, 3
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn of the role that is due: the assistant's after the user, else the user's.
DUE = (USER, USER, ASSISTANT, USER)


def _kept(turn: str, state: int) -> int | None:
    if turn == "s":
        return SYSTEM if state == START else None
    return DUE[state] if turn == ("a" if state == USER else "u") else None


def _moves(turn: str, state: int) -> list[tuple[str, int, int]]:
    """Edits of the turn itself in alphabetical order: letter, cost and state afterwards."""
    moves = [("D", DELETE, state)]
    if turn != "x":
        extra = BROKEN_OFF * turn.isupper()
        kept = _kept(turn.lower(), state)
        if kept is not None:
            moves.append(("K", extra, kept))
        moves.append(("R", extra + RENAME, DUE[state]))
    return moves


MOVES = {turn: [_moves(turn, state) for state in range(4)] for turn in "suaoSUAOx"}


def _with_inserts(costs: Costs) -> Costs:
    start, system, user, assistant = costs
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(start, INSERT + user), min(system, INSERT + user), user, assistant


#: Least costs when no turn is left.
END = _with_inserts((0, math.inf, math.inf, 0))


def costs_before(turns: str, after: Costs) -> Costs:
    """Least costs before ``turns``, one per state, from those after them."""
    for turn in reversed(turns):
        after = _with_inserts(tuple(min(cost + after[to] for _, cost, to in moves) for moves in MOVES[turn]))
    return after


@lru_cache(maxsize=20_000)
def cheapest_edits(turns: str, start: int = START, after: Costs = END, last: bool = True) -> tuple[str, int, int]:
    """The alphabetically first of the cheapest edits, their cost, and the state they end in.

    ``after`` holds the least costs of what follows; ``last`` tells that nothing does.
    """
    width = math.isqrt(len(turns)) + 1
    blocks = [turns[k : k + width] for k in range(0, len(turns), width)]
    checkpoints, costs = [], after
    for block in reversed(blocks):
        checkpoints.append(costs)
        costs = costs_before(block, costs)
    total, state, edits = costs[start], start, []
    for block in blocks:
        vectors = [checkpoints.pop()]
        for turn in reversed(block):
            vectors.append(costs_before(turn, vectors[-1]))
        for turn in block:
            here, beyond = vectors.pop(), vectors[-1]
            edit = "I"
            while edit == "I":
                choices = [(letter, to) for letter, cost, to in MOVES[turn][state] if cost + beyond[to] == here[state]]
                if INSERT + here[DUE[state]] == here[state]:
                    choices.append(("I", DUE[state]))
                edit, state = min(choices)
                edits.append(edit)
    while last and END[state]:
        edits.append("I")
        state = DUE[state]
    return "".join(edits), int(total - after[state]), state
