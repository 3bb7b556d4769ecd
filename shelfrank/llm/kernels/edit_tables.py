"""Minimum-cost edits that make conversation roles alternate, using Four Russians lookup tables.

A four-state automaton accepts an empty conversation, or an optional system turn followed by user/assistant pairs.
The costs of repairing the remaining turns form a vector over these states. Once normalized by subtracting its
minimum, this vector has only a few possible values, so the effect of every block of turns on every vector can be
precomputed (Arlazarov, Dinic, Kronrod and Faradzev, 1970).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np

STATES = START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
# A turn's symbol is 2 * the 1-based index of its role's initial here (0 if not listed), plus 1 if it is truncated.
ROLE_INITIALS = "sua"
UNUSABLE, _PADDING, _SYMBOLS = 8, 9, 10
# ID of the cost vector at the end of a conversation.
END_SYMBOL = 0

_EXPECTED_ROLE = {
    START: "user",
    _AFTER_SYSTEM: "user",
    _AFTER_USER: "assistant",
    _AFTER_ASSISTANT: "user",
}
_STATE_AFTER_ROLE = {"s": _AFTER_SYSTEM, "u": _AFTER_USER, "a": _AFTER_ASSISTANT}
_MISSING_TURNS_AT_END = {
    START: 0,
    _AFTER_SYSTEM: 2,
    _AFTER_USER: 1,
    _AFTER_ASSISTANT: 0,
}

# An operation code (the initial of Delete, Insert, Keep or Rerole) and the role it assigns, if any.
Edit = tuple[str, str | None]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation, and the penalty for retaining a truncated turn. Keeping a turn is otherwise free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if not all(cost in range(17) for cost in astuple(self)) or not self.insert:
            raise ValueError(
                "costs must be whole numbers from 0 to 16, and inserting must not be free"
            )


class _Transition(NamedTuple):
    """The edits that consume one turn, including any inserts before it. Ordered by cost, then lexicographically."""

    cost: int
    edits: tuple[Edit, ...]
    state: int


class EditTables:
    """Lookup tables keyed by a block of `width` symbols and the cost vector after it. They store the vector before
    the block, the cost subtracted by normalization, and the optimal repair's exit state for each entry state.
    """

    def __init__(self, costs: EditCosts = EditCosts(), width: int = 3):
        self.width, self._costs = width, costs
        self._vectors = [
            tuple(costs.insert * _MISSING_TURNS_AT_END[state] for state in STATES)
        ]
        vector_ids = {self._vectors[END_SYMBOL]: END_SYMBOL}
        self._moves = []
        self._single = []
        for suffix_costs in self._vectors:
            self._moves.append(
                [
                    [self._best(symbol, state, suffix_costs) for state in STATES]
                    for symbol in range(_SYMBOLS)
                ]
            )
            vectors = [
                tuple(move.cost - min(by_state).cost for move in by_state)
                for by_state in self._moves[-1]
            ]
            for vector in vectors:
                if vector_ids.setdefault(vector, len(vector_ids)) == len(self._vectors):
                    self._vectors.append(vector)
            self._single.append([vector_ids[vector] for vector in vectors])

        single_before = np.array(self._single, np.int32).T
        single_cost = np.array(
            [[min(by_state).cost for by_state in moves] for moves in self._moves],
            np.int32,
        ).T
        single_exit = np.array(
            [
                [[move.state for move in by_state] for by_state in moves]
                for moves in self._moves
            ],
            np.int8,
        )
        self._before = single_before
        self._cost = single_cost
        self._exit = single_exit.swapaxes(0, 1)
        for _ in range(width - 1):
            first_exit = single_exit.swapaxes(0, 1)[:, self._before]
            self._exit = np.concatenate(
                np.take_along_axis(self._exit[None], first_exit, axis=3)
            )
            self._cost = np.concatenate(single_cost[:, self._before] + self._cost)
            self._before = np.concatenate(single_before[:, self._before])

    def summary(self, symbols: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """For each cost vector after `symbols`, return the vector ID before them and the exit state per entry state."""
        vector_ids = np.arange(len(self._vectors))
        exit_states = np.tile(STATES, (len(self._vectors), 1))
        for block_id, _ in reversed(self._blocks(symbols)):
            exit_states = np.take_along_axis(
                exit_states, self._exit[block_id, vector_ids], axis=1
            )
            vector_ids = self._before[block_id, vector_ids]
        return vector_ids, exit_states

    def repair(
        self,
        symbols: Sequence[int],
        state: int = START,
        suffix_vector_id: int = END_SYMBOL,
        is_last: bool = True,
    ) -> tuple[int, list[Edit]]:
        """Return the cost and edits of the minimum-cost repair, breaking ties lexicographically.

        For a segment of a conversation, `state` is the entry state and `suffix_vector_id` identifies the cost
        vector of the remaining turns.
        """
        blocks = self._blocks(symbols)
        boundary_vector_ids = [suffix_vector_id]
        cost = 0
        for block_id, _ in reversed(blocks):
            cost += self._cost.item(block_id, boundary_vector_ids[-1])
            boundary_vector_ids.append(
                self._before.item(block_id, boundary_vector_ids[-1])
            )
        cost = cost + self._vectors[boundary_vector_ids.pop()][state]
        edits = []

        # Expand each block backward from its end, so every transition is chosen using the exact remaining cost.
        for _, block in blocks:
            turn_vector_ids = [boundary_vector_ids.pop()]
            for symbol in block[:0:-1]:
                turn_vector_ids.append(self._single[turn_vector_ids[-1]][symbol])
            for symbol in block:
                _, turn_edits, state = self._moves[turn_vector_ids.pop()][symbol][state]
                edits += turn_edits
        if is_last:
            return cost, [
                *edits,
                *self._inserts(state, _MISSING_TURNS_AT_END[state]).edits,
            ]
        return cost - self._vectors[suffix_vector_id][state], edits

    def _blocks(self, symbols: Sequence[int]) -> list[tuple[int, Sequence[int]]]:
        padded = [*symbols, *[_PADDING] * (-len(symbols) % self.width)]
        blocks = []
        for start in range(0, len(padded), self.width):
            block_id = 0
            block = padded[start : start + self.width]
            for symbol in block:
                block_id = block_id * _SYMBOLS + symbol
            blocks.append((block_id, block))
        return blocks

    def _best(
        self, symbol: int, state: int, suffix_costs: tuple[int, ...]
    ) -> _Transition:
        return min(
            move._replace(cost=move.cost + suffix_costs[move.state])
            for move in self._options(symbol, state)
        )

    def _options(self, symbol: int, state: int) -> Iterator[_Transition]:
        if symbol == _PADDING:
            yield _Transition(0, (), state)
            return
        # Try at most two inserts: a third would only return to the state reached after the first.
        for cost, edits, next_state in (
            self._inserts(state, count) for count in range(3)
        ):
            yield _Transition(
                cost + self._costs.delete, (*edits, ("D", None)), next_state
            )
            if symbol != UNUSABLE:
                cost = cost + symbol % 2 * self._costs.truncated
                expected_role = _EXPECTED_ROLE[next_state]
                yield _Transition(
                    cost + self._costs.rerole,
                    (*edits, ("R", expected_role)),
                    _STATE_AFTER_ROLE[expected_role[0]],
                )
                role_initial = (None, *ROLE_INITIALS)[symbol // 2]
                if role_initial == expected_role[0] or (role_initial, next_state) == (
                    "s",
                    START,
                ):
                    yield _Transition(
                        cost, (*edits, ("K", None)), _STATE_AFTER_ROLE[role_initial]
                    )

    def _inserts(self, state: int, count: int) -> _Transition:
        edits = []
        for _ in range(count):
            edits.append(("I", _EXPECTED_ROLE[state]))
            state = _STATE_AFTER_ROLE[_EXPECTED_ROLE[state][0]]
        return _Transition(count * self._costs.insert, tuple(edits), state)
