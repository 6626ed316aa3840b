"""Minimum-cost edits that make chat turns alternate, computed with min-plus algebra.

A valid conversation is empty, or an optional system turn followed by user/assistant pairs. A
four-state automaton accepts these. Each turn is encoded as a symbol for its role and defect, and
each symbol has a transition matrix of the minimum cost between states for one such turn. Runs of
identical symbols are processed with cached power-of-two powers of that matrix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np

# A symbol is the first letter of the role, or OTHER_ROLE. Uppercase marks a truncated turn.
OTHER_ROLE = "o"
UNUSABLE_SYMBOL = "x"

DELETE_COST = 3
INSERT_COST = 2
REROLE_COST = 2
TRUNCATED_COST = 1

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
EXPECTED_ROLE = ("user", "user", "assistant", "user")
STATE_AFTER_EXPECTED_ROLE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
CLOSING_INSERTS = (0, 2, 1, 0)
CLOSING_COSTS = tuple(
    float(INSERT_COST * num_inserts) for num_inserts in CLOSING_INSERTS
)


class EditSequence(NamedTuple):
    """A string of one-letter edit codes, with their total cost and the resulting state."""

    audit: str
    cost: int
    state: int

    def then(self, other: EditSequence) -> EditSequence:
        return EditSequence(
            self.audit + other.audit, self.cost + other.cost, other.state
        )


def min_plus(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Return the min-plus product of the cost matrices of two consecutive turn sequences."""
    return (earlier[:, :, None] + later).min(axis=1)


def costs_before(matrix: np.ndarray, after: Sequence[float]) -> tuple[float, ...]:
    """Return each state's minimum cost-to-go before a turn sequence, relative to the cheapest state.

    Only relative costs affect the choice of edits. They take few distinct values, so caches stay small.
    """
    costs = (matrix + after).min(axis=1)
    return tuple((costs - costs.min()).tolist())


class TurnEditor:
    """Finds minimum-cost edits, memoizing matrix powers and the edit sequences of runs."""

    def __init__(self) -> None:
        self._powers: dict[tuple, np.ndarray] = {}
        self._advanced: dict[tuple, tuple[float, ...]] = {}
        self._unrolled: dict[tuple, EditSequence] = {}

    def matrix(self, symbols: str) -> np.ndarray:
        """Return the state-to-state minimum cost matrix for the whole turn sequence."""
        product = np.where(np.eye(len(STATES)), 0, np.inf)
        for run in _split_power_of_two_runs(symbols):
            product = min_plus(product, self._power(*run))
        return product

    def edit(
        self, symbols: str, state: int = START, after: Sequence[float] | None = None
    ) -> EditSequence:
        """Return the minimum-cost edits starting from `state`, breaking ties lexicographically.

        `after` is each state's cost-to-go after these turns. If omitted, the conversation ends here.
        """
        pending_runs = []
        costs = tuple(after or CLOSING_COSTS)
        for run_key in reversed(list(_split_power_of_two_runs(symbols))):
            pending_runs.append((*run_key, costs))
            costs = self._advance(*run_key, costs)
        audits, total_cost = [], 0
        for run in reversed(pending_runs):
            audit, cost, state = self._unroll(*run, state)
            audits.append(audit)
            total_cost += cost
        num_inserts = 0 if after else CLOSING_INSERTS[state]
        return EditSequence(
            "".join(audits) + "I" * num_inserts,
            total_cost + INSERT_COST * num_inserts,
            state,
        )

    def _power(self, symbol: str, log2_length: int) -> np.ndarray:
        if (key := (symbol, log2_length)) not in self._powers:
            if log2_length:
                half_power = self._power(symbol, log2_length - 1)
                self._powers[key] = min_plus(half_power, half_power)
            else:
                self._powers[key] = _transition_matrix(symbol)
        return self._powers[key]

    def _advance(
        self, symbol: str, log2_length: int, after: tuple
    ) -> tuple[float, ...]:
        if (key := (symbol, log2_length, after)) not in self._advanced:
            self._advanced[key] = costs_before(self._power(symbol, log2_length), after)
        return self._advanced[key]

    def _unroll(
        self, symbol: str, log2_length: int, after: tuple, state: int
    ) -> EditSequence:
        if (key := (symbol, log2_length, after, state)) not in self._unrolled:
            if log2_length:
                half_run = symbol, log2_length - 1
                first_half = self._unroll(
                    *half_run, self._advance(*half_run, after), state
                )
                best = first_half.then(self._unroll(*half_run, after, first_half.state))
            else:
                candidates = _enumerate_turn_edits(symbol, state)
                best = min(
                    candidates,
                    key=lambda edits: (edits.cost + after[edits.state], edits.audit),
                )
            self._unrolled[key] = best
        return self._unrolled[key]


def repaired_order(
    symbols: str, audit: str, state: int
) -> Iterator[tuple[int | None, str | None]]:
    """Yield each repaired turn's original index (None if inserted) and new role (None if kept)."""
    index = 0
    for edit in audit:
        if edit != "D":
            yield None if edit == "I" else index, (
                None if edit == "K" else EXPECTED_ROLE[state]
            )
            is_system = edit == "K" and symbols[index] in "sS"
            state = AFTER_SYSTEM if is_system else STATE_AFTER_EXPECTED_ROLE[state]
        index += edit != "I"


def _enumerate_turn_edits(symbol: str, state: int) -> Iterator[EditSequence]:
    """Yield every edit of one turn, preceded by up to two inserts. A third would revisit a state."""
    role = symbol.lower()
    truncation_cost = TRUNCATED_COST * symbol.isupper()
    prefix = EditSequence("", 0, state)
    for _ in range(3):
        state = prefix.state
        next_state = STATE_AFTER_EXPECTED_ROLE[prefix.state]
        yield prefix.then(EditSequence("D", DELETE_COST, state))
        if symbol != UNUSABLE_SYMBOL:
            yield prefix.then(
                EditSequence("R", REROLE_COST + truncation_cost, next_state)
            )
        if role == EXPECTED_ROLE[state][0]:
            yield prefix.then(EditSequence("K", truncation_cost, next_state))
        if role == "s" and state == START:
            yield prefix.then(EditSequence("K", truncation_cost, AFTER_SYSTEM))
        prefix = prefix.then(EditSequence("I", INSERT_COST, next_state))


def _transition_matrix(symbol: str) -> np.ndarray:
    matrix = np.full((len(STATES), len(STATES)), np.inf)
    for state in STATES:
        for edits in _enumerate_turn_edits(symbol, state):
            matrix[state, edits.state] = min(matrix[state, edits.state], edits.cost)
    return matrix


def _split_power_of_two_runs(symbols: str) -> Iterator[tuple[str, int]]:
    """Split runs of identical symbols into power-of-two segments, as `(symbol, log2_length)` pairs."""
    for symbol, run in groupby(symbols):
        length = len(list(run))
        yield from (
            (symbol, bit) for bit in range(length.bit_length()) if length >> bit & 1
        )
