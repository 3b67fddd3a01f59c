"""Edits that make a conversation well formed, modelled as an automaton over the roles and faults of its rows.

A well-formed conversation is either empty, or an optional system turn followed by pairs of user and assistant turns.
Each row is encoded as one symbol, ``fault * 4 + role``. A row's edits are the insertions before it followed by the
edit to the row itself, so the audit strings for any range of rows are prefix-free.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sharechatter.llm.arrays import (
    counts_to_offsets,
    pack_binary,
    concat_ranges,
    to_list_array,
)
from sharechatter.llm.grammar import re_pair
from sharechatter.llm.transfers import INFINITE_COST, GrammarSolution, TransferMatrices

OTHER, SYSTEM, USER, ASSISTANT = ROLES = range(4)
SOUND, TRUNCATED, DUPLICATE, BLANK = FAULTS = range(4)

# Sentinel symbol that follows a conversation's last row.
END_SYMBOL = len(FAULTS) * len(ROLES)

# A state is the role of the last repaired turn. This state applies before the first turn and after the end.
OUTSIDE_STATE = OTHER

# Valid next roles for each state. Insertions and role changes assign the last role listed.
ALLOWED_NEXT_ROLES = {
    OUTSIDE_STATE: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}

_ROLE_NAMES = [None, None, "user", "assistant"]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a row is free, but retaining a ``truncated`` row adds a penalty."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class _EditPath(NamedTuple):
    """A candidate path for consuming one symbol: its cost, its audit string, and the state after each edit."""

    cost: int
    audit: str
    states: tuple[int, ...]


class EditSolver:
    """Finds the minimum-cost edits for a batch of symbol sequences."""

    def __init__(self, costs: EditCosts):
        if min(vars(costs).values()) < 0 or costs.insert == 0:
            raise ValueError(
                "No cost may be negative, and inserting must cost something."
            )
        shape = (END_SYMBOL + 1, len(ROLES), len(ROLES))
        best_paths = [
            min(
                _enumerate_edit_paths(symbol, entry_state, exit_state, costs),
                default=_EditPath(INFINITE_COST, "", ()),
            )
            for symbol, entry_state, exit_state in np.ndindex(shape)
        ]
        audits = np.reshape([path.audit for path in best_paths], shape)
        self._terminals = TransferMatrices(
            np.reshape([path.cost for path in best_paths], shape),
            audits.argsort().argsort(),
        )
        self._sizes = np.strings.str_len(audits)
        self._starts = counts_to_offsets(self._sizes.ravel())[:-1].reshape(shape)
        self._letters = np.frombuffer("".join(audits.flat).encode(), np.uint8)
        self._states = np.array([state for path in best_paths for state in path.states])

    def solve(self, symbols: np.ndarray, counts: np.ndarray) -> GrammarSolution:
        """Compress the sequences into a single grammar and compute its transfer matrices."""
        return GrammarSolution(
            re_pair(symbols, counts, END_SYMBOL + 1), self._terminals
        )

    def joints(self, segments: TransferMatrices) -> tuple[np.ndarray, np.ndarray]:
        """Return the entry and exit states of a conversation's segments. The last one includes the end symbol."""
        num_segments, (cost, rank) = len(segments.cost), self._terminals
        segments_with_end = TransferMatrices(
            np.concatenate([segments.cost, cost[END_SYMBOL:]]),
            np.concatenate([segments.rank, rank[END_SYMBOL:]]),
        )
        solution = GrammarSolution(
            re_pair(
                np.arange(num_segments + 1),
                np.array([num_segments + 1]),
                num_segments + 1,
            ),
            segments_with_end,
        )
        entry_states = solution.steps(
            np.int32([OUTSIDE_STATE]), np.int32([OUTSIDE_STATE])
        ).enter[:num_segments]
        return entry_states, np.roll(entry_states, -1)

    def edit(
        self,
        symbols: np.ndarray,
        counts: np.ndarray,
        entry_states: np.ndarray,
        exit_states: np.ndarray,
    ) -> pa.StructArray:
        """Return the ``cost``, ``audit`` string and repair ``plan`` for each sequence between its given states.

        The plan has one step per repaired turn: its ``source`` row (-1 if inserted) and its ``role`` if newly assigned.
        """
        solution = self.solve(symbols, counts)
        transitions = solution.steps(entry_states, exit_states)
        edit_counts = self._sizes[transitions]
        edit_indices = concat_ranges(self._starts[transitions], edit_counts)
        sequence_offsets = counts_to_offsets(edit_counts)[counts_to_offsets(counts)]
        opcodes = self._letters[edit_indices]
        is_retained = opcodes != ord("D")
        sources = np.where(
            opcodes == ord("I"), -1, np.repeat(concat_ranges(0, counts), edit_counts)
        )[is_retained].astype(np.int32)
        roles = pa.array(_ROLE_NAMES).take(
            np.where(opcodes == ord("K"), OTHER, self._states[edit_indices])[
                is_retained
            ]
        )
        repaired_turns = pa.StructArray.from_arrays(
            [sources, roles], ["source", "role"]
        )
        plan = to_list_array(
            repaired_turns, np.diff(counts_to_offsets(is_retained)[sequence_offsets])
        )
        cost = solution.of_sequences.cost[
            np.arange(len(counts)), entry_states, exit_states
        ]
        audit = pack_binary(opcodes, np.diff(sequence_offsets)).cast(pa.string())
        return pa.StructArray.from_arrays(
            [cost, audit, plan], ["cost", "audit", "plan"]
        )


def _enumerate_edit_paths(
    symbol: int, state: int, exit_state: int, costs: EditCosts
) -> Iterator[_EditPath]:
    """Yield the edit paths that consume ``symbol`` and lead from ``state`` to ``exit_state``.

    At most two consecutive insertions are tried, since a third would reach the same state as the first.
    """
    fault, role = divmod(symbol, len(ROLES))
    truncation_penalty = costs.truncated * (fault == TRUNCATED)
    inserted_roles = ()
    for _ in range(3):
        cost = costs.insert * len(inserted_roles)
        audit = "I" * len(inserted_roles)
        if symbol == END_SYMBOL:
            if exit_state == OUTSIDE_STATE and state in (OUTSIDE_STATE, ASSISTANT):
                yield _EditPath(cost, audit, inserted_roles)
        elif exit_state == state:
            yield _EditPath(
                cost + costs.delete, f"{audit}D", (*inserted_roles, exit_state)
            )
        elif fault in (SOUND, TRUNCATED):
            if exit_state == role and role in ALLOWED_NEXT_ROLES[state]:
                yield _EditPath(
                    cost + truncation_penalty,
                    f"{audit}K",
                    (*inserted_roles, exit_state),
                )
            if exit_state == ALLOWED_NEXT_ROLES[state][-1]:
                yield _EditPath(
                    cost + truncation_penalty + costs.rerole,
                    f"{audit}R",
                    (*inserted_roles, exit_state),
                )
        state = ALLOWED_NEXT_ROLES[state][-1]
        inserted_roles = (*inserted_roles, state)
