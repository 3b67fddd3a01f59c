"""Minimum-cost paths through a small automaton, computed directly on grammar-compressed input.

A symbol's transfer matrix holds the minimum cost of consuming it for each pair of entry and exit states. A rule's
matrix is the min-plus product of its two children's matrices, so it is computed once regardless of how often or where
the rule is used.

Ties are broken by the lexicographically smallest audit string (the path's sequence of edits), without materializing
the strings. Each entry's audit string is a rope: the left child's up to a middle state, followed by the right child's.
The audit strings from a given state are distinct and prefix-free, so comparing their ranks is sufficient.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from sharechatter.llm.arrays import counts_to_offsets
from sharechatter.llm.grammar import Grammar

INFINITE_COST = 1 << 56


class TransferMatrices(NamedTuple):
    """Path ``cost`` and the audit string's ``rank`` within its row, indexed by symbol, entry state and exit state."""

    cost: np.ndarray
    rank: np.ndarray


class StateTransitions(NamedTuple):
    """Symbols in input order, with the entry and exit state of each."""

    symbols: np.ndarray
    enter: np.ndarray
    leave: np.ndarray


class GrammarSolution:
    """Transfer matrices for all symbols of a grammar, evaluated bottom-up from those of its terminals."""

    def __init__(self, grammar: Grammar, terminals: TransferMatrices):
        num_states = terminals.cost.shape[-1]
        self._grammar = grammar
        shape = (len(grammar.left), num_states, num_states)
        cost = np.empty(shape, np.int64)
        rank = np.empty(shape, np.int16)
        self._middle = np.zeros(shape, np.int8)
        cost[: grammar.terminals], rank[: grammar.terminals] = terminals
        for level in grammar.levels:
            left = grammar.left[level]
            right = grammar.right[level]
            path_costs = cost[left][:, :, :, None] + cost[right][:, None, :, :]
            middle_states = (
                path_costs * num_states + rank[left][:, :, :, None]
            ).argmin(axis=2)
            sort_keys = np.take_along_axis(
                rank[left], middle_states, 2
            ) * num_states + np.take_along_axis(rank[right], middle_states, 1)
            cost[level] = np.minimum(path_costs.min(axis=2), INFINITE_COST)
            rank[level], self._middle[level] = (
                sort_keys.argsort(axis=2).argsort(axis=2),
                middle_states,
            )
        self.of_sequences = TransferMatrices(cost[grammar.roots], rank[grammar.roots])

    def steps(
        self, entry_states: np.ndarray, exit_states: np.ndarray
    ) -> StateTransitions:
        """Expand each sequence into its terminals along the optimal path between its entry and exit states."""
        grammar, symbols = self._grammar, self._grammar.roots
        while (is_rule := symbols >= grammar.terminals).any():
            rules = symbols[is_rule]
            left_indices = counts_to_offsets(is_rule + 1)[:-1][is_rule]
            middle_states = self._middle[
                rules, entry_states[is_rule], exit_states[is_rule]
            ]
            symbols, entry_states, exit_states = (
                np.repeat(values, is_rule + 1)
                for values in (symbols, entry_states, exit_states)
            )
            symbols[left_indices], exit_states[left_indices] = (
                grammar.left[rules],
                middle_states,
            )
            symbols[left_indices + 1], entry_states[left_indices + 1] = (
                grammar.right[rules],
                middle_states,
            )
        return StateTransitions(symbols, entry_states, exit_states)
