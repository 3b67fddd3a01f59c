"""Re-Pair compression (Larsson and Moffat, 1999): many sequences share a grammar whose rules expand to symbol pairs."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from sharechatter.llm.arrays import concat_ranges, counts_to_row_indices
from sharechatter.llm.words import mix64


@dataclass(frozen=True)
class Grammar:
    """A grammar with one start symbol per sequence, stored in ``roots``.

    Symbols at or above ``terminals`` are nonterminals that expand to their ``left`` and ``right`` symbols. Symbols
    in each of the ``levels`` reference only earlier ones.
    """

    terminals: int
    left: np.ndarray
    right: np.ndarray
    levels: list[slice]
    roots: np.ndarray


def re_pair(symbols: np.ndarray, lengths: np.ndarray, num_terminals: int) -> Grammar:
    """Compress concatenated non-empty sequences with the given ``lengths``. Symbols must be below ``num_terminals``.

    Each round replaces the most frequent adjacent pair, and every pair more than half as frequent, with new symbols.
    Where two pairs overlap, the more frequent takes priority. Once no pair repeats, the remaining symbols are paired
    left to right.
    """
    symbols = symbols.astype(np.int64)
    sequence_ids = counts_to_row_indices(lengths)
    pairs = [np.zeros(num_terminals, np.int64)]
    levels = []
    next_symbol = num_terminals
    while len(symbols) > len(lengths):
        positions = _select_replacement_positions(
            symbols, np.flatnonzero(sequence_ids[:-1] == sequence_ids[1:])
        )
        new_pairs, rule_indices = np.unique(
            symbols[positions] << 32 | symbols[positions + 1], return_inverse=True
        )
        symbols[positions] = next_symbol + rule_indices
        symbols = np.delete(symbols, positions + 1)
        sequence_ids = np.delete(sequence_ids, positions + 1)
        pairs.append(new_pairs)
        levels.append(slice(next_symbol, next_symbol + len(new_pairs)))
        next_symbol += len(new_pairs)
    return Grammar(
        num_terminals, *np.divmod(np.concatenate(pairs), 1 << 32), levels, symbols
    )


def _select_replacement_positions(
    symbols: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    pairs, pair_indices, frequencies = np.unique(
        symbols[positions] << 32 | symbols[positions + 1],
        return_inverse=True,
        return_counts=True,
    )
    if frequencies.max() > 1:
        # Break ties by hash. With numeric order, a long run of tied pairs would yield only one replacement per round.
        priority = np.zeros(len(symbols) + 1, np.int64)
        priority[positions] = (frequencies << 16 | (mix64(pairs) >> 48).view(np.int64))[
            pair_indices
        ]
        is_local_max = priority[positions] >= np.maximum(
            priority[positions - 1], priority[positions + 1]
        )
        positions = positions[
            is_local_max & (2 * frequencies[pair_indices] > frequencies.max())
        ]
    run_starts = np.flatnonzero(np.diff(positions, prepend=-2) > 1)
    return positions[
        concat_ranges(0, np.diff(run_starts, append=len(positions))) % 2 == 0
    ]
