"""Vectorised operations on compressed bitmaps of up to 2,048 slots.

Only a bitmap's non-zero bytes are stored, each as a 16-bit entry: the byte's position (high) and its value (low).
A sparse bitmap therefore takes two bytes per set bit, and a full one takes 512 bytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sharechatter.llm.arrays import (
    differs_from_previous,
    counts_to_offsets,
    pack_binary,
    counts_to_row_indices,
    unpack_binary,
)

SLOT_BITS = 11
SLOTS = 1 << SLOT_BITS


class Bitmaps(NamedTuple):
    """A batch of bitmaps, stored as concatenated ``entries`` with the entry count of each bitmap in ``sizes``."""

    entries: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_members(
        cls, bitmap_indices: np.ndarray, slots: np.ndarray, count: int
    ) -> Bitmaps:
        """Build ``count`` bitmaps from the bitmap index and slot of each set bit, sorted by index and then slot."""
        return cls._of_bytes(
            bitmap_indices << 8 | slots >> 3,
            np.uint8(1) << (slots & 7).astype(np.uint8),
            count,
        )

    @classmethod
    def from_arrow(cls, column: pa.Array) -> Bitmaps:
        """Deserialise bitmaps written by :meth:`to_arrow`."""
        return cls(*unpack_binary(column, "<u2"))

    def to_arrow(self) -> pa.BinaryArray:
        """Serialise each bitmap to a byte string."""
        return pack_binary(self.entries, self.sizes)

    def popcounts(self) -> np.ndarray:
        """Return the number of set bits in each bitmap."""
        return np.diff(
            counts_to_offsets(np.bitwise_count(self._bits))[
                counts_to_offsets(self.sizes)
            ]
        )

    def or_merged(self, run_lengths: np.ndarray) -> Bitmaps:
        """Return the union of each run of consecutive bitmaps, without decompressing them."""
        byte_positions = (
            np.repeat(counts_to_row_indices(run_lengths), self.sizes) << 8
            | self.entries >> 8
        )
        order = np.argsort(byte_positions, kind="stable")
        return self._of_bytes(
            byte_positions[order], self._bits[order], len(run_lengths)
        )

    def members(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bitmap index and slot of every set bit."""
        set_bits = np.flatnonzero(
            np.unpackbits(self._bits, bitorder="little").view(bool)
        )
        entry_indices = set_bits >> 3
        return (
            counts_to_row_indices(self.sizes)[entry_indices],
            (self.entries >> 8 << 3)[entry_indices] | set_bits & 7,
        )

    @property
    def _bits(self) -> np.ndarray:
        return self.entries.astype(np.uint8)

    @classmethod
    def _of_bytes(
        cls, byte_positions: np.ndarray, bits: np.ndarray, count: int
    ) -> Bitmaps:
        starts = np.flatnonzero(differs_from_previous(byte_positions))
        entries = (byte_positions[starts] & 0xFF) << 8 | np.bitwise_or.reduceat(
            bits, starts
        )
        return cls(
            entries.astype("<u2"),
            np.bincount(byte_positions[starts] >> 8, minlength=count),
        )
