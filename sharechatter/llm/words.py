"""Word splitting and 64-bit n-gram hashing. A word is a run of characters other than ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, regexp_replace, trim

from sharechatter.llm.arrays import (
    range_coverage_mask,
    counts_to_offsets,
    concat_ranges,
    unpack_binary,
)

# Space, tab, line feed, vertical tab, form feed and carriage return, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(f"[^{WHITE_SPACE}]+")), lit(0)).cast("long")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]", " "))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on 64-bit integers in which every input bit affects every output bit."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * _GOLDEN + second)


def rolling_hash(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` values starting at each position. Windows that pass the end wrap around."""
    if width == 1:
        return hashes
    half_window_hashes = rolling_hash(hashes, (width + 1) // 2)
    return combine_hashes(
        half_window_hashes, np.roll(half_window_hashes, -(width // 2))
    )


class WordBatch:
    """The words of a batch of texts, indexed consecutively across the batch. A null text has no words."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, sizes = unpack_binary(texts, np.uint8)
        self.text_offsets = counts_to_offsets(sizes)
        in_word = np.zeros(len(self.data) + 2, bool)
        in_word[1:-1] = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.text_offsets] = True
        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.ends = np.flatnonzero(is_boundary & prev_in_word)
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Hash each word in full, reading it in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )

        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunk_counts)
        byte_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        chunks = (
            uint64_view[self.starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        np.add.at(hashes, word_indices, combine_hashes(mix64(byte_offsets), chunks))
        return combine_hashes(hashes, lengths.view(np.uint64))

    def starts_window(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a window of ``width`` words within a single text."""
        first_word_indices = self.offsets[:-1]
        return range_coverage_mask(
            first_word_indices,
            first_word_indices + np.maximum(self.counts - width + 1, 0),
            len(self),
        )
