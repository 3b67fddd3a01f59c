"""Helpers for ragged arrays within a task, stored as one flat NumPy array of values plus per-row counts or offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BATCH_BYTES = 2 << 20


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def differs_from_previous(values: np.ndarray, distance: int = 1) -> np.ndarray:
    """Return a mask of the first ``distance`` elements in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[distance:] = values[distance:] != values[:-distance]
    return mask


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by any range. Starts and exclusive ends must both be ascending."""
    boundaries = np.column_stack([starts, ends]).ravel()
    boundaries = np.maximum.accumulate(np.concatenate([[0], boundaries, [size]]))
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def index_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in ``value_set``, or -1 if it is absent."""
    return pc.index_in(values, value_set=pa.array(value_set)).fill_null(-1).to_numpy()


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and per-row counts."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and per-row counts of a list column. Nulls are treated as empty lists."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(
        pc.list_value_length(lists).fill_null(0), np.int64
    )


def pack_binary(values: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Pack each row's values into a byte string, which Spark transfers much faster than a list."""
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(counts) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and per-row counts of a string or binary column. Nulls are treated as empty."""
    rows = column.cast(pa.large_binary()).fill_null(b"")
    rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    if len(rows) == 0:
        return np.empty(0, dtype), np.empty(0, np.int64)
    _, offsets, data = rows.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(rows) + 1, 8 * rows.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def slice_by_bytes(column: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of about ``max_bytes`` each. A larger value is never split."""
    if pa.types.is_list(column.type):
        sizes = pc.list_value_length(column).fill_null(0).to_numpy() * np.int64(
            column.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        differs_from_previous(counts_to_offsets(sizes)[:-1] // max_bytes)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(column)])
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict[str, pa.Array]],
    schema: str,
    sized_by: str,
) -> DataFrame:
    """Apply ``func`` to batches bounded by the byte size of column ``sized_by``; Spark bounds its own by row count."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch[sized_by]):
                yield pa.record_batch(func(batch[row_slice]))

    return df.mapInArrow(map_partition, schema)
