"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): sufficiently similar sets always share a signature.

Two sets of sizes a and b with Jaccard similarity at least t differ in at most (a + b)(1 - t) / (1 + t) elements.
Sets are therefore bucketed into size bands, and each pair is matched in the band of its larger set. Each band hashes
the elements into more than half as many partitions as the maximum number of differences, so some partition contains
at most one difference. Each partition is split into cells, and every subset that omits one cell is enumerated. The
set's elements in each subset form a signature, and at least one subset excludes that difference.

Signatures that are empty or consist of boilerplate would match unrelated sets. To avoid this, spare partitions are
added and prefix filtering is applied: a set keeps only its rarest signatures, just enough that the allowed
differences cannot invalidate them all. Both sets rank their shared signatures in the same order, so both keep the
first one.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sharechatter.llm.arrays import (
    differs_from_previous,
    from_list_array,
    map_batches,
    counts_to_offsets,
    concat_ranges,
    counts_to_row_indices,
    to_list_array,
)
from sharechatter.llm.words import combine_hashes, mix64

_CELLS_PER_PARTITION = 3
_CELL_SUBSETS = np.array(
    list(combinations(range(_CELLS_PER_PARTITION), _CELLS_PER_PARTITION - 1))
)
_SPARE_PARTITIONS = 8

_SIGNATURE_SCHEMA = "doc_id long, size long, shared array<long>, slack long, signatures array<long>, needs array<long>"


def add_signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Add sorted ``signatures`` to the sets produced by :func:`sharechatter.llm.shingles.build_shingle_sets`.

    Signatures cover only shared elements, since an element unique to one set is a difference from every other set.
    A set's ``slack`` is its share of the allowed differences minus its unique elements, scaled to be an integer. The
    number of shared elements in which two similar sets differ is bounded by the sum of their slacks. For each
    signature, ``needs`` is the minimum slack required of a similar set that shares no rarer signature.
    """
    return map_batches(
        sets,
        partial(_compute_batch_signatures, threshold=threshold),
        _SIGNATURE_SCHEMA,
        sized_by="shared",
    )


def _compute_batch_signatures(
    sets: pa.RecordBatch, threshold: Fraction
) -> dict[str, pa.Array]:
    slack_per_element = threshold.denominator - threshold.numerator
    cost_per_diff = threshold.denominator + threshold.numerator
    (elements, counts), (doc_freqs, _) = from_list_array(
        sets["shared"]
    ), from_list_array(sets["holders"])
    sizes = sets["size"].to_numpy()
    slack = slack_per_element * sizes - cost_per_diff * (sizes - counts)
    max_match_size = counts * threshold.denominator // threshold.numerator - (
        sizes - counts
    )

    # Create one instance for a set's own band, and one for each higher band that could contain a match.
    num_instances = (
        _size_band(np.maximum(max_match_size, sizes)) - _size_band(sizes) + 1
    )
    set_indices = counts_to_row_indices(num_instances)
    bands = concat_ranges(_size_band(sizes), num_instances)
    max_band_size = (1 << bands) - 1
    max_diffs = (
        slack[set_indices]
        + slack_per_element * np.minimum(max_match_size[set_indices], max_band_size)
    ) // cost_per_diff
    num_partitions = (
        2 * slack_per_element * max_band_size // cost_per_diff + _SPARE_PARTITIONS
    )

    element_indices = concat_ranges(
        counts_to_offsets(counts)[set_indices], counts[set_indices]
    )
    signatures, min_freqs = _enumerate_signatures(
        elements[element_indices].view(np.uint64),
        doc_freqs[element_indices],
        counts[set_indices],
        num_partitions,
    )
    instance_indices = counts_to_row_indices(num_partitions * len(_CELL_SUBSETS))
    min_diffs = _compute_min_differences(min_freqs, instance_indices)
    in_prefix = min_diffs <= max_diffs[instance_indices]

    signatures = combine_hashes(
        signatures.ravel()[in_prefix], mix64(bands)[instance_indices[in_prefix]]
    ).view(np.int64)
    set_indices = set_indices[instance_indices[in_prefix]]
    order = np.lexsort([signatures, set_indices])
    signature_counts = np.bincount(set_indices, minlength=len(sizes))
    return {
        "doc_id": sets["doc_id"],
        "size": sets["size"],
        "shared": sets["shared"],
        "slack": pa.array(slack),
        "signatures": to_list_array(signatures[order], signature_counts),
        "needs": to_list_array(
            (cost_per_diff * min_diffs[in_prefix] - slack[set_indices])[order],
            signature_counts,
        ),
    }


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size, which is its bit length."""
    return np.frexp(sizes)[1].astype(np.int64)


def _enumerate_signatures(
    elements: np.ndarray,
    doc_freqs: np.ndarray,
    counts: np.ndarray,
    num_partitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signature and the document frequency of its rarest element for each partition and cell subset."""
    num_cells = num_partitions * _CELLS_PER_PARTITION
    cell_indices = (elements % np.repeat(num_cells, counts).astype(np.uint64)).astype(
        np.int64
    )
    cell_indices += np.repeat(counts_to_offsets(num_cells)[:-1], counts)
    cell_hashes = mix64(concat_ranges(0, num_cells))
    min_freqs = np.full(len(cell_hashes), np.iinfo(np.int32).max, np.int32)
    np.add.at(cell_hashes, cell_indices, elements)
    np.minimum.at(min_freqs, cell_indices, doc_freqs)
    return cell_hashes.reshape(-1, _CELLS_PER_PARTITION)[:, _CELL_SUBSETS].sum(
        axis=2
    ), min_freqs.reshape(-1, _CELLS_PER_PARTITION)[:, _CELL_SUBSETS].min(axis=2)


def _compute_min_differences(
    min_freqs: np.ndarray, instance_indices: np.ndarray
) -> np.ndarray:
    """For each signature, return the fewest differences needed to invalidate all rarer signatures of its instance.

    One difference invalidates all but one of a partition's signatures; a second is needed to invalidate the last.
    """
    increments = np.zeros(min_freqs.shape, np.int64)
    np.put_along_axis(
        increments, np.argsort(min_freqs, axis=1, kind="stable")[:, [0, -1]], 1, axis=1
    )
    order = np.argsort(instance_indices << 31 | min_freqs.ravel(), kind="stable")
    prefix_sums = counts_to_offsets(increments.ravel()[order])[:-1]
    min_diffs = np.empty_like(prefix_sums)
    min_diffs[order] = (
        prefix_sums
        - prefix_sums[differs_from_previous(instance_indices)][instance_indices]
    )
    return min_diffs
