"""Substring deduplication: remove passages that occur earlier in the corpus, using fixed-size blocks as anchors.

Each text is split into non-overlapping blocks of half the minimum repeat length, so every repeat contains a full
block of its first occurrence. The blocks are indexed, and every rolling window of the same length probes the index.
Each hit is then extended left and right into all windows of the minimum repeat length that contain it. Extensions
that match an earlier one are exact duplicates, and overlapping duplicates are merged into maximal spans.

All occurrences of an anchor are extended together by comparing fingerprints within one bucket rather than
pairwise. This keeps the cost linear even when a third of the corpus shares a passage.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sharechatter.llm.arrays import (
    range_coverage_mask,
    differs_from_previous,
    index_in,
    counts_to_offsets,
    pack_binary,
    concat_ranges,
    to_list_array,
)
from sharechatter.llm.shards import (
    SHARD_BYTES,
    PacketCodec,
    Shards,
    to_bucket_keys,
    get_bucket_keys,
)
from sharechatter.llm.words import WordBatch, rolling_hash

# The least significant bit of a probe key flags whether the window is also an indexed block.
_PROBE_CODEC = PacketCodec(key=np.uint32)
_EXTENSION_CODEC = PacketCodec(fingerprint=np.uint64, doc_id=np.int64, recurs=np.bool_)
_REPEAT_CODEC = PacketCodec(fingerprint=np.uint64, holds_source=np.bool_)

_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, repeats array<struct<start: long, end: long>>"


def remove_repeats(
    docs: DataFrame, min_words: int = 20, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove from each ``text`` every span of ``min_words`` words that also starts at an earlier position.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same document. Spans are
    matched against the original input. Returns one row per input row with ``doc_id``, the remaining ``text`` with
    whitespace preserved, the original ``n_words``, ``n_removed``, and the removed ``repeats`` as zero-based,
    end-exclusive word ranges.

    Null text is treated as empty, and long text is not truncated. Null ids sort last. Rows with the same id are
    separate documents in a deterministic order, so the second of two identical rows is a duplicate. Spans are
    compared by 64-bit fingerprint within a bucket, with a false positive rate of about one in 10^13 spans.
    """
    if min_words < 1:
        raise ValueError("A repeat must be at least one word long.")
    shards = Shards(docs, shard_bytes)
    anchor_options = {"block": (min_words + 1) // 2, "buckets": shards.count}
    probes = shards.apply(partial(_build_probes, **anchor_options), _PROBE_CODEC.schema)
    hits = shards.per_bucket(probes, _match_probes, _PROBE_CODEC.schema)
    extensions = shards.apply_with(
        hits,
        partial(_extend_matches, min_words=min_words, **anchor_options),
        _EXTENSION_CODEC.schema,
    )
    repeats = shards.per_bucket(
        extensions, _find_duplicate_extensions, _REPEAT_CODEC.schema
    )
    return shards.apply_with(
        repeats, partial(_remove_repeated_spans, min_words=min_words), _RESULT_SCHEMA
    )


def _build_probes(docs: pa.Table, block: int, buckets: int) -> pa.Table:
    """Build probe keys for a shard's rolling windows, flagging aligned windows as blocks.

    At most two copies of each key are emitted, which is enough to detect a duplicate.
    """
    words = WordBatch(docs["text"])
    is_block = concat_ranges(0, words.counts) % block == 0
    keys = (
        to_bucket_keys(rolling_hash(words.hashes(), block), buckets) >> 1 << 1
        | is_block
    )
    keys = np.sort(keys[words.starts_window(block)])
    keys = keys[differs_from_previous(keys, distance=2)]
    return _PROBE_CODEC.write(docs["shard"][0].as_py(), keys >> 32, key=keys)


def _match_probes(packets: pa.Table) -> pa.Table:
    """Return the windows that match an indexed block, along with those blocks, excluding self-matches."""
    probes = _PROBE_CODEC.read(packets)
    window_keys = probes["key"] >> 1
    block_keys = window_keys[probes["key"] & 1 == 1]
    match_ids = index_in(window_keys, block_keys) + 1
    return _PROBE_CODEC.answer(
        probes, (match_ids > 0) & (np.bincount(match_ids)[match_ids] > 1)
    )


def _extend_matches(
    docs: pa.Table, hits: pa.Table, min_words: int, block: int, buckets: int
) -> pa.Table:
    """Return each distinct ``min_words``-word extension of a shard's hits, with the first document containing it."""
    docs = _sort_docs(docs)
    words = WordBatch(docs["text"])
    hashes = words.hashes()
    window_keys = to_bucket_keys(rolling_hash(hashes, block), buckets)
    anchors = np.flatnonzero(
        index_in(window_keys >> 1, get_bucket_keys(_PROBE_CODEC.read(hits)) >> 1) >= 0
    )
    is_candidate = range_coverage_mask(anchors - block + 1, anchors + 1, len(words))
    starts = np.flatnonzero(is_candidate & words.starts_window(min_words))

    fingerprints, first_indices, counts = np.unique(
        rolling_hash(hashes, min_words)[starts], return_index=True, return_counts=True
    )
    order = np.argsort(window_keys[starts[first_indices]])
    starts = starts[first_indices[order]]
    doc_ids = docs["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    return _EXTENSION_CODEC.write(
        docs["shard"][0].as_py(),
        window_keys[starts] >> 32,
        fingerprint=fingerprints[order],
        doc_id=np.repeat(doc_ids, words.counts)[starts],
        recurs=counts[order] > 1,
    )


def _find_duplicate_extensions(packets: pa.Table) -> pa.Table:
    """Return the extensions each shard must deduplicate, flagging whether it contains their first occurrence."""
    entries = _EXTENSION_CODEC.read(packets)
    order = np.lexsort([entries["shard"], entries["doc_id"], entries["fingerprint"]])
    is_first_occurrence = np.empty(len(order), bool)
    is_first_occurrence[order] = differs_from_previous(entries["fingerprint"][order])
    return _REPEAT_CODEC.answer(
        entries | {"holds_source": is_first_occurrence},
        entries["recurs"] | ~is_first_occurrence,
    )


def _remove_repeated_spans(
    docs: pa.Table, packets: pa.Table, min_words: int
) -> pa.Table:
    docs = _sort_docs(docs)
    words = WordBatch(docs["text"])
    repeats = _REPEAT_CODEC.read(packets)
    match_indices = index_in(
        rolling_hash(words.hashes(), min_words), repeats["fingerprint"]
    )
    starts = np.flatnonzero((match_indices >= 0) & words.starts_window(min_words))
    repeat_indices, first_indices = np.unique(match_indices[starts], return_index=True)
    starts = np.delete(starts, first_indices[repeats["holds_source"][repeat_indices]])

    doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
    is_span_start = differs_from_previous(doc_indices) | (
        np.diff(starts, prepend=0) > min_words
    )
    doc_indices = doc_indices[is_span_start]
    span_starts = starts[is_span_start]
    span_ends = starts[np.roll(is_span_start, -1)] + min_words
    spans = pa.StructArray.from_arrays(
        [
            span_starts - words.offsets[doc_indices],
            span_ends - words.offsets[doc_indices],
        ],
        ["start", "end"],
    )
    span_counts = np.bincount(doc_indices, minlength=len(docs))

    def sum_per_doc(span_lengths: np.ndarray) -> np.ndarray:
        return np.diff(counts_to_offsets(span_lengths)[counts_to_offsets(span_counts)])

    # Remove each span together with its trailing whitespace.
    start_bytes = words.starts[span_starts]
    end_bytes = np.minimum(
        np.append(words.starts, len(words.data))[span_ends],
        words.text_offsets[doc_indices + 1],
    )
    remaining_data = words.data[
        ~range_coverage_mask(start_bytes, end_bytes, len(words.data))
    ]
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "text": pack_binary(
                remaining_data,
                np.diff(words.text_offsets) - sum_per_doc(end_bytes - start_bytes),
            ).view(pa.string()),
            "n_words": words.counts,
            "n_removed": sum_per_doc(span_ends - span_starts),
            "repeats": to_list_array(spans, span_counts),
        }
    )


def _sort_docs(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
