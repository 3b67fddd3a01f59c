"""Build word shingle sets for documents and compute each shingle's document frequency."""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sharechatter.llm.arrays import (
    differs_from_previous,
    index_in,
    counts_to_offsets,
    counts_to_row_indices,
    to_list_array,
)
from sharechatter.llm.shards import PacketCodec, Shards, to_bucket_keys, get_bucket_keys
from sharechatter.llm.words import WordBatch, combine_hashes, rolling_hash

_COUNT_CODEC = PacketCodec(key=np.uint32, holders=np.int32)

_SHINGLE_SET_SCHEMA = (
    "doc_id long, size long, digest binary, shared array<long>, holders array<int>"
)


def build_shingle_sets(
    docs: DataFrame, width: int, min_shared: Fraction, shard_bytes: int
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``size`` of its set of ``width``-word shingles, after ASCII lowercasing.

    ``shared`` lists the hashes of shingles that also occur in other documents, and ``holders`` their document
    frequencies. A hash collision may mark a unique shingle as shared, but a shared shingle is never missed.
    Identical sets have the same ``digest``. A row gets a null digest and empty lists if its id is null, its set
    is empty, or its fraction of shared shingles is below ``min_shared``.
    """
    shards = Shards(docs, shard_bytes)
    shingle_options = {"width": width, "buckets": shards.count}
    partial_counts = shards.apply(
        partial(_count_shard_shingles, **shingle_options), _COUNT_CODEC.schema
    )
    total_counts = shards.per_bucket(
        partial_counts, _merge_shingle_counts, _COUNT_CODEC.schema
    )
    return shards.apply_with(
        total_counts,
        partial(_build_shard_sets, min_shared=min_shared, **shingle_options),
        _SHINGLE_SET_SCHEMA,
    )


def _hash_shingles(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, and the number of shingles per text.

    A non-empty text with fewer than ``width`` words produces a single shingle.
    """
    words = WordBatch(pc.ascii_lower(texts))
    hashes = words.hashes()
    window_hashes = rolling_hash(hashes, width)
    is_shingle = words.starts_window(width)
    for length in range(1, width):
        text_starts = words.offsets[:-1][words.counts == length]
        text_hashes = np.full(len(text_starts), length, np.uint64)
        for position in range(length):
            text_hashes = combine_hashes(text_hashes, hashes[text_starts + position])
        window_hashes[text_starts], is_shingle[text_starts] = text_hashes, True

    shingles = window_hashes[is_shingle]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    for start, end in pairwise(counts_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    doc_indices = counts_to_row_indices(counts)
    is_distinct = differs_from_previous(shingles) | differs_from_previous(doc_indices)
    return shingles[is_distinct], np.bincount(
        doc_indices[is_distinct], minlength=len(counts)
    )


def _count_shard_shingles(docs: pa.Table, width: int, buckets: int) -> pa.Table:
    keys, doc_freqs = np.unique(
        to_bucket_keys(_hash_shingles(docs["text"], width)[0], buckets),
        return_counts=True,
    )
    return _COUNT_CODEC.write(
        docs["shard"][0].as_py(), keys >> 32, key=keys, holders=doc_freqs
    )


def _merge_shingle_counts(packets: pa.Table) -> pa.Table:
    entries = _COUNT_CODEC.read(packets)
    shingle_ids = pc.dictionary_encode(entries["key"]).indices.to_numpy()
    doc_freqs = np.minimum(
        np.bincount(shingle_ids, entries["holders"]), np.iinfo(np.int32).max
    )[shingle_ids]
    return _COUNT_CODEC.answer(entries | {"holders": doc_freqs}, doc_freqs > 1)


def _build_shard_sets(
    docs: pa.Table, packets: pa.Table, width: int, buckets: int, min_shared: Fraction
) -> pa.Table:
    shingles, sizes = _hash_shingles(docs["text"], width)
    total_counts = _COUNT_CODEC.read(packets)
    doc_indices = counts_to_row_indices(sizes)
    match_indices = index_in(
        to_bucket_keys(shingles, buckets), get_bucket_keys(total_counts)
    )
    shared_counts = np.bincount(doc_indices[match_indices >= 0], minlength=len(sizes))
    candidate_mask = (
        shared_counts * min_shared.denominator >= sizes * min_shared.numerator
    ) & (sizes > 0)
    candidate_mask &= docs["doc_id"].is_valid().to_numpy()
    shingle_mask = (match_indices >= 0) & candidate_mask[doc_indices]
    digests = [
        blake2b(shingles[start:end], digest_size=16).digest() if is_candidate else None
        for is_candidate, (start, end) in zip(
            candidate_mask, pairwise(counts_to_offsets(sizes)), strict=True
        )
    ]
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shared": to_list_array(
                shingles[shingle_mask].view(np.int64), shared_counts * candidate_mask
            ),
            "holders": to_list_array(
                total_counts["holders"][match_indices[shingle_mask]],
                shared_counts * candidate_mask,
            ),
        }
    )
