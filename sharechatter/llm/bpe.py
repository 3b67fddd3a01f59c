"""Byte-pair encoding and decoding in batched merge rounds, matching the output of the tokenizers library.

The distinct words of a batch are stored in one flat symbol array. Each round merges every occurrence of each word's
lowest-ranked pair, recomputes ranks only for pairs adjacent to a merge, and removes finished words from the array.
No shuffle is required. Token ids are returned as little-endian unsigned integers in one byte string per document,
which is the format used by token files.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sharechatter.llm.arrays import (
    differs_from_previous,
    map_batches,
    counts_to_offsets,
    pack_binary,
    concat_ranges,
    counts_to_row_indices,
    to_list_array,
    unpack_binary,
)
from sharechatter.llm.vocabulary import NO_MERGE, Vocabulary


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_bytes: int = 4,
    with_decoded: bool = False,
) -> DataFrame:
    """Encode each row's full ``text``, returning ``doc_id``, ``n_tokens`` and ``ids`` (``id_bytes`` bytes per id).

    Special tokens in the text are recognised, but none are added. ``with_decoded`` also returns the ``decoded``
    text in the same pass. Null text is treated as empty; null ids and duplicate rows pass through.
    """
    if len(vocabulary.tokens) > 256**id_bytes:
        raise ValueError(f"The ids of this vocabulary do not fit in {id_bytes} bytes.")

    def encode_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        ids, counts = encode_texts(batch["text"], vocabulary)
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": counts,
            "ids": pack_binary(ids.astype(f"<u{id_bytes}"), counts),
        }
        return (
            columns | {"decoded": decode_ids(ids, counts, vocabulary)}
            if with_decoded
            else columns
        )

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded string" if with_decoded else ""
    )
    return map_batches(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"),
        encode_batch,
        schema,
        sized_by="text",
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary, id_bytes: int = 4) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, returning ``doc_id`` and ``text``.

    Null ``ids`` decode to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {
            "doc_id": batch["doc_id"],
            "text": decode_ids(
                *unpack_binary(batch["ids"], f"<u{id_bytes}"), vocabulary
            ),
        }

    rows = encoded.selectExpr("bigint(doc_id) AS doc_id", "ids")
    return map_batches(rows, decode_batch, "doc_id long, text string", sized_by="ids")


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a batch of texts, returning the flat token ids and the token count of each text."""
    words, special_ids, text_offsets = [], [], [0]
    for text in texts.to_pylist():
        for position, segment in enumerate(vocabulary.segments(text or "")):
            if position % 2:
                words.append(None)
                special_ids.append(vocabulary.special_ids[segment])
            else:
                words += vocabulary.words(segment)
        text_offsets.append(len(words))

    dict_array = pa.array(words, pa.large_string()).dictionary_encode()
    ids, counts = _apply_merges(
        *unpack_binary(dict_array.dictionary, np.uint8), vocabulary
    )

    # Append each special token as an extra dictionary entry with a single id.
    dict_indices = dict_array.indices.fill_null(-1).to_numpy().copy()
    dict_indices[dict_indices < 0] = len(counts) + np.arange(len(special_ids))
    ids = np.append(ids, np.array(special_ids, np.int64))
    counts = np.append(counts, np.ones(len(special_ids), np.int64))
    return ids[
        concat_ranges(counts_to_offsets(counts)[dict_indices], counts[dict_indices])
    ], np.diff(counts_to_offsets(counts[dict_indices])[text_offsets])


def decode_ids(ids: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary) -> pa.Array:
    """Decode a batch of token ids into one text per row."""
    tokens = vocabulary.tokens.take(pa.array(ids, mask=ids >= len(vocabulary.tokens)))
    if tokens.null_count:
        counts = np.bincount(
            counts_to_row_indices(counts)[np.asarray(tokens.is_valid())],
            minlength=len(counts),
        )
    joined = pc.binary_join(
        to_list_array(tokens.drop_null(), counts), vocabulary.separator
    )
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


def _apply_merges(
    word_bytes: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to non-empty words until no mergeable pair remains; return token ids and per-word counts."""
    word_indices = counts_to_row_indices(lengths)
    last_positions = counts_to_offsets(lengths)[1:] - 1
    symbols = vocabulary.inner_symbols[word_bytes]
    symbols[last_positions] = vocabulary.final_symbols[word_bytes[last_positions]]
    # ranks[i] is the merge rank of the pair (symbols[i], symbols[i + 1]).
    ranks = vocabulary.ranks(symbols, np.roll(symbols, -1))
    ranks[last_positions] = NO_MERGE
    byte_offsets = np.arange(len(word_bytes))
    result = np.full(len(word_bytes), -1)

    while len(symbols):
        word_starts = np.flatnonzero(differs_from_previous(word_indices))
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, word_starts),
            np.diff(word_starts, append=len(word_indices)),
        )
        is_active = min_ranks != NO_MERGE
        finished = np.flatnonzero(~is_active)
        result[byte_offsets[finished]] = symbols[finished]

        merge_positions = _drop_overlapping_pairs(
            np.flatnonzero(is_active & (ranks == min_ranks))
        )
        symbols[merge_positions] = vocabulary.merged[ranks[merge_positions]]
        is_active[merge_positions + 1] = False
        active = np.flatnonzero(is_active)
        symbols = symbols[active]
        word_indices = word_indices[active]
        ranks = ranks[active]
        byte_offsets = byte_offsets[active]

        merged = np.searchsorted(active, merge_positions)
        ranks[merged] = NO_MERGE
        stale = np.concatenate([merged - 1, merged])
        stale = stale[(stale >= 0) & (stale < len(word_indices) - 1)]
        stale = stale[word_indices[stale] == word_indices[stale + 1]]
        ranks[stale] = vocabulary.ranks(symbols[stale], symbols[stale + 1])

    return result[result >= 0], np.diff(
        counts_to_offsets(result >= 0)[counts_to_offsets(lengths)]
    )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of consecutive positions (as in ``aaaa``), starting from the left."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_start) & 1 == 0]
