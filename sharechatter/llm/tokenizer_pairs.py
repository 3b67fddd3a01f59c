"""Encode texts with two tokenizers and align the results at shared token boundaries.

Tokenizer A is a byte-level BPE from the tokenizers library, and B is a SentencePiece model. In neither can a token
extend from a word into the following space or newline. Texts are therefore split into chunks at those positions, and
each distinct chunk is encoded and aligned once; a text's tokens are exactly the concatenation of its chunks' tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sharechatter.llm.arrays import (
    from_list_array,
    counts_to_offsets,
    pack_binary,
    to_list_array,
    unpack_binary,
)
from sharechatter.llm.vocabulary import Vocabulary

# A linked pair of ids is packed into one integer: the B id in this many low bits, and the A id above them.
ID_BITS = 21

# SentencePiece's marker for a space.
_SPACE_MARK = "▁"

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = [0xC2, 0xE1, 0xE2, 0xE3]

_CACHE_BYTES = 32 << 20
_CHUNKS_PER_CALL = 2_048


class Alignment(NamedTuple):
    """Per-text token counts, group counts and serialized ``groups`` for a batch, plus the flattened ``links``.

    Groups are formatted as ``a1,a2|b1;a3|b2,b3``. A group's link is the pair of its last A token and last B token.
    """

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: pa.Array
    links: np.ndarray


class TokenizerPair:
    """Both tokenizers' file contents, loaded once so they are serialized with tasks, and the bytes of every token."""

    def __init__(self, byte_level_path: str, sentencepiece_path: str):
        self.a_config = Path(byte_level_path).read_text("utf-8")
        self.b_model = Path(sentencepiece_path).read_bytes()
        config = json.loads(self.a_config)
        model = SentencePieceProcessor(model_proto=self.b_model)
        pieces = [
            model.id_to_piece(piece_id) for piece_id in range(model.get_piece_size())
        ]
        self.a_tokens = Vocabulary(byte_level_path).tokens
        self.b_tokens = pa.array(
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(piece_id)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for piece_id, piece in enumerate(pieces)
        )

        has_non_special_added_tokens = not all(
            token["special"] for token in config["added_tokens"]
        )
        if (
            config["normalizer"]
            or config["pre_tokenizer"]["type"] != "ByteLevel"
            or has_non_special_added_tokens
        ):
            raise ValueError(
                "Tokenizer A must be byte-level, split in the default way, and not normalise."
            )
        probe = " A  ﬁ\n"
        preserves_text = model.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARK)
        if not preserves_text or any(
            "\n" in piece or _SPACE_MARK in piece.lstrip(_SPACE_MARK)
            for piece in pieces
        ):
            raise ValueError(
                "Tokenizer B must add a space, change nothing else, and have no piece that spans words."
            )
        if max(len(self.a_tokens), len(self.b_tokens)) >> ID_BITS:
            raise ValueError(f"Token ids must fit in {ID_BITS} bits.")


class Aligner:
    """Per-task tokenizer instances with a size-bounded cache of the first chunks seen (no eviction)."""

    def __init__(self, pair: TokenizerPair):
        # Disable tokenizer parallelism because each task runs on a single core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._pair = pair
        self._a = Tokenizer.from_str(pair.a_config)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._b = SentencePieceProcessor(model_proto=pair.b_model)
        self._cache = self._aligned_chunks(pa.array([], pa.binary()))

    def align(self, texts: pa.Array) -> Alignment:
        """Align each text with a space prepended. Texts that are null, empty or fail to round-trip get no tokens."""
        data, sizes = unpack_binary(texts, np.uint8)
        chunks, counts = _split_into_chunks(
            np.insert(data, counts_to_offsets(sizes)[:-1][sizes > 0], 0x20),
            sizes + (sizes > 0),
        )
        dict_encoded = chunks.dictionary_encode()
        alignments, indices = (
            self._looked_up(dict_encoded.dictionary),
            dict_encoded.indices.to_numpy(),
        )

        is_lossless = (
            _segment_sums(~np.asarray(alignments["is_faithful"])[indices], counts) == 0
        )
        indices, counts = indices[np.repeat(is_lossless, counts)], counts * is_lossless
        links, n_links = from_list_array(alignments["links"].take(indices))
        n_a, n_b = (
            _segment_sums(np.asarray(alignments[name])[indices], counts)
            for name in ("n_a", "n_b")
        )
        groups = pc.binary_join(
            to_list_array(alignments["groups"].take(indices), counts), ";"
        )
        return Alignment(n_a, n_b, _segment_sums(n_links, counts), groups, links)

    def _looked_up(self, chunks: pa.Array) -> pa.RecordBatch:
        chunk_indices = (
            pc.index_in(self._cache["chunk"], value_set=chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices[chunk_indices >= 0]] = np.flatnonzero(
            chunk_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._cache) + np.arange(len(cache_misses))
        updated_cache = pa.concat_batches(
            [self._cache, self._aligned_chunks(chunks.take(cache_misses))]
        )
        if updated_cache.nbytes <= _CACHE_BYTES:
            self._cache = updated_cache
        return updated_cache.take(cache_indices)

    def _aligned_chunks(self, chunks: pa.Array) -> pa.RecordBatch:
        texts = chunks.cast(pa.string()).to_pylist()
        vocabs = (self._pair.a_tokens, self._pair.b_tokens)
        encodings = _encode_in_batches(self._a_ids, texts), _encode_in_batches(
            self._b_ids, texts
        )
        is_lossless = np.ones(len(chunks), bool)
        for vocab, (ids, counts) in zip(vocabs, encodings, strict=True):
            is_lossless &= np.asarray(
                pc.equal(
                    pc.binary_join(to_list_array(vocab.take(ids), counts), b""), chunks
                ),
                bool,
            )

        (a_ids, n_a), (b_ids, n_b) = (
            (ids[np.repeat(is_lossless, n)], n * is_lossless) for ids, n in encodings
        )
        a_ends, b_ends = (
            np.cumsum(pc.binary_length(vocab).take(ids).to_numpy(), dtype=np.int64)
            for vocab, ids in zip(vocabs, (a_ids, b_ids), strict=True)
        )
        _, last_a, last_b = np.intersect1d(
            a_ends, b_ends, assume_unique=True, return_indices=True
        )
        n_groups = np.diff(np.searchsorted(last_a, counts_to_offsets(n_a)))
        groups = pc.binary_join_element_wise(
            _format_id_groups(a_ids, last_a), _format_id_groups(b_ids, last_b), "|"
        )
        return pa.record_batch(
            {
                "chunk": chunks,
                "is_faithful": is_lossless,
                "n_a": n_a.astype(np.int32),
                "n_b": n_b.astype(np.int32),
                "links": to_list_array(
                    a_ids[last_a] << ID_BITS | b_ids[last_b], n_groups
                ),
                "groups": pc.binary_join(to_list_array(groups, n_groups), ";"),
            }
        )

    def _a_ids(self, chunks: Iterable[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._a.encode_batch_fast(
                list(chunks), add_special_tokens=False
            )
        ]

    def _b_ids(self, chunks: Iterable[str]) -> list[list[int]]:
        """Encode chunks with tokenizer B, using a temporary leading newline to isolate its dummy prefix space."""
        prefix_len = len(self._b.encode("\n"))
        return [
            ids[prefix_len:]
            for ids in self._b.encode([f"\n{chunk}" for chunk in chunks], num_threads=1)
        ]


def _split_into_chunks(
    data: np.ndarray, sizes: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before a space or newline that follows a word, and after a single newline between words."""
    is_lead_byte = np.isin(data, _WIDE_SPACE_LEADS, kind="table")
    in_word = (data > 0x20) & ~(
        is_lead_byte | np.roll(is_lead_byte, 1) | np.roll(is_lead_byte, 2)
    )
    is_newline = data == 0x0A
    after_word = np.roll(in_word, 1)
    is_boundary = np.append(
        after_word & (is_newline | (data == 0x20))
        | in_word & np.roll(after_word & is_newline, 1),
        True,
    )
    is_boundary[counts_to_offsets(sizes)] = True
    starts = np.flatnonzero(is_boundary)
    return pack_binary(data, np.diff(starts)), np.diff(
        np.searchsorted(starts, counts_to_offsets(sizes))
    )


def _encode_in_batches(
    encode: Callable[[Iterable[str]], list[list[int]]], texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids = chain.from_iterable(map(encode, batched(texts, _CHUNKS_PER_CALL)))
    return from_list_array(pa.array(ids, pa.list_(pa.int64())))


def _format_id_groups(ids: np.ndarray, last_indices: np.ndarray) -> pa.Array:
    return pc.binary_join(
        to_list_array(
            pa.array(ids).cast(pa.string()), np.diff(last_indices, prepend=-1)
        ),
        ",",
    )


def _segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.diff(counts_to_offsets(values)[counts_to_offsets(counts)])
