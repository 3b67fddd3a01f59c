"""Align the tokens of two tokenizers and build an inverted bitmap index over the linked token id pairs.

An A token and a B token are linked when they end at the same byte offset. Each document gets a slot within a block,
and each block has one posting per id pair, which stores the pair's link counts as bit planes. Plane k is a compressed
bitmap of the documents whose link count has bit k set. The popcount of the OR of the planes is the pair's document
count, and the sum of their popcounts weighted by 2^k is its link count. The same postings also map each pair's
corpus-wide count back to its documents, so texts are encoded only once and links are never exploded into rows.

Of two linked tokens, one is always a suffix of the other. The number of distinct pairs is therefore bounded by
roughly the combined byte size of both vocabularies, regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from sharechatter.llm.arrays import (
    differs_from_previous,
    counts_to_offsets,
    concat_ranges,
    counts_to_row_indices,
    slice_by_bytes,
    to_list_array,
)
from sharechatter.llm.bitmaps import SLOT_BITS, SLOTS, Bitmaps
from sharechatter.llm.tokenizer_pairs import ID_BITS, Aligner, TokenizerPair
from sharechatter.operators.joins import lookup_join
from sharechatter.scratch import StagedResult, stage

LINKS_PER_BLOCK = 1 << 20

# A single pass emits both row types: document rows have a ``slot``, and posting rows have ``planes``.
_INDEX_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ("block", "slot", "doc_id", "n_a", "n_b", "n_groups"), pa.int64()
        ),
        "groups": pa.string(),
        **dict.fromkeys(("a_id", "b_id"), pa.int32()),
        "planes": pa.list_(pa.binary()),
    }
)
_POSTING_COLUMNS = ("a_id", "b_id", "planes")
_SCORE_COLUMNS = ("n_links", "n_best", "count_sum")
_ALIGNMENT_COLUMNS = ("a_ids", "a_links", "b_ids", "b_links")

# One posting can expand to a full block of documents, so limit how many are unpacked at once.
_POSTINGS_PER_UNPACK = 256


@dataclass(frozen=True)
class LinkIndex:
    """Inverted index holding the aligned ``documents``, their per-block ``postings``, and all linked ``pairs``.

    Each pair has an ``a_id``, a ``b_id``, ``documents`` and ``links`` counts, and ``is_best``, which is true if no
    other pair with the same B id has more links. The best pairs form the usual mapping between the vocabularies.
    """

    documents: DataFrame
    postings: DataFrame
    pairs: StagedResult

    def scored_documents(self) -> DataFrame:
        """Return every document with its ``n_links``, the ``n_best`` among them, and their pairs' ``count_sum``."""
        weights = self.pairs.rows.select("a_id", "b_id", "links", "is_best")
        weighted_postings = lookup_join(
            self.postings,
            weights,
            ["a_id", "b_id"],
            table_rows=self.pairs.count,
            spread_by=["block"],
        )
        partial_scores = weighted_postings.mapInArrow(
            _compute_partial_scores,
            ", ".join(f"{name} long" for name in ("block", "slot", *_SCORE_COLUMNS)),
        )
        scores = partial_scores.groupBy("block", "slot").agg(
            *(F.sum(name).alias(name) for name in _SCORE_COLUMNS)
        )
        return (
            self.documents.join(scores, ["block", "slot"], "left")
            .fillna(0, _SCORE_COLUMNS)
            .drop("block", "slot")
        )

    def vocabulary_map(self) -> DataFrame:
        """Map each linked ``b_id`` to its best ``a_id`` (the smallest on ties) and that pair's ``share`` of its links."""
        best_a_id = expr("min(a_id) FILTER (WHERE is_best) AS a_id")
        return self.pairs.rows.groupBy("b_id").agg(
            best_a_id, expr("max(links) / sum(links) AS share")
        )

    def documents_linking(self, pairs: DataFrame) -> DataFrame:
        """Look up ``pairs`` (``a_id``, ``b_id``), returning each with every matching ``doc_id`` and its ``links`` count.

        Only the matching postings are unpacked, and no text is read. Pairs are deduplicated, and those that are null
        or never linked produce no rows.
        """
        join_keys = ["a_id", "b_id"]
        query_pairs = stage(pairs.select(*join_keys).distinct())
        postings = lookup_join(
            self.postings,
            query_pairs.rows,
            join_keys,
            "left_semi",
            table_rows=query_pairs.count,
            spread_by=["block"],
        )
        members = postings.mapInArrow(
            _members, "block long, a_id int, b_id int, slot long, links long"
        )
        return members.join(self.documents, ["block", "slot"]).select(
            *join_keys, "doc_id", "links"
        )


def build_link_index(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    groups: Column | str = "groups",
    block_links: int = LINKS_PER_BLOCK,
) -> LinkIndex:
    """Encode each full ``text``, prefixed with a space, with both tokenizers and index the links.

    Each row becomes a document with its ``doc_id``, token counts ``n_a`` and ``n_b``, and ``n_groups``, the number of
    groups delimited by shared token boundaries. ``groups`` is serialised as ``a1,a2|b1;a3|b2,b3``. It is several times
    the size of the text, so pass an expression over that column to reduce storage.

    Special tokens are treated as plain text. A text that is null, empty, or does not round-trip through both
    tokenizers has no tokens and empty groups. Null ids and duplicate rows are indexed normally, and tied pairs are all
    marked best. A block is flushed at 2,048 documents or about ``block_links`` links; a longer text is never split.
    """
    index_partition = partial(
        _index_partition, tokenizers=tokenizers, block_links=block_links
    )
    indexed = _select_texts(docs).mapInArrow(
        index_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    index_rows = stage(
        indexed.select(
            *(groups if name == "groups" else name for name in _INDEX_SCHEMA.names)
        )
    ).rows

    postings = index_rows.where("a_id IS NOT NULL").select("block", *_POSTING_COLUMNS)
    partial_counts = postings.mapInArrow(
        _count_posting_bits, "a_id int, b_id int, documents long, links long"
    )
    totals = partial_counts.groupBy("a_id", "b_id").agg(
        F.sum("documents").alias("documents"), F.sum("links").alias("links")
    )
    pairs = totals.withColumn(
        "is_best", col("links") == F.max("links").over(Window.partitionBy("b_id"))
    )
    return LinkIndex(
        index_rows.where("slot IS NOT NULL").drop(*_POSTING_COLUMNS),
        postings,
        stage(pairs),
    )


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return each row's ``doc_id``, its ``a_ids`` and ``b_ids``, and the zero-based positions of the linked tokens.

    The tokens at ``a_links[i]`` and ``b_links[i]`` end on the same byte. At those positions both models have consumed
    the same text, so distillation can compare them. Texts are handled as in :func:`build_link_index`: those without
    tokens get empty lists, and null ids, duplicate rows and long texts are preserved. No shuffle is required.
    """

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(tokenizers)
        for batch in _split_batches(batches):
            aligned = aligner.align(batch["text"])
            groups = pc.split_pattern(
                aligned.groups.filter(aligned.n_groups > 0), ";"
            ).flatten()
            sides = pc.split_pattern(groups, "|")
            a_side, b_side = (
                _extract_side_tokens(pc.list_element(sides, side), aligned.n_groups)
                for side in (0, 1)
            )
            yield pa.record_batch(
                [batch["doc_id"], *a_side, *b_side], ["doc_id", *_ALIGNMENT_COLUMNS]
            )

    return _select_texts(docs).mapInArrow(
        align_partition,
        ", ".join(
            ["doc_id long", *(f"{name} array<int>" for name in _ALIGNMENT_COLUMNS)]
        ),
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "try_validate_utf8(text) AS text"
    )


def _extract_side_tokens(
    groups: pa.Array, n_groups: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Parse one tokenizer's side of the groups into per-document ids and the position of each group's last token."""
    ids = pc.split_pattern(groups, ",")
    group_offsets = counts_to_offsets(pc.list_value_length(ids).to_numpy())
    doc_offsets = group_offsets[counts_to_offsets(n_groups)]
    last_positions = (
        group_offsets[1:] - 1 - doc_offsets[counts_to_row_indices(n_groups)]
    )
    return to_list_array(
        ids.flatten().cast(pa.int32()), np.diff(doc_offsets)
    ), to_list_array(last_positions.astype(np.int32), n_groups)


def _index_partition(
    batches: Iterator[pa.RecordBatch], tokenizers: TokenizerPair, block_links: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's documents and postings. Writing them together keeps them consistent across task retries."""
    aligner = Aligner(tokenizers)
    block = TaskContext.get().partitionId() << 32
    link_buffer = []
    num_docs = 0
    for docs in _split_batches(batches):
        if num_docs + len(docs) > SLOTS or sum(map(len, link_buffer)) >= block_links:
            yield _build_postings(block, link_buffer)
            block, link_buffer, num_docs = block + 1, [], 0
        aligned = aligner.align(docs["text"])._asdict()
        link_buffer.append(
            aligned.pop("links") << SLOT_BITS
            | num_docs + counts_to_row_indices(aligned["n_groups"])
        )
        yield _build_index_batch(
            block,
            slot=num_docs + np.arange(len(docs)),
            doc_id=docs["doc_id"],
            **aligned,
        )
        num_docs += len(docs)
    if link_buffer:
        yield _build_postings(block, link_buffer)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            for start in range(row_slice.start, row_slice.stop, SLOTS // 4):
                yield batch[start : min(start + SLOTS // 4, row_slice.stop)]


def _build_postings(block: int, packed_links: list[np.ndarray]) -> pa.RecordBatch:
    """Build each pair's bit planes from integers that pack the pair (high bits) and document slot (low bits)."""
    pair_slots, link_counts = np.unique(
        np.concatenate(packed_links), return_counts=True
    )
    is_pair_start = differs_from_previous(pair_slots >> SLOT_BITS)
    pairs = pair_slots[is_pair_start] >> SLOT_BITS
    plane_counts = np.frexp(
        np.maximum.reduceat(link_counts, np.flatnonzero(is_pair_start))
    )[1]
    base_positions = (
        counts_to_offsets(plane_counts)[np.cumsum(is_pair_start) - 1] << SLOT_BITS
        | pair_slots & SLOTS - 1
    )
    plane_positions = [
        base_positions[link_counts >> bit & 1 == 1] + (bit << SLOT_BITS)
        for bit in range(plane_counts.max(initial=1))
    ]
    set_bits = np.sort(np.concatenate(plane_positions))
    planes = Bitmaps.of_members(
        set_bits >> SLOT_BITS, set_bits & SLOTS - 1, plane_counts.sum()
    )
    a_ids, b_ids = np.divmod(pairs, 1 << ID_BITS)
    return _build_index_batch(
        block,
        a_id=a_ids,
        b_id=b_ids,
        planes=to_list_array(planes.to_arrow(), plane_counts),
    )


def _build_index_batch(block: int, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    null_columns = {
        field.name: pa.nulls(num_rows, field.type) for field in _INDEX_SCHEMA
    }
    return pa.record_batch(
        null_columns | columns | {"block": np.full(num_rows, block)}
    ).cast(_INDEX_SCHEMA)


def _unpack_bit_planes(postings: pa.RecordBatch) -> tuple[Bitmaps, np.ndarray]:
    """Return the flattened bit planes of all postings and the number of planes per posting."""
    return (
        Bitmaps.from_arrow(postings["planes"].flatten()),
        pc.list_value_length(postings["planes"]).to_numpy(),
    )


def _count_posting_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        planes, plane_counts = _unpack_bit_planes(batch)
        link_counts = np.diff(
            counts_to_offsets(planes.popcounts() << concat_ranges(0, plane_counts))[
                counts_to_offsets(plane_counts)
            ]
        )
        doc_counts = planes.or_merged(plane_counts).popcounts()
        yield pa.record_batch(
            {
                "a_id": batch["a_id"],
                "b_id": batch["b_id"],
                "documents": doc_counts,
                "links": link_counts,
            }
        )


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each posting into one row per document, with the link count decoded from its bit planes."""
    for batch in batches:
        for start in range(0, len(batch), _POSTINGS_PER_UNPACK):
            postings = batch[start : start + _POSTINGS_PER_UNPACK]
            planes, plane_counts = _unpack_bit_planes(postings)
            plane_indices, slots = planes.members()
            posting_slots, inverse = np.unique(
                counts_to_row_indices(plane_counts)[plane_indices] << SLOT_BITS | slots,
                return_inverse=True,
            )
            link_counts = np.zeros(len(posting_slots), np.int64)
            np.add.at(
                link_counts,
                inverse,
                (1 << concat_ranges(0, plane_counts))[plane_indices],
            )
            members = postings.select(["block", "a_id", "b_id"]).take(
                posting_slots >> SLOT_BITS
            )
            yield members.append_column(
                "slot", pa.array(posting_slots & SLOTS - 1)
            ).append_column("links", pa.array(link_counts))


def _compute_partial_scores(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch of postings into partial per-document scores."""
    for batch in batches:
        for block in pc.unique(batch["block"]).to_pylist():
            postings = batch.filter(pc.equal(batch["block"], block))
            planes, plane_counts = _unpack_bit_planes(postings)
            (plane_indices, slots), posting_indices = (
                planes.members(),
                counts_to_row_indices(plane_counts),
            )
            link_weights = (
                1,
                np.asarray(postings["is_best"])[posting_indices],
                postings["links"].to_numpy()[posting_indices],
            )
            sums = np.zeros((len(_SCORE_COLUMNS), SLOTS), np.int64)
            for total, weight in zip(sums, link_weights, strict=True):
                np.add.at(
                    total,
                    slots,
                    (weight * (1 << concat_ranges(0, plane_counts)))[plane_indices],
                )
            linked_slots = np.flatnonzero(sums[0])
            columns = [
                np.full(len(linked_slots), block),
                linked_slots,
                *sums[:, linked_slots],
            ]
            yield pa.record_batch(columns, ["block", "slot", *_SCORE_COLUMNS])
