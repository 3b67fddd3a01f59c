"""Tests for token alignment, checked against encoding each full text with both reference libraries."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sharechatter.llm import queries, tokenizer_pairs
from sharechatter.llm.alignment import align_tokens, build_link_index
from sharechatter.llm.bitmaps import SLOTS, Bitmaps
from sharechatter.llm.tokenizer_pairs import Aligner, TokenizerPair
from tests.llm.corpus import make_df, generate_words
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x00\x1c\x85\xa0   　▁",
    "  ",
    "\n\n",
    *"a1.'é€あ漢🚀",
    "'s",
    "word",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<s>", "<unk>", "<0x0A>"]


@pytest.fixture(scope="module")
def pair():
    return queries.load_tokenizer_pair()


@pytest.fixture(scope="module")
def aligner(pair):
    return Aligner(pair)


@pytest.fixture(scope="module")
def groups_of():
    """Return a function that computes the alignment groups of a text as pairs of token ID lists."""
    tokenizer_a = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer_b = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    tokenizer_a.encode_special_tokens = True

    def decode_piece(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def compute_groups(text):
        b_ids = tokenizer_b.encode(text or "")
        if not text or b"".join(map(decode_piece, b_ids)) != f" {text}".encode():
            return []
        encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        # A byte-level vocabulary represents each byte as one character.
        a_ids_by_end = dict(
            zip(accumulate(map(len, encoded.tokens)), encoded.ids, strict=True)
        )
        b_ids_by_end = dict(
            zip(
                accumulate(len(decode_piece(token_id)) for token_id in b_ids),
                b_ids,
                strict=True,
            )
        )
        groups = [([], [])]
        for end in sorted(a_ids_by_end | b_ids_by_end):
            for ids, ids_by_end in zip(
                groups[-1], (a_ids_by_end, b_ids_by_end), strict=True
            ):
                ids += [ids_by_end[end]] if end in ids_by_end else []
            groups += [([], [])] * (end in a_ids_by_end and end in b_ids_by_end)
        return groups[:-1]

    return compute_groups


def serialize_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def align_brute_force(docs, groups_of):
    """Return the expected document rows and token pair rows."""
    aligned = [(doc_id, groups_of(text)) for doc_id, text in docs]
    links = [[(a[-1], b[-1]) for a, b in groups] for _, groups in aligned]
    counts = Counter()
    doc_frequencies = Counter()
    max_counts = Counter()
    for doc_links in links:
        counts.update(doc_links)
        doc_frequencies.update(set(doc_links))
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    rows = []
    for (doc_id, groups), doc_links in zip(aligned, links, strict=True):
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        scores = sum(counts[link] == max_counts[link[1]] for link in doc_links), sum(
            counts[link] for link in doc_links
        )
        rows.append(
            (
                doc_id,
                *token_counts,
                len(groups),
                serialize_groups(groups),
                len(doc_links),
                *scores,
            )
        )
    return rows, sorted(
        (*link, doc_frequencies[link], count, count == max_counts[link[1]])
        for link, count in counts.items()
    )


@given(st.lists(st.lists(st.sets(st.integers(0, SLOTS - 1)), min_size=1, max_size=3)))
def test_bitmaps_behave_like_sets(runs):
    sets = [members for run in runs for members in run]
    pairs = np.int64(
        [(index, slot) for index, slots in enumerate(sets) for slot in sorted(slots)]
    ).reshape(-1, 2)
    bitmaps = Bitmaps.from_arrow(Bitmaps.of_members(*pairs.T, len(sets)).to_arrow())
    assert np.array_equal(bitmaps.members(), pairs.T)
    assert bitmaps.popcounts().tolist() == list(map(len, sets))
    unions = bitmaps.or_merged(np.array(list(map(len, runs)), int))
    assert unions.popcounts().tolist() == [len(set().union(*run)) for run in runs]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
    )
)
def test_chunking_preserves_tokens(aligner, groups_of, texts):
    assert aligner.align(pa.array(texts, pa.string())).groups.to_pylist() == [
        serialize_groups(groups_of(text)) for text in texts
    ]


def test_full_cache_does_not_affect_results(pair, groups_of, monkeypatch):
    monkeypatch.setattr(tokenizer_pairs, "_CACHE_BYTES", 3_000)
    aligner, rng = Aligner(pair), random.Random(1)
    for text in (" ".join(generate_words(rng, 20, 100)) for _ in range(10)):
        assert aligner.align(pa.array([text])).groups.to_pylist() == [
            serialize_groups(groups_of(text))
        ]


@pytest.mark.parametrize("block_links", [500, 10**9])
def test_edge_cases_match_brute_force_for_any_block_size(
    spark, pair, groups_of, block_links
):
    rng = random.Random(2)
    docs = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, " "),
        (4, "twice"),
        (4, "twice"),
        (5, "a ▁ is lost"),
    ]
    docs += [(6, "long " * 70_000), (7, "x" * 5_000), (8, "<|endoftext|>")]
    docs += [
        (doc_id, " ".join(generate_words(rng, 3, 50)))
        for doc_id in range(9, SLOTS + 600)
    ]
    index = build_link_index(
        make_df(spark, docs).coalesce(1), pair, block_links=block_links
    )
    expected_docs, expected_pairs = align_brute_force(docs, groups_of)
    assert collect_sorted_rows(index.scored_documents()) == expected_docs
    assert collect_sorted_rows(index.pairs.rows) == expected_pairs


def test_index_finds_documents_by_pair_and_maps_vocabularies(spark, pair, groups_of):
    rng = random.Random(3)
    docs = [(None, "long " * 1_000), (1, None), (2, "twice long"), (2, "twice long")]
    docs += [
        (doc_id, "".join(rng.choices("aeinorst ", k=300))) for doc_id in range(3, 80)
    ]
    doc_link_counts = [
        (doc_id, Counter((a[-1], b[-1]) for a, b in groups_of(text)))
        for doc_id, text in docs
    ]
    totals = sum((links for _, links in doc_link_counts), Counter())
    lookup_pairs = {*sorted(totals)[::2], *doc_link_counts[0][1]}
    index = build_link_index(make_df(spark, docs), pair, block_links=500)

    lookup_df = make_df(
        spark, [*lookup_pairs, *lookup_pairs, (None, 1), (-1, -1)], "a_id int, b_id int"
    )
    expected = [
        (*link, doc_id, count)
        for doc_id, links in doc_link_counts
        for link, count in links.items()
        if link in lookup_pairs
    ]
    assert Counter(collect_sorted_rows(index.documents_linking(lookup_df))) == Counter(
        expected
    )

    def build_expected_mapping(b_id):
        a_counts = {
            a_id: count
            for (a_id, linked_b_id), count in sorted(totals.items())
            if linked_b_id == b_id
        }
        return (
            b_id,
            max(a_counts, key=a_counts.get),
            max(a_counts.values()) / sum(a_counts.values()),
        )

    assert collect_sorted_rows(index.vocabulary_map()) == [
        build_expected_mapping(b_id) for b_id in sorted({b_id for _, b_id in totals})
    ]


def test_query_matches_brute_force(spark, data_root, groups_of):
    table = pq.read_table(f"{data_root}/sf0.001/documents.parquet").to_pydict()
    rows, _ = align_brute_force(
        zip(table["doc_id"], table["text"], strict=True), groups_of
    )
    expected = [
        (*row[:4], *row[5:], row[4] and sha256(row[4].encode()).hexdigest())
        for row in rows
    ]
    assert collect_sorted_rows(
        queries.token_alignment(spark, f"{data_root}/sf0.001")
    ) == sorted(expected)


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_handles_input_without_tokens(spark, pair, docs):
    assert collect_sorted_rows(
        build_link_index(make_df(spark, docs), pair).scored_documents()
    ) == [(1, 0, 0, 0, "", 0, 0, 0)] * len(docs)


def test_rejects_tokenizer_that_does_not_support_chunking():
    paths = (
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in ("word_bpe_49k.json", "piece_bpe_32k.model")
    )
    with pytest.raises(ValueError, match="Tokenizer A"):
        TokenizerPair(*paths)


def test_link_positions_match_group_ends(spark, pair, groups_of):
    rng = random.Random(3)
    texts = [None, "", "▁", "antidisestablishmentarianism 2024 🚀 " * 2_000]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(20))) for _ in range(100)
    ]
    docs = [(None, "twice"), (None, "twice"), *enumerate(texts)]
    expected = []
    for doc_id, text in docs:
        groups, row = groups_of(text), [doc_id]
        for side in (0, 1):
            row.append([token for group in groups for token in group[side]])
            row.append(
                [end - 1 for end in accumulate(len(group[side]) for group in groups)]
            )
        expected.append(tuple(row))
    assert (
        collect_sorted_rows(align_tokens(make_df(spark, docs).coalesce(2), pair))
        == expected
    )
    assert collect_sorted_rows(
        align_tokens(make_df(spark, [(1, None)]).coalesce(1), pair)
    ) == [(1, [], [], [], [])]
    assert collect_sorted_rows(align_tokens(make_df(spark, []).coalesce(1), pair)) == []
