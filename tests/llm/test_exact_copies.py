from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from sharechatter.llm.exact_copies import (
    split_into_chunks,
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from tests.llm.corpus import make_df, generate_words, split_words
from tests.support import collect_sorted_rows


def deduplicate_brute_force(docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups["".join(split_words(text))].append((-len(text or ""), doc_id))
    return sorted(
        (
            doc_id,
            min(members)[1],
            len(members),
            doc_id == min(members)[1],
            sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, members in groups.items()
        for _, doc_id in members
    )


@pytest.mark.parametrize("fingerprint_bits", [64, 1])
def test_groups_match_brute_force_despite_fingerprint_collisions(
    spark, fingerprint_bits
):
    rng = random.Random(1)
    word_lists = [
        generate_words(rng, length) for length in (1, 1, 2, 50, 400, 3_000, 40_000)
    ]
    word_lists += [
        [*word_lists[-1][:-1], "other"],
        word_lists[-2][1_500:] + word_lists[-2][:1_500],
        ["a"] * 9_000,
        ["a"] * 9_001,
    ]
    texts = [
        rng.choice([" ", "\n", " \t", ""]).join(words)
        for words in word_lists
        for _ in range(3)
    ]
    docs = list(
        enumerate(
            [*texts, None, "", " \r\x0b", "\u00a0", "😀 x", "😀x", "A", "a", "\x00"]
        )
    )
    assert collect_sorted_rows(
        find_exact_duplicate_groups(make_df(spark, docs), fingerprint_bits)
    ) == deduplicate_brute_force(docs)


@pytest.mark.parametrize(
    "letters", ["abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшщыэюя"]
)
def test_insertion_changes_only_adjacent_chunks(spark, letters):
    text = "".join(random.Random(2).choices(letters, k=50_000))
    chunks_df = make_df(spark, [(1, text), (2, "x" + text)]).select(
        "doc_id", split_into_chunks(col("text")).alias("chunks")
    )
    (_, before), (_, after) = collect_sorted_rows(chunks_df)
    assert "".join(before).encode("latin-1").decode() == text
    assert len(before) > 30
    assert len(set(before) - set(after)) <= 2


def test_handles_null_ids_and_duplicate_rows(spark):
    docs_df = make_df(
        spark,
        [
            (None, "a b"),
            (4, "a b"),
            (4, "a b"),
            (4, "c"),
            (None, "d"),
            (5, None),
            (5, ""),
        ],
    )
    assert collect_sorted_rows(
        find_exact_duplicate_groups(docs_df), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, None, 1, True),
        (None, 4, 3, False),
        (4, 4, 1, True),
        (4, 4, 3, False),
        (4, 4, 3, True),
        (5, 5, 2, False),
        (5, 5, 2, True),
    ]
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(
        deduplicated_df.fillna({"text": ""}), "doc_id", "text"
    ) == [(None, "d"), (4, "a b"), (4, "c"), (5, "")]


def test_handles_empty_input(spark):
    assert find_exact_duplicate_groups(make_df(spark, [])).collect() == []
