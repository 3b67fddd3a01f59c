from __future__ import annotations

import random

import pytest

from sharechatter.llm.repeats import remove_repeats
from tests.llm.corpus import (
    apply_random_edits,
    make_df,
    generate_words,
    remove_repeated_spans,
    split_words,
)
from tests.support import collect_sorted_rows


def assert_matches_brute_force(spark, docs, min_words, **options):
    result = remove_repeats(make_df(spark, docs), min_words, **options).collect()
    assert {
        row.doc_id: split_words(row.text) for row in result
    } == remove_repeated_spans(docs, min_words)
    word_counts = {doc_id: len(split_words(text)) for doc_id, text in docs}
    for row in result:
        assert (
            row.n_words
            == word_counts[row.doc_id]
            == row.n_removed + len(split_words(row.text))
        )
        assert row.n_removed == sum(span.end - span.start for span in row.repeats)


@pytest.mark.parametrize("min_words", [1, 2, 7, 20])
def test_random_overlaps_match_brute_force(spark, min_words):
    rng = random.Random(min_words)
    passages = [generate_words(rng, rng.randrange(5, 70)) for _ in range(12)]
    docs = []
    for doc_id in rng.sample(range(-200, 200), 150):
        parts = [
            apply_random_edits(rng, rng.choice(passages), rng.randrange(3))
            for _ in range(3)
        ]
        parts.append(generate_words(rng, rng.randrange(60), vocabulary=1))
        docs.append(
            (
                doc_id,
                "".join(
                    word + rng.choice([" ", "\n", " \t"])
                    for part in parts
                    for word in part
                ),
            )
        )
    assert_matches_brute_force(spark, docs, min_words, shard_bytes=4_000)


def test_default_min_words_threshold_applies_at_every_offset(spark):
    rng, docs = random.Random(1), []
    for length in (19, 20):
        for source_offset in range(11):
            passage = generate_words(rng, length)
            docs.append(
                (len(docs), " ".join(generate_words(rng, source_offset) + passage))
            )
            docs.append(
                (
                    len(docs),
                    " ".join(
                        generate_words(rng, 3)
                        + passage
                        + generate_words(rng, source_offset)
                    ),
                )
            )
    removed_counts = [
        count
        for _, count in collect_sorted_rows(
            remove_repeats(make_df(spark, docs)), "doc_id", "n_removed"
        )
    ]
    assert removed_counts == [0, 0] * 11 + [0, 20] * 11


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    docs = [
        (1, "a b c d e"),
        (2, " x\ta b  c d\ny\n\nb c d"),
        (3, "d e x"),
        (4, "a\u00a0b c d"),
    ]
    assert collect_sorted_rows(
        remove_repeats(make_df(spark, docs), 3), "doc_id", "text", "repeats"
    ) == [
        (1, "a b c d e", []),
        (2, " x\ty\n\n", [{"start": 1, "end": 5}, {"start": 6, "end": 9}]),
        (3, "d e x", []),
        (4, "a\u00a0b c d", []),
    ]


def test_handles_null_blank_and_very_long_texts(spark):
    words = generate_words(random.Random(2), 120_000)
    docs = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, " ".join(words + words[:25])),
        (5, " ".join(words[-30:])),
    ]
    assert_matches_brute_force(
        spark, [*docs, (6, "x" * 10**6), (7, "la " * 50_000)], 20
    )


def test_null_ids_sort_last_and_duplicate_rows_count_as_repeats(spark):
    docs = [(None, "a b c"), (7, "a b c"), (7, "a b c"), (None, None)]
    deduped_df = remove_repeats(make_df(spark, docs), 3)
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, ""),
        (None, ""),
        (7, ""),
        (7, "a b c"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_df(spark, [])).collect() == []
