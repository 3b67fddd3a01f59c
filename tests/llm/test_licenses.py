"""Test the license scan against a brute-force comparison of every block with every notice."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from functools import cache

import pyarrow.parquet as pq
import pytest

from sharechatter import scratch
from sharechatter.llm import queries
from sharechatter.llm.license_texts import NOTICES, PHRASES
from sharechatter.llm.licenses import find_license_texts, scan_licenses
from tests.llm.corpus import make_df
from tests.support import collect_sorted_rows


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_candidate_matches(text, notices=NOTICES, threshold="0.9", block_words=64):
    words = split_words(text)
    templates = [
        (label, notice, set(split_words(notice)))
        for label in notices
        for notice in notices[label]
    ]
    for start in range(0, len(words), block_words // 2):
        block = set(words[start : start + block_words])
        for label, notice, notice_words in templates:
            if Fraction(len(notice_words & block), len(notice_words)) >= Fraction(
                threshold
            ):
                yield label, notice, start, len(notice_words & block) / len(
                    notice_words
                )


def compute_ordered_containment(notice, block):
    """Return the largest fraction of notice words found in order in the block, with at most three extra words per gap."""
    pairs = [
        (block_pos, notice_pos)
        for block_pos, word in enumerate(block)
        for notice_pos, notice_word in enumerate(notice)
        if word == notice_word
    ]

    @cache
    def longest_match_from(block_pos, notice_pos):
        next_pairs = (
            pair
            for pair in pairs
            if pair[0] > block_pos
            and pair[1] > notice_pos
            and pair[0] - pair[1] <= block_pos - notice_pos + 3
        )
        return 1 + max((longest_match_from(*pair) for pair in next_pairs), default=0)

    return Fraction(max(longest_match_from(*pair) for pair in pairs), len(notice))


def find_verified_matches(text, notices=NOTICES, threshold="0.9", block_words=64):
    words = split_words(text)
    for label, notice, start, containment in find_candidate_matches(
        text, notices, threshold, block_words
    ):
        if compute_ordered_containment(
            split_words(notice), words[start : start + block_words]
        ) >= Fraction(threshold):
            yield label, notice, start, containment


def verdict_of(doc_id, text):
    words = split_words(text)
    matches = list(find_verified_matches(text))
    phrase_matches = [
        (position, label)
        for phrase, label in PHRASES.items()
        for position in range(len(words))
        if words[position : position + len(phrase.split())] == phrase.split()
    ]
    positions = [position for position, _ in phrase_matches]
    labels = {label for _, label in phrase_matches}
    position_bounds = min(positions, default=None), max(positions, default=None)
    joined_labels = ",".join(sorted(labels)), ",".join(
        sorted(labels | {match[0] for match in matches})
    )
    return (
        doc_id,
        len(words),
        len(phrase_matches),
        *position_bounds,
        *joined_labels,
        max([float(bool(phrase_matches)), *(match[3] for match in matches)]),
    )


@pytest.mark.parametrize("threshold", ["0.3", "0.7", "1"])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(1)
    vocabulary = [f"w{rank}" for rank in range(1, 30)]

    def generate_text(length):
        return " ".join(
            rng.choices(vocabulary, [1 / rank for rank in range(1, 30)], k=length)
        )

    notices = {
        f"label{size}": [generate_text(size), " ".join(vocabulary[size : 2 * size])]
        for size in (1, 3, 6, 10)
    }
    docs = [(doc_id, generate_text(rng.randrange(80))) for doc_id in range(120)]
    expected = [
        (doc_id, *match)
        for doc_id, text in docs
        for match in find_candidate_matches(text, notices, threshold, 20)
    ]
    scan = scan_licenses(
        make_df(spark, docs), notices, {}, float(threshold), block_words=20
    )
    assert collect_sorted_rows(scan.matches.drop("key")) == sorted(expected)
    expected_verified = {
        (doc_id, *match[:2])
        for doc_id, text in docs
        for match in find_verified_matches(text, notices, threshold, 20)
    }
    assert (
        set(collect_sorted_rows(scan.sightings, "doc_id", "label", "notice"))
        == expected_verified
    )


def test_unrelated_words_near_notice_do_not_cause_false_positives(spark):
    texts = [
        f"{'Wort ' * 40}mit Licensed under the Apache License, Version 2.0. Mit Dank.",
        "Licensed under CC BY-NC 4.0. Made in Fargo, ND.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY-NC-SA",
        "The license was released by MIT under pressure.",
    ]
    scan = scan_licenses(make_df(spark, list(enumerate(texts))))
    assert {(0, "mit"), (1, "cc-by-nd"), (4, "mit")} < set(
        collect_sorted_rows(scan.matches, "doc_id", "label")
    )
    assert collect_sorted_rows(
        scan.sightings, "doc_id", "label", "first_word", "last_word"
    ) == [
        (0, "apache", 41, 48),
        (1, "cc-by-nc", 0, 4),
        (2, "cc-by", 3, 12),
        (3, "cc-by-nc", 0, 4),
        (3, "cc-by-sa", 0, 5),
    ]


def test_drops_documents_with_disallowed_licenses(spark):
    disallowed_rows = [
        (None, "All rights reserved."),
        *[(1, "Licensed under CC BY-NC. Released under the MIT License.")] * 2,
    ]
    allowed_rows = [
        (None, None),
        (1, "Released under the MIT License."),
        (2, ""),
        (3, "plain"),
        (3, "plain"),
    ]
    docs_df = make_df(spark, disallowed_rows + allowed_rows)
    scan = scan_licenses(docs_df)
    assert collect_sorted_rows(
        scan.drop_labelled(docs_df, {"reserved", "cc-by-nc"})
    ) == collect_sorted_rows(make_df(spark, allowed_rows))
    assert scan.drop_labelled(docs_df, []).count() == len(
        disallowed_rows + allowed_rows
    )


def test_detects_wrapped_and_reworded_notice_but_ignores_license_mentions(spark):
    reworded = (
        NOTICES["bsd"][0].replace("permitted", "allowed").replace(" ", "\n * ").upper()
    )
    docs = [
        (1, f"{'filler ' * 50}{reworded}"),
        (2, "She was released under the terms of a driving license."),
    ]
    assert collect_sorted_rows(
        scan_licenses(make_df(spark, docs)).verdicts(), "labels", "score"
    ) == [("", 0.0), ("bsd", 18 / 19)]


def test_handles_edge_case_rows(spark):
    docs = [
        (None, "CC-BY"),
        (None, "Released under the MIT License"),
        (1, None),
        (2, ""),
        (3, "cc"),
        (3, "cc x by"),
    ]
    docs += [(4, "cc cc_by by ALL\nrights…reserved all`rights{reserved")] * 2 + [
        (5, "Ćc by Licensed under CC BY-ÑC")
    ]
    docs += [(6, "the of and " * 100_000 + "GNU Lesser General Public License")]
    assert collect_sorted_rows(scan_licenses(make_df(spark, docs)).verdicts()) == [
        verdict_of(*doc) for doc in docs
    ]


def test_query_matches_brute_force_without_python_udfs(spark, sample_dir, monkeypatch):
    plans, original_write = [], scratch.write_measured

    def record_plan_and_write(df, path, **metrics):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df, path, **metrics)

    monkeypatch.setattr(scratch, "write_measured", record_plan_and_write)
    results = collect_sorted_rows(
        scratch.stage(queries.license_labels(spark, sample_dir)).rows
    )
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    assert results == sorted(map(verdict_of, table["doc_id"], table["text"]))
    assert any(base_labels != labels for *_, base_labels, labels, _ in results)
    assert not re.search("Python|Arrow|Pandas|RDD|NestedLoop|Cartesian", "".join(plans))
    assert "".join(plans).count("documents.parquet") == 1


def test_coverage_distinguishes_full_license_from_excerpt_and_similar_license(spark):
    # Two synthetic licenses with four passages each; they share the first two passages.
    shared_words = [f"shared{position}" for position in range(64)]
    own_words, other_words = (
        [f"{name}{position}" for position in range(50)] for name in ("own", "other")
    )
    full_license = shared_words + own_words
    texts = [
        ["filler"] * 100
        + full_license[:5]
        + ["changed"]
        + full_license[6:]
        + ["filler"] * 200,
        own_words + ["filler"] * 77 + shared_words,
        full_license[64:96],
        full_license[-18:],
    ]
    docs = [
        *enumerate("\n * ".join(words).upper() for words in texts),
        (8, None),
        (9, ""),
    ]
    docs += [(None, " ".join(shared_words))] * 2
    matches_df = find_license_texts(
        make_df(spark, docs),
        {"own": " ".join(full_license), "other": " ".join(shared_words + other_words)},
    )
    assert collect_sorted_rows(matches_df) == [
        *[(None, "other", 0.5, 0, 64)] * 2,
        *[(None, "own", 0.5, 0, 64)] * 2,
        (0, "other", 0.5, 96, 192),
        (0, "own", 1.0, 96, 224),
        (1, "other", 0.5, 96, 191),
        (1, "own", 1.0, 0, 191),
        (2, "own", 0.25, 0, 32),
    ]


def test_handles_empty_input(spark):
    assert (
        find_license_texts(make_df(spark, []), {"short": "a short license"}).collect()
        == []
    )
    assert scan_licenses(make_df(spark, [])).verdicts().collect() == []


@pytest.mark.parametrize(
    "options", [{"threshold": 0}, {"block_words": 8}, {"notices": {"none": ["--"]}}]
)
def test_rejects_options_that_could_miss_notices(spark, options):
    with pytest.raises(ValueError, match="threshold|notice"):
        scan_licenses(make_df(spark, []), **options)
