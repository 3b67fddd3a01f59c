from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sharechatter.llm import near_copies, partenum
from sharechatter.llm.near_copies import (
    count_near_copies,
    drop_near_duplicates,
    near_copy_groups,
)
from tests.llm.corpus import (
    apply_random_edits,
    make_df,
    compute_link_count_rows,
    compute_near_duplicate_rows,
    generate_words,
)
from tests.support import collect_sorted_rows


def generate_near_duplicate_docs(seed: int) -> list[tuple[int, str]]:
    """Generate chains of edited documents near the similarity threshold, of varied lengths, some with a shared prefix."""
    rng = random.Random(seed)
    boilerplate, texts = generate_words(rng, 30), []
    for length in (1, 3, 6, 8, 12, 20, 35, 60, 68, 130, 260):
        variants = [boilerplate * rng.randrange(2) + generate_words(rng, length)]
        for _ in range(20):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randrange(2 + length // 20)
                )
            )
        texts += variants
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts, -50)]


@pytest.mark.parametrize(("width", "threshold"), [(5, "0.75"), (2, "0.4")])
def test_connected_components_match_brute_force(spark, width, threshold):
    docs = generate_near_duplicate_docs(width)
    groups_df = near_copy_groups(
        make_df(spark, docs), width, float(threshold), shard_bytes=8_000
    )
    assert collect_sorted_rows(groups_df) == compute_near_duplicate_rows(
        docs, width, threshold
    )


def test_tiled_comparison_finds_all_links_without_signature_voting(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "_VOTING_SIGNATURES", 0)
    docs = generate_near_duplicate_docs(3)
    assert collect_sorted_rows(
        near_copy_groups(make_df(spark, docs), tile_shingles=400)
    ) == compute_near_duplicate_rows(docs)


@settings(max_examples=400, deadline=None)
@given(
    st.integers(1, 300),
    st.sampled_from(["0.3", "0.75", "0.9", "1"]),
    st.randoms(use_true_random=False),
)
def test_sets_at_threshold_share_signature_within_slack(
    intersection_size, threshold, rng
):
    min_similarity = Fraction(threshold)
    np_rng = np.random.default_rng(rng.getrandbits(32))
    universe = np_rng.integers(
        -(2**63), 2**63, int(intersection_size / min_similarity)
    ).tolist()
    split_index = rng.randint(intersection_size, len(universe))
    sets = [
        universe[:split_index],
        universe[:intersection_size] + universe[split_index:],
    ]
    doc_frequencies = Counter(sets[0] + sets[1]) + Counter(
        dict(zip(universe, np_rng.integers(0, 3, len(universe)).tolist()))
    )
    shared = [
        [element for element in members if doc_frequencies[element] > 1]
        for members in sets
    ]
    counts = pa.array(
        [[doc_frequencies[element] for element in members] for members in shared],
        pa.list_(pa.int32()),
    )
    batch = pa.record_batch(
        {
            "doc_id": [1, 2],
            "size": list(map(len, sets)),
            "shared": shared,
            "holders": counts,
        }
    )
    left, right = pa.table(
        partenum._compute_batch_signatures(batch, min_similarity)
    ).to_pylist()

    def get_signatures_within_slack(row, other_row):
        return {
            signature
            for signature, required_slack in zip(
                row["signatures"], row["needs"], strict=True
            )
            if required_slack <= other_row["slack"]
        }

    assert get_signatures_within_slack(left, right) & get_signatures_within_slack(
        right, left
    )


def test_large_near_duplicate_group_avoids_pair_explosion(spark, staged_counts):
    rng = random.Random(4)
    counts = staged_counts(near_copies)
    original = generate_words(rng, 150)
    docs = [
        (doc_id, " ".join(apply_random_edits(rng, original, 1)))
        for doc_id in range(2_000)
    ]
    assert set(
        collect_sorted_rows(near_copy_groups(make_df(spark, docs)), "component_id")
    ) == {(0,)}
    assert max(counts) <= 4 * len(docs)


def test_templated_docs_just_below_threshold_avoid_pair_explosion(spark, staged_counts):
    rng = random.Random(6)
    counts = staged_counts(near_copies)
    template = " {} ".join(" ".join(generate_words(rng, 7)) for _ in range(9))
    docs = [
        (doc_id, template.format(*rng.choices("abcd", k=8))) for doc_id in range(800)
    ]
    assert collect_sorted_rows(
        near_copy_groups(make_df(spark, docs), tile_shingles=50_000)
    ) == compute_near_duplicate_rows(docs)
    assert max(counts) <= 150 * len(docs)


def test_delta_encoded_shingle_sets_preserve_all_links(spark, monkeypatch):
    rng = random.Random(4)
    docs = []
    recorded_results = []
    original_as_differences = near_copies._as_differences
    for template in (generate_words(rng, 200), generate_words(rng, 200)):
        for _ in range(80):
            template[10::20] = (f"value{rng.randrange(9)}" for _ in range(10))
            docs.append(
                (
                    len(docs),
                    " ".join(apply_random_edits(rng, template, rng.randrange(2))),
                )
            )

    def record_differences(*args):
        recorded_results.append(original_as_differences(*args))
        return recorded_results[-1]

    monkeypatch.setattr(near_copies, "_as_differences", record_differences)
    assert collect_sorted_rows(
        count_near_copies(make_df(spark, docs), tile_shingles=5_000)
    ) == compute_link_count_rows(docs)
    ((_, differences),) = recorded_results
    delta_encoded_df = differences.rows.filter("lacking IS NOT NULL")
    extra_count, missing_count, total_size = delta_encoded_df.selectExpr(
        "sum(size(extra))", "sum(size(lacking))", "sum(size)"
    ).first()
    assert 0 < missing_count < extra_count + missing_count < total_size / 3


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    long_doc_words = generate_words(random.Random(5), 60_000)
    docs = [
        *enumerate(
            [None, None, "", " \t", "One two", "one\nTWO", "É", "é", "one two three"]
        ),
        *enumerate(
            ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"], 10
        ),
        *enumerate(
            [
                " ".join(long_doc_words),
                " ".join(long_doc_words[:45_001]),
                " ".join(long_doc_words[15_001:]),
            ],
            20,
        ),
    ]
    rows = collect_sorted_rows(near_copy_groups(make_df(spark, docs)))
    assert rows == compute_near_duplicate_rows(docs)
    assert [
        (doc_id, component_id)
        for doc_id, _, component_id in rows
        if doc_id != component_id
    ] == [(5, 4), (11, 10), (21, 20)]


def test_deduplication_keeps_one_row_per_group_and_all_null_id_rows(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (3, "A b"),
        (None, "a b"),
        (None, "a b"),
        (4, None),
        (4, None),
        (5, ""),
    ]
    docs_df = make_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "a b"),
        (None, "a b"),
        (2, "a b"),
        (4, None),
        (5, ""),
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "tile_shingles"), [(5, "0.75", 1_000), (2, "0.4", 250_000)]
)
def test_link_counts_match_brute_force(spark, width, threshold, tile_shingles):
    docs = generate_near_duplicate_docs(width)
    link_counts_df = count_near_copies(
        make_df(spark, docs), width, float(threshold), tile_shingles=tile_shingles
    )
    assert collect_sorted_rows(link_counts_df) == compute_link_count_rows(
        docs, width, threshold
    )


def test_link_counts_handle_edge_case_and_duplicate_rows(spark):
    long_doc_words = generate_words(random.Random(5), 60_000)
    rows = [
        (None, "a b"),
        (1, None),
        (1, ""),
        (2, "a b"),
        (2, "a b"),
        (2, "a b c d e f g"),
        (3, "A b"),
    ]
    rows += [(4, "a b c d e f g h")] * 3 + [
        (5, " ".join(long_doc_words)),
        (6, " ".join(long_doc_words[:45_001])),
    ]
    rows += [(7, " ".join(long_doc_words[15_001:]))]
    expected = [
        (None, 0),
        (1, 0),
        (1, 0),
        (2, 2),
        (2, 2),
        (2, 3),
        (3, 2),
        *[(4, 3)] * 3,
        (5, 1),
        (6, 1),
        (7, 0),
    ]
    assert (
        collect_sorted_rows(
            count_near_copies(make_df(spark, rows)), "doc_id", "n_links"
        )
        == expected
    )


@pytest.mark.parametrize("operator", [near_copy_groups, count_near_copies])
def test_handles_empty_input(spark, operator):
    assert operator(make_df(spark, [])).collect() == []
