from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, count

from sharechatter.llm.mixing import assign_cyclic_weights, fit_mixture
from sharechatter.llm.queries import build_training_mixture
from tests.llm.corpus import make_df
from tests.support import collect_sorted_rows

DOCS_SCHEMA = "doc_id long, text string, source string"


def weights(spark, rows):
    return spark.createDataFrame(rows, "source string, weight double")


def group_by_source(allocations_df):
    groups = defaultdict(list)
    for row in allocations_df.collect():
        groups[row.source].append(row)
    return groups


def compute_rates_by_bisection(sizes, target, max_copies):
    def compute_rates(tilt):
        return [math.exp(min(tilt * size, math.log(max_copies))) for size in sizes]

    low, high = -10.0, 10.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if math.sumprod(compute_rates(middle), sizes) < target
            else (low, middle)
        )
    return compute_rates(low)


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs_df = make_df(
        spark,
        [(1, "", source) for source in ("b", None, "B", "😀", "\uffee", "", "b")],
        DOCS_SCHEMA,
    )
    assert dict(
        collect_sorted_rows(assign_cyclic_weights(docs_df, [3.0, 1.0, 2.0]))
    ) == {"": 3, "B": 1, "b": 2, "\uffee": 3, "😀": 1, None: 2}


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 200, "c": 60, None: 130}
    sources = [source for source, size in sizes.items() for _ in range(size // 2)]
    docs_df = make_df(
        spark,
        [(doc_id, "two words", source) for doc_id, source in enumerate(sources)],
        DOCS_SCHEMA,
    )
    groups = group_by_source(build_training_mixture(docs_df).allocations())
    expected = {"a": 20, "b": 200, "c": 120, None: 260}
    assert {source: rows[0].target for source, rows in groups.items()} == pytest.approx(
        expected
    )
    assert {
        source: sum(row.size * row.copies for row in rows)
        for source, rows in groups.items()
    } == expected


def test_sampling_rates_follow_exponential_tilt_and_meet_targets(spark):
    rng = random.Random(1)
    source_weights = {"scarce": 0.02, "less": 0.6, "more": 1.5, "nearly full": 2.9}
    sizes = [int(rng.lognormvariate(5, 1.2)) + 1 for _ in range(6_000)]
    rows = [
        (doc_id, size, rng.choice(list(source_weights)))
        for doc_id, size in enumerate(sizes)
    ]
    docs_df = make_df(spark, rows, "doc_id long, n_tokens long, source string")
    mixture = fit_mixture(
        docs_df,
        weights(spark, list(source_weights.items())),
        1.2,
        max_copies=3,
        size=col("n_tokens"),
    )
    for source_rows in group_by_source(mixture.allocations()).values():
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if 1e-200 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=2e-4
        )
        expected_rates = compute_rates_by_bisection(
            [row.size for row in source_rows], source_rows[0].target, 3
        )
        assert [row.rate for row in source_rows] == pytest.approx(
            expected_rates, abs=0.002
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate)
            for row in source_rows
        )
        target_error = (
            sum(row.copies * row.size for row in source_rows) - source_rows[0].target
        )
        assert abs(target_error) <= max(row.size for row in source_rows) / 2
    repartitioned_mixture = fit_mixture(
        docs_df.repartition(3),
        weights(spark, list(source_weights.items())),
        1.2,
        3,
        col("n_tokens"),
    )
    assert collect_sorted_rows(
        repartitioned_mixture.apply(docs_df), "doc_id"
    ) == collect_sorted_rows(mixture.apply(docs_df), "doc_id")


def test_meets_targets_with_duplicate_rows_and_null_ids(spark):
    rows = [(7, "three small words", "repeated")] * 1_000 + [
        (None, f"word no. {n}", "nameless") for n in range(1_000)
    ]
    rows += [(8, f"word no. {n}", "one id") for n in range(1_000)]
    docs_df = make_df(spark, random.Random(1).sample(rows, len(rows)), DOCS_SCHEMA)
    mixture = fit_mixture(docs_df, assign_cyclic_weights(docs_df, [1.0]), scale=1.5)
    expected = [("nameless", 1_500), ("one id", 1_500), ("repeated", 1_500)]
    assert (
        collect_sorted_rows(mixture.allocations().groupBy("source").sum("copies"))
        == expected
    )
    assert (
        collect_sorted_rows(mixture.apply(docs_df).groupBy("source").agg(count("*")))
        == expected
    )


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "blank"),
        (None, "x y", "a"),
        (3, "z", "a"),
        (3, "z", "a"),
    ]
    docs_df = make_df(
        spark,
        [*rows, (4, "w " * 10**5, None), (5, "v", "unweighted"), (6, "v", "zero")],
        DOCS_SCHEMA,
    )
    weights_df = weights(
        spark,
        [
            ("a", 1.0),
            ("a", 1.0),
            (None, 1.0),
            ("blank", 1.0),
            ("zero", 0.0),
            ("absent", None),
        ],
    )
    mixed_df = fit_mixture(docs_df, weights_df, scale=5.0).apply(docs_df)
    assert mixed_df.columns == docs_df.columns
    assert (
        collect_sorted_rows(mixed_df, "doc_id")
        == [(None,)] * 2 + [(3,)] * 4 + [(4,)] * 2
    )


def test_handles_empty_input(spark):
    docs_df = make_df(spark, [], DOCS_SCHEMA)
    assert build_training_mixture(docs_df).allocations().collect() == []
