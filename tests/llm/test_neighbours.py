from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from sharechatter.llm import neighbours
from sharechatter.llm.neighbours import (
    SHARD_ROWS,
    RandomProjectionForest,
    find_nearest_neighbours,
)
from sharechatter.session import settings
from tests.llm.corpus import make_df
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize(
    ("shards", "length"), [(1, 64), (2, 64), (1, 96), (1, 128), (1, 256)]
)
def test_recall_on_full_shards_of_random_vectors(spark, monkeypatch, shards, length):
    monkeypatch.setattr(neighbours, "_SHARD_COMPONENTS", SHARD_ROWS * length)
    points = (
        np.random.default_rng(shards)
        .normal(size=(shards * SHARD_ROWS, length))
        .astype(np.float32)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(points)), "embedding": list(points)})
    )
    results = collect_sorted_rows(
        find_nearest_neighbours(vectors_df.filter("vec_id % 200 = 0"), vectors_df)
    )
    hits = 0
    for start, query_id in zip(
        range(0, len(results), 10), range(0, len(points), 200), strict=True
    ):
        distances = np.linalg.norm(points.astype(float) - points[query_id], axis=1)
        query_ids, ranks, neighbour_ids, scores = zip(
            *results[start : start + 10], strict=True
        )
        assert (set(query_ids), ranks, list(scores)) == (
            {query_id},
            tuple(range(1, 11)),
            sorted(scores),
        )
        assert scores == pytest.approx(distances[list(neighbour_ids)], rel=1e-12)
        hits += len(set(neighbour_ids) & set(np.argsort(distances)[1:11]))
    assert hits / len(results) >= 0.9


def test_shuffles_each_vector_once_regardless_of_query_count(spark):
    vectors_df = spark.range(1_500).selectExpr(
        "id AS vec_id", "array(float(id + 1), 1F) AS embedding"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        neighbours_df = find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id < 300"), k=1, trees=2, shard_rows=100
        )
        assert len(neighbours_df.collect()) == 1_500
    plan_node = neighbours_df._jdf.queryExecution().executedPlan()
    shuffle_record_counts = []
    while plan_node.children().nonEmpty():
        shuffle_record_counts += (
            [plan_node.metrics().apply("shuffleRecordsWritten").value()]
            if plan_node.nodeName() == "Exchange"
            else []
        )
        plan_node = plan_node.children().head()
    assert shuffle_record_counts[-1] == 300 + 3 * 1_500


def test_search_respects_leaf_limit():
    points = np.random.default_rng(1).normal(size=(4_096, 8)).astype(np.float32)
    (candidates,) = RandomProjectionForest(points, trees=4, leaf_size=16).candidates(
        points[7:8], leaves=10
    )
    assert 7 in candidates
    assert len(candidates) <= 160


@pytest.mark.parametrize("count", [1, 17, 1_001])
def test_searching_all_leaves_returns_every_point(count):
    points = np.random.default_rng(2).normal(size=(count, 8)).astype(np.float32)
    for candidates in RandomProjectionForest(points, trees=3, leaf_size=16).candidates(
        points[:5], leaves=10_000
    ):
        assert candidates.tolist() == list(range(count))


def test_single_and_batched_queries_return_same_candidates():
    points = np.random.default_rng(3).normal(size=(1_001, 8)).astype(np.float32)
    forest = RandomProjectionForest(points, trees=5, leaf_size=16)
    single_query_results = [
        next(forest.candidates(query[None], leaves=20)).tolist()
        for query in points[:30]
    ]
    assert [
        candidates.tolist() for candidates in forest.candidates(points[:30], leaves=20)
    ] == single_query_results


def test_breaks_ties_by_smallest_id_among_many_duplicates(spark):
    vectors_df = make_df(
        spark, [(vec_id, [1.0, 2.0]) for vec_id in range(3_000)], VECTORS_SCHEMA
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id IN (1, 2000)"),
        vectors_df,
        k=3,
        leaves=1,
        shard_rows=1_000,
    )
    assert collect_sorted_rows(neighbours_df, "query_id", "vec_id") == [
        (1, 0),
        (1, 2),
        (1, 3),
        (2_000, 0),
        (2_000, 1),
        (2_000, 2),
    ]


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [None, math.nan]]
    invalid_vectors += [[value, 1.0] for value in (math.nan, math.inf, -math.inf)]
    valid_vector_rows = [
        (20, [-3.0, 0.0]),
        (21, [0.0, 4.0]),
        (21, [0.0, 4.0]),
        (22, [1.0, 1.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = make_df(
        spark, [*enumerate(invalid_vectors), *valid_vector_rows], VECTORS_SCHEMA
    )
    assert collect_sorted_rows(
        find_nearest_neighbours(vectors_df, vectors_df, shard_rows=2)
    ) == [(20, 1, 21, 5.0), (21, 1, 20, 5.0)]


def test_handles_empty_input(spark):
    assert (
        find_nearest_neighbours(
            make_df(spark, [(0, [1.0])], VECTORS_SCHEMA),
            make_df(spark, [], VECTORS_SCHEMA),
        ).collect()
        == []
    )
