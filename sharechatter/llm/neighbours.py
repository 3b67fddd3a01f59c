"""Approximate nearest neighbour search using random-projection forests with exact reranking.

Vectors are hash-partitioned into shards whose size is bounded regardless of clustering or duplicates. Each vector is
shuffled once and each shard's forest is built once; all queries are then streamed through it in blocks. A query
searches all trees with a single priority queue, exact distances are computed for the vectors in the visited leaves,
and Spark merges the top results from each shard.

The number of leaves to search depends on the data, so each shard calibrates it: the first queries are also answered
by brute force, and the leaf count is increased until the forest reaches the target recall on them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from sharechatter.llm.arrays import (
    differs_from_previous,
    from_list_array,
    concat_ranges,
    counts_to_row_indices,
)
from sharechatter.operators.ranking import top_per_key

SHARD_ROWS = 16_384

# Limit on vector components per shard, so high-dimensional vectors get fewer rows per shard.
_SHARD_COMPONENTS = 1 << 21

# Queries are searched in batches, sized so that their priority queues fit in this many entries in total.
_QUEUE_ENTRIES = 1 << 20

_PROBE_QUERIES = 64
_BLOCK_QUERIES = 1_024

_FOUND = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    trees: int = 48,
    leaf_size: int = 48,
    leaves: int = 64,
    recall: float = 0.95,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest vectors: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must have ``vec_id`` and ``embedding`` columns. The score is the Euclidean distance in double
    precision, with ties broken by the smaller id. A query searches at least ``leaves`` leaves per shard, and more if
    needed to reach ``recall`` in that shard on a sample of 64 queries. A query never matches its own id or a vector
    of a different dimension.

    Rows with a null id are ignored, as are vectors that are null, empty, all zero, or contain a null or non-finite
    component. Rows with the same id are deduplicated by keeping the smallest distance.
    """
    if min(k, trees, leaf_size, leaves, shard_rows) < 1 or not 0 <= recall <= 1:
        raise ValueError("All sizes must be at least 1, and the recall from 0 to 1.")
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    num_shards = _compute_num_shards(vectors, shard_rows)
    sharded_vectors = vectors.selectExpr(
        "*", "false AS is_query", f"int(pmod(xxhash64(vec_id), {num_shards})) AS shard"
    )
    replicated_queries = queries.selectExpr(
        "*", "true AS is_query", f"explode(sequence(0, {num_shards - 1})) AS shard"
    )
    rows = sharded_vectors.unionByName(replicated_queries).withColumn(
        "length", size("embedding")
    )

    # Shards are small but CPU-heavy, so partition by shard count. Hash order makes the first queries an unbiased sample.
    partitioned = rows.repartitionById(min(num_shards, 100_000), "shard")
    sorted_rows = partitioned.sortWithinPartitions(
        "length", "shard", "is_query", F.hash("vec_id"), "vec_id"
    )
    build = partial(_ShardIndex, k=k, trees=trees, leaf_size=max(leaf_size, 2 * k + 2))
    search = partial(_search_shards, build=build, leaves=leaves, recall=recall)
    shard_results = sorted_rows.mapInArrow(
        search, "query_id long, vec_id long, score double"
    )
    ranked = top_per_key(shard_results, ["query_id"], ["score", "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


class RandomProjectionForest:
    """Balanced trees whose nodes split at the median projection onto the line through two random points.

    With t trees, the roots are nodes t to 2t - 1, and node n has children 2n and 2n + 1.
    """

    def __init__(self, points: np.ndarray, trees: int, leaf_size: int):
        num_points = len(points)
        rng = np.random.default_rng(0)
        self._count = num_points
        self._roots = np.arange(trees, 2 * trees)
        self._depth = max(math.ceil(math.log2(num_points / leaf_size)), 0)
        self._first_leaf = trees << self._depth
        self._directions = np.zeros((self._first_leaf, points.shape[1]), points.dtype)
        self._cuts = np.zeros(self._first_leaf)
        self._members = np.concatenate(
            [self._grow(root, points, rng) for root in self._roots]
        )
        self._leaf_edges = np.arange(self._first_leaf + 1) * num_points >> self._depth

    @property
    def leaves(self) -> int:
        """The total number of leaves across all trees."""
        return self._first_leaf

    def candidates(self, queries: np.ndarray, leaves: int) -> Iterator[np.ndarray]:
        """Yield, for each query, the sorted indices of the points in its highest-priority leaves."""
        leaves = min(leaves, self._first_leaf)
        capacity = len(self._roots) + leaves * self._depth
        batch_size = max(_QUEUE_ENTRIES // capacity, 1)
        for offset in range(0, len(queries), batch_size):
            for leaf_ids in self._best_leaves(
                queries[offset : offset + batch_size], leaves, capacity
            ):
                starts = self._leaf_edges[leaf_ids]
                is_candidate = np.zeros(self._count, bool)
                is_candidate[
                    self._members[
                        concat_ranges(starts, self._leaf_edges[leaf_ids + 1] - starts)
                    ]
                ] = True
                yield np.flatnonzero(is_candidate)

    def _grow(
        self, root: int, points: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Build one tree level by level and return the point indices in leaf order."""
        order = np.arange(len(points))
        for level in range(self._depth):
            nodes = slice(root << level, root + 1 << level)
            boundaries = np.arange((2 << level) + 1) * len(points) >> level + 1
            starts = boundaries[:-1:2]
            midpoints = boundaries[1::2]
            sizes = np.diff(boundaries[::2])
            pivot_a = rng.integers(sizes)
            pivot_b = (pivot_a + rng.integers(1, sizes)) % sizes
            directions = (
                points[order[starts + pivot_a]] - points[order[starts + pivot_b]]
            )
            is_zero = ~directions.any(axis=1)
            directions[is_zero] = rng.normal(size=(is_zero.sum(), points.shape[1]))
            directions /= np.abs(directions).max(axis=1, keepdims=True)
            directions /= np.linalg.norm(directions, axis=1, keepdims=True)

            # Use the smallest dtype because NumPy sorts narrow integers in linear time.
            node_indices = counts_to_row_indices(sizes).astype(
                np.min_scalar_type(len(sizes))
            )
            projections = np.einsum(
                "ij,ij->i", points.take(order, axis=0), directions.repeat(sizes, axis=0)
            )
            by_projection = np.argsort(projections)
            sort_order = by_projection[
                np.argsort(node_indices[by_projection], kind="stable")
            ]
            order = order[sort_order]
            projections = projections[sort_order]
            self._directions[nodes] = directions
            self._cuts[nodes] = (
                projections[midpoints - 1] + projections[midpoints]
            ) / 2
        return order

    def _best_leaves(
        self, queries: np.ndarray, leaves: int, capacity: int
    ) -> np.ndarray:
        """Return each query's lowest-cost leaves, where cost is the sum of squared distances to the splits crossed.

        Each query has one priority queue for all trees, stored as a row of ``queue_nodes`` and ``queue_costs``. Each
        step pops the lowest-cost node and descends to a leaf, enqueueing every branch not taken.
        """
        query_indices = np.arange(len(queries))
        queue_sizes = np.full(len(queries), len(self._roots))
        queue_nodes = np.zeros((len(queries), capacity), np.int64)
        queue_costs = np.full((len(queries), capacity), np.inf)
        queue_nodes[:, : len(self._roots)], queue_costs[:, : len(self._roots)] = (
            self._roots,
            0.0,
        )
        leaf_ids = np.empty((len(queries), leaves), np.int64)
        for step in range(leaves):
            best = query_indices, queue_costs[:, : queue_sizes.max()].argmin(axis=1)
            nodes = queue_nodes[best]
            costs = queue_costs[best]
            queue_costs[best] = np.inf
            while len(rows := np.flatnonzero(nodes < self._first_leaf)):
                margins = (
                    np.einsum("ij,ij->i", self._directions[nodes[rows]], queries[rows])
                    - self._cuts[nodes[rows]]
                )
                nodes[rows] = 2 * nodes[rows] + (margins > 0)
                (
                    queue_nodes[rows, queue_sizes[rows]],
                    queue_costs[rows, queue_sizes[rows]],
                ) = (nodes[rows] ^ 1, costs[rows] + margins**2)
                queue_sizes[rows] += 1
            leaf_ids[:, step] = nodes - self._first_leaf
        return leaf_ids


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero embedding that contains no nulls.

    Spark orders NaN above infinity, so checking the largest absolute component is enough to test finiteness.
    """
    max_abs = "greatest(array_max(embedding), -array_min(embedding))"
    has_no_nulls = "array_contains(embedding, double('NaN')) IS NOT NULL"
    valid_rows = rows.filter(
        f"vec_id IS NOT NULL AND {has_no_nulls} AND {max_abs} > 0 AND {max_abs} < double('Infinity')"
    )
    return valid_rows.selectExpr("bigint(vec_id) AS vec_id", "embedding")


def _compute_num_shards(rows: DataFrame, max_rows: int) -> int:
    num_rows, num_components = rows.agg(count("*"), F.sum(size("embedding"))).first()
    return max(
        math.ceil(num_rows / max_rows),
        math.ceil((num_components or 0) / _SHARD_COMPONENTS),
        1,
    )


class _ShardIndex:
    """Search index over one shard's vectors. Queries are ``(id, vector)`` tuples."""

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, k: int, trees: int, leaf_size: int
    ):
        indexed_rows = _limit_duplicate_points(
            points, ids, np.argsort(ids, kind="stable"), k + 1
        )
        self._ids = ids[indexed_rows]
        self._points = points[indexed_rows]
        self._k = k
        self._scale = np.abs(points).max()
        self._forest = RandomProjectionForest(
            self._rough(self._points), trees, leaf_size
        )

    def nearest(
        self, queries: tuple[tuple, ...], leaves: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each query's id with the ids and distances of its nearest neighbours in the searched leaves."""
        candidates = self._forest.candidates(
            self._rough(np.array([point for _, point in queries])), leaves
        )
        return (
            self._reranked(*query, rows)
            for query, rows in zip(queries, candidates, strict=True)
        )

    def leaves_for(self, probes: tuple[tuple, ...], leaves: int, recall: float) -> int:
        """Increase ``leaves`` in 50% steps until the probes reach ``recall``. Ties with a true neighbour count as hits."""
        ground_truth = [
            self._reranked(*probe, np.arange(len(self._ids)))[2] for probe in probes
        ]
        while True:
            results = zip(self.nearest(probes, leaves), ground_truth, strict=True)
            hits = sum(
                np.count_nonzero(distances <= true_distances.max(initial=0))
                for (_, _, distances), true_distances in results
            )
            if (
                hits >= recall * sum(map(len, ground_truth))
                or leaves >= self._forest.leaves
            ):
                return leaves
            leaves += (leaves + 1) // 2

    def _reranked(
        self, query_id: int, point: np.ndarray, rows: np.ndarray
    ) -> tuple[int, np.ndarray, np.ndarray]:
        rows = rows[self._ids[rows] != query_id]
        diffs = self._points.take(rows, axis=0)
        diffs -= point
        id_starts = np.flatnonzero(differs_from_previous(self._ids[rows]))
        distances = np.sqrt(
            np.minimum.reduceat(np.einsum("ij,ij->i", diffs, diffs), id_starts)
        )
        top_k = _argsort_smallest_k(distances, self._k)
        return query_id, self._ids[rows[id_starts[top_k]]], distances[top_k]

    def _rough(self, points: np.ndarray) -> np.ndarray:
        """Scale and clip to avoid overflow, then cast to float32, which is precise enough for selecting leaves."""
        return np.clip(points / self._scale, -1e9, 1e9).astype(np.float32)


def _search_shards(
    batches: Iterator[pa.RecordBatch],
    build: Callable[..., _ShardIndex],
    leaves: int,
    recall: float,
) -> Iterator[pa.RecordBatch]:
    """Index each shard's vectors, then stream its queries through the index. Vectors must precede queries."""
    index, index_key = None, None
    for (*key, is_query), runs in groupby(_iter_vector_runs(batches), itemgetter(0)):
        if not is_query:
            _, ids, points = zip(*runs, strict=True)
            index = build(np.concatenate(ids), np.concatenate(points))
            index_key = key
        elif key == index_key:
            queries = chain.from_iterable(
                zip(ids.tolist(), points, strict=True) for _, ids, points in runs
            )
            probes = tuple(islice(queries, _PROBE_QUERIES))
            search = partial(
                index.nearest, leaves=index.leaves_for(probes, leaves, recall)
            )
            results = chain.from_iterable(
                map(search, batched(chain(probes, queries), _BLOCK_QUERIES))
            )
            for rows in batched(_deduplicate_pairs(results), 10 * _BLOCK_QUERIES):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(_FOUND))
                )


def _iter_vector_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    """Yield ``(key, ids, vectors)`` for each run of rows in a batch with the same ``(length, shard, is_query)`` key."""
    for batch in batches:
        keys = np.column_stack(
            [np.asarray(batch[name]) for name in ("length", "shard", "is_query")]
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1)), len(batch)]
        ):
            points = (
                from_list_array(batch["embedding"][start:end])[0]
                .astype(np.float64)
                .reshape(end - start, -1)
            )
            yield tuple(keys[start].tolist()), batch["vec_id"][
                start:end
            ].to_numpy(), points


def _deduplicate_pairs(
    results: Iterator[tuple[int, np.ndarray, np.ndarray]],
) -> Iterator[tuple[int, int, float]]:
    """Keep the smallest distance per ``(query_id, vec_id)`` pair. Results with the same query id must be adjacent."""
    for query_id, query_results in groupby(results, itemgetter(0)):
        min_distances: dict[int, float] = {}
        for _, ids, distances in query_results:
            for vec_id, distance in zip(ids.tolist(), distances.tolist(), strict=True):
                min_distances[vec_id] = min(
                    distance, min_distances.get(vec_id, math.inf)
                )
        yield from ((query_id, *neighbour) for neighbour in min_distances.items())


def _argsort_smallest_k(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest values, breaking ties by position."""
    indices = (
        np.flatnonzero(values <= np.partition(values, k)[k])
        if len(values) > k
        else np.arange(len(values))
    )
    return indices[np.argsort(values[indices], kind="stable")[:k]]


def _limit_duplicate_points(
    points: np.ndarray, ids: np.ndarray, rows: np.ndarray, wanted: int
) -> np.ndarray:
    """Keep the rows with the ``wanted`` smallest ids per distinct point. The others would always lose the tie-break."""
    ids_by_point: dict[bytes, set[int]] = {}
    selected_rows = []
    for row in rows.tolist():
        seen_ids = ids_by_point.setdefault(points[row].tobytes(), set())
        if len(seen_ids) < wanted and ids[row] not in seen_ids:
            seen_ids.add(ids[row])
            selected_rows.append(row)
    return np.array(selected_rows, np.int64)
