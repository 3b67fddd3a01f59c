"""Graph algorithms implemented as iterative joins and aggregations over ``source`` and ``target`` columns.

A node's edges are never collected in one place: high-degree nodes are salted in each join, and messages to
them are combined before the shuffle. Iterations are staged on shared storage, so losing an executor only
recomputes those in progress. Edges are read many times, so stage them before passing them in.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    isnull,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from sharechatter.operators.joins import (
    is_under_broadcast_row_limit,
    lookup_join,
    repeated_lookup,
)
from sharechatter.scratch import StagedResult, stage

_SPREAD_STEPS_PER_STAGE = 3
_CORE_STEPS_PER_SHORTCUT = 12
_MERGE_STEPS_PER_ORDER = 3


def symmetrize_edges(links: DataFrame) -> DataFrame:
    """Return each distinct edge once in each direction, dropping self-loops."""
    both_directions = "stack(2, source, target, target, source) AS (source, target)"
    return links.filter("source <> target").selectExpr(both_directions).distinct()


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``degree``. Edges must be given in both directions."""
    return edges.groupBy(col("target").alias("node")).agg(F.count("*").alias("degree"))


def page_rank(links: DataFrame, steps: int, damping: float) -> DataFrame:
    """Return ``node``, ``rank`` and ``in_links`` after exactly ``steps`` iterations over distinct links with a ``weight``.

    Dangling nodes distribute their rank over all nodes. That share and the teleport term are the same
    for every node, so they are tracked as one scalar and only received rank is stored.
    """
    out_weights = links.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = stage(
        lookup_join(links, out_weights, ["source"]).selectExpr(
            "source", "target", "weight / total AS share"
        )
    ).rows
    endpoints = links.selectExpr("stack(2, source, 0, target, 1) AS (node, incoming)")
    nodes = endpoints.groupBy("node").agg(F.sum("incoming").alias("in_links"))
    node_count = max(nodes.count(), 1)

    def compute_rank(base_rank: float) -> Column:
        return base_rank + damping * coalesce("received", lit(0.0))

    state, base_rank = None, 1 / node_count
    received = transitions.selectExpr("source", "0D AS received").filter("false")
    with repeated_lookup(transitions, ["source"]) as join_transitions:
        for _ in range(steps):
            by_target = join_transitions(received, "left").groupBy(
                col("target").alias("source")
            )
            contributions = by_target.agg(
                F.sum(col("share") * compute_rank(base_rank)).alias("received")
            )
            state = _stage_iteration(state, contributions, passed_on=F.sum("received"))
            received, base_rank = (
                state.rows,
                (1 - damping * (state.metrics["passed_on"] or 0.0)) / node_count,
            )
    ranked = nodes.join(received.withColumnRenamed("source", "node"), "node", "left")
    return ranked.select("node", compute_rank(base_rank).alias("rank"), "in_links")


def propagate_values(edges: DataFrame, known: DataFrame, steps: int) -> DataFrame:
    """Estimate a ``value`` for other nodes by propagating from the ``known`` nodes, whose values stay fixed.

    In each of ``steps`` iterations, a node takes the mean of its neighbours that have a value. Returns the
    nodes reached, with ``hops``, the iteration that first reached them. The known nodes' contribution is
    constant, so it is aggregated once and the loop runs only over edges between the other nodes.
    """
    edges_to_unknown = lookup_join(
        edges, known.selectExpr("node AS target"), ["target"], "left_anti"
    )
    with_values = lookup_join(
        edges_to_unknown,
        known.selectExpr("node AS source", "value"),
        ["source"],
        "left",
        census=edges,
    )
    grouped = with_values.groupBy(
        "target", when(isnull("value"), col("source")).alias("source")
    )
    inputs = stage(
        grouped.agg(F.sum("value").alias("total"), F.count("value").alias("terms"))
    ).rows
    fixed_messages = inputs.filter("source IS NULL").selectExpr(
        "target", "total", "terms", "0 AS hops"
    )

    def average_messages(messages: DataFrame) -> DataFrame:
        aggregates = expr("sum(total) / sum(terms) AS value"), expr(
            "min(hops) + 1 AS hops"
        )
        return messages.groupBy(col("target").alias("source")).agg(*aggregates)

    state = None
    values = average_messages(fixed_messages)
    with repeated_lookup(
        inputs.select("source", "target").dropna(), ["source"]
    ) as join_unknown_edges:
        for steps_left in reversed(range(steps - 1)):
            propagated = join_unknown_edges(values).selectExpr(
                "target", "value AS total", "1L AS terms", "hops"
            )
            values = average_messages(propagated.union(fixed_messages))
            if steps_left % _SPREAD_STEPS_PER_STAGE == 0:
                state = _stage_iteration(state, values)
                values = state.rows
    return values.withColumnRenamed("source", "node")


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``degree`` and the exact ``core`` number. Edges must be given in both directions.

    Each node's upper bound starts at its degree and is repeatedly lowered to the h-index of its neighbours'
    bounds (Montresor, De Pellegrini and Miorandi, 2013) until convergence. An iteration processes only the
    frontier: nodes with a neighbour whose bound just dropped below their own. A bound of 1 is final and cannot
    support a higher core, so such nodes are pruned from the loop. Long chains, which would converge at one node
    per iteration, are periodically decremented in a single pass.
    """

    def stage_bounds(previous: StagedResult | None, bounds: DataFrame) -> StagedResult:
        return _stage_iteration(
            previous,
            bounds.filter("core > 1 OR fell"),
            reach=F.sum(when(col("fell"), col("degree"))),
        )

    state = stage_bounds(
        None,
        compute_degrees(edges).selectExpr(
            "node AS source", "degree", "degree AS core", "true AS fell"
        ),
    )
    with repeated_lookup(edges, ["source"]) as join_edges:
        for step in count(1):
            if not (message_count := state.metrics["reach"]):
                break
            updates = join_edges(state.rows.filter("fell")).groupBy(
                col("target").alias("source")
            )
            affected = lookup_join(
                state.rows,
                updates.agg(F.min("core").alias("lowest")),
                ["source"],
                table_rows=message_count,
            )
            frontier = stage(
                join_edges(affected.filter("lowest < core").select("source"))
            )
            h_indices = _supported(frontier, state.rows)
            joined = lookup_join(
                state.rows, h_indices, ["source"], "left", table_rows=frontier.count
            )
            update_exprs = (
                "least(core, supported) AS core",
                "(supported < core) IS TRUE AS fell",
            )
            state = stage_bounds(
                state, joined.selectExpr("source", "degree", *update_exprs)
            )
            frontier.discard()
            if step % _CORE_STEPS_PER_SHORTCUT == 0:
                messages = join_edges(state.rows.select("source", "core"))
                state = stage_bounds(
                    state, _propagate_core_decrements(messages, state.rows)
                )
    cores = compute_degrees(edges).join(
        state.rows.selectExpr("source AS node", "core"), "node", "left"
    )
    return cores.fillna({"core": 1})


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, a representative node. Edges must be given in both directions.

    Each iteration merges every node into the one with the lowest hash among itself and its neighbours. A new
    hash seed removes a constant fraction of the nodes regardless of graph shape, including long chains
    (randomised contraction; Bögeholz, Brand and Todor, 2020). Reusing a seed for a few iterations collapses
    a star of any size.
    """
    contracted = None
    labels = None
    edge_count = edges.count()
    for step in count():
        candidates = edges.selectExpr(
            "target AS node", "explode(array(source, target)) AS choice"
        )
        hash_order = xxhash64("choice", lit(step // _MERGE_STEPS_PER_ORDER))
        merges = stage(
            candidates.groupBy("node").agg(
                min_by("choice", hash_order).alias("component")
            ),
            edge_count,
        )
        labels = (
            merges
            if labels is None
            else _stage_iteration(
                labels, _relabel_components(labels.rows, merges), labels.count
            )
        )
        contracted = _stage_iteration(
            contracted, _contract_edges(edges, merges), edge_count
        )
        if contracted.count == 0:
            return labels.rows
        edges = contracted.rows
        edge_count = contracted.count


def find_tree_roots(parents: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` with a ``parent``; both are null if it leads into a cycle.

    Uses pointer jumping, so a chain of depth d takes about log2(d) iterations. Once an iteration resolves
    no new nodes, all remaining nodes lead into cycles.
    """
    initial = parents.selectExpr(
        "node", "parent AS ancestor", "1L AS depth", "false AS done"
    )
    state = stage(initial, done=count_if("done"))
    previous_done_count = None
    while state.metrics["done"] not in (state.count, previous_done_count):
        previous_done_count = state.metrics["done"]
        ancestors = state.rows.selectExpr(
            "node AS ancestor", "ancestor AS next", "depth AS more", "done AS next_done"
        )
        jumped = lookup_join(
            state.rows.filter("NOT done"), ancestors, ["ancestor"], "left"
        ).selectExpr(
            "node",
            "coalesce(next, ancestor) AS ancestor",
            "depth + coalesce(more, 0) AS depth",
            "coalesce(next_done, true) AS done",
        )
        state = _stage_iteration(
            state,
            jumped.union(state.rows.filter("done")).hint("rebalance"),
            done=count_if("done"),
        )
    return state.rows.selectExpr(
        "node", "if(done, ancestor, NULL) AS root", "if(done, depth, NULL) AS depth"
    )


def _supported(frontier: StagedResult, state: DataFrame) -> DataFrame:
    """Compute each frontier source's h-index: the largest k such that k of its targets have a bound of at least k."""
    bounds = state.selectExpr("source AS target", "core")
    if is_under_broadcast_row_limit(frontier.count):
        bounds = bounds.join(
            broadcast(frontier.rows.select("target")), "target", "left_semi"
        )
    neighbours = lookup_join(
        frontier.rows, bounds, ["target"], "left", table_rows=frontier.count
    ).fillna({"core": 1})
    # A graph of m edges has at most about 2 * sqrt(m) distinct bounds, which caps a high-degree node's window size.
    cumulative_count = F.sum("count").over(
        Window.partitionBy("source").orderBy(desc("core"))
    )
    levels = (
        neighbours.groupBy("source", "core")
        .count()
        .select("source", least("core", cumulative_count).alias("level"))
    )
    return levels.groupBy("source").agg(F.max("level").alias("supported"))


def _propagate_core_decrements(messages: DataFrame, state: DataFrame) -> DataFrame:
    """Decrement connected nodes together: a node with bound k and only k supporting neighbours drops if one of them does."""
    bounds = state.filter("core > 1").select("source", "core")
    support_edges = stage(
        lookup_join(messages, bounds.toDF("target", "needed"), ["target"]).filter(
            "core >= needed"
        )
    ).rows
    support_counts = support_edges.groupBy(col("target").alias("source")).count()
    critical_nodes = (
        bounds.join(support_counts, "source")
        .filter("count <= core")
        .selectExpr("source AS node", "count < core AS falls")
    )
    same_core_edges = critical_edges = support_edges.filter("core = needed").select(
        "source", "target"
    )
    for endpoint in ("source", "target"):
        critical_edges = lookup_join(
            critical_edges,
            critical_nodes.select(col("node").alias(endpoint)),
            [endpoint],
            "left_semi",
            census=same_core_edges,
        )
    labels = connected_components(stage(critical_edges).rows)
    unsupported_components = (
        labels.join(critical_nodes.filter("falls"), "node")
        .select("component")
        .distinct()
    )
    decrements = lookup_join(
        labels, unsupported_components, ["component"], "left_semi"
    ).selectExpr("node AS source", "1 AS loss")
    update_exprs = (
        "core - coalesce(loss, 0) AS core",
        "fell OR loss IS NOT NULL AS fell",
    )
    return state.join(decrements, "source", "left").selectExpr(
        "source", "degree", *update_exprs
    )


def _relabel_components(labels: DataFrame, merges: StagedResult) -> DataFrame:
    label_mapping = merges.rows.selectExpr("node AS component", "component AS moved")
    joined = lookup_join(
        labels, label_mapping, ["component"], "left", table_rows=merges.count
    )
    return joined.selectExpr("node", "coalesce(moved, component) AS component")


def _contract_edges(edges: DataFrame, merges: StagedResult) -> DataFrame:
    relabelled = edges
    for endpoint in ("source", "target"):
        relabelled = lookup_join(
            relabelled,
            merges.rows.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            table_rows=merges.count,
            census=edges,
        )
    return (
        relabelled.selectExpr("new_source AS source", "new_target AS target")
        .filter("source <> target")
        .distinct()
    )


def _stage_iteration(
    previous: StagedResult | None,
    rows: DataFrame,
    input_row_count: int | None = None,
    **metrics: Column,
) -> StagedResult:
    """Stage the next iteration's state and discard the previous one."""
    state = stage(rows, input_row_count, **metrics)
    if previous is not None:
        previous.discard()
    return state
