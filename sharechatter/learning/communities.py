"""Detect communities of tickers mentioned by the same accounts, such as sectors or the targets of one promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    expr,
    min_by,
    row_number,
    struct,
)

from sharechatter.operators.joins import join_dimension
from sharechatter.operators.mentions import ticker_mentions
from sharechatter.scratch import StagedResult, stage

# Convergence threshold: stop once an iteration improves modularity (at most 1) by less than this.
_MIN_MODULARITY_GAIN = 1e-6


def ticker_communities(
    listing: DataFrame, posts: DataFrame, resolution: float = 1.0
) -> DataFrame:
    """Cluster the mentioned tickers by shared authors, inferring the number of communities from the data.

    Returns one row per ``ticker`` with its number of ``authors``, its ``community`` (0 has the most
    author-ticker edges), that community's ``lead_ticker`` and ``community_size``, and ``cohesion``: the mean
    fraction of its authors' other tickers that are in the same community, or null if they mention no others.

    Uses label propagation between authors and tickers to maximise bipartite modularity, and merges
    communities when that improves it further (Liu and Murata, 2010). A higher ``resolution`` gives smaller
    communities. Authors count once per ticker and are down-weighted by the number of tickers they mention, so
    neither post volume nor cashtag stuffing skews the result. Each iteration is linear in the number of edges.
    """
    mentions = ticker_mentions(posts.filter("user_id IS NOT NULL"), listing, "user_id")
    author_tickers = mentions.groupBy("user_id").agg(
        collect_set("ticker").alias("tickers")
    )
    edges = stage(
        author_tickers.selectExpr(
            "user_id", "size(tickers) AS breadth", "explode(tickers) AS ticker"
        )
    ).rows
    author_counts = edges.groupBy("ticker").agg(count("*").alias("authors"))
    labelled = author_counts.join(
        _optimise_modularity(edges.filter("breadth > 1"), resolution), "ticker", "left"
    )
    members = stage(
        labelled.selectExpr("ticker", "authors", "coalesce(group, ticker) AS group")
    ).rows

    groups = members.groupBy("group").agg(
        min_by("ticker", struct(-col("authors"), "ticker")).alias("lead_ticker"),
        count("*").alias("community_size"),
        F.sum("authors").alias("talk"),
    )
    ranked = groups.withColumn(
        "community", row_number().over(Window.orderBy(desc("talk"), "lead_ticker")) - 1
    )
    enriched = members.join(ranked, "group").join(
        _compute_cohesion(edges, members), "ticker"
    )
    return enriched.select(
        "ticker", "authors", "community", "lead_ticker", "community_size", "cohesion"
    )


def _optimise_modularity(edges: DataFrame, resolution: float) -> DataFrame:
    """Assign each ``ticker`` a ``group``, starting from singletons. Integer weights keep sums order-independent."""
    weighted_edges = edges.selectExpr(
        "user_id", "ticker", "ceil(1000 / sqrt(breadth)) AS weight"
    )
    degrees = weighted_edges.groupBy("ticker").agg(F.sum("weight").alias("degree"))
    state = stage(degrees.withColumn("group", col("ticker")), total=F.sum("degree"))
    total_weight = state.metrics["total"]
    modularity = -1.0
    while total_weight:
        community_weights = stage(
            _compute_community_weights(weighted_edges, state, resolution / total_weight)
        )
        reassigned = stage(
            _reassign_tickers(community_weights.rows, resolution / total_weight),
            surplus=F.sum("surplus"),
        )
        if (
            reassigned.metrics["surplus"] / total_weight
            < modularity + _MIN_MODULARITY_GAIN
        ):
            return reassigned.rows
        modularity = reassigned.metrics["surplus"] / total_weight
        previous_state = state
        state = stage(
            _merge_communities(
                community_weights.rows, reassigned.rows, resolution / total_weight
            )
        )
        for intermediate in (previous_state, community_weights, reassigned):
            intermediate.discard()
    return state.rows


def _compute_community_weights(
    edges: DataFrame, tickers: StagedResult, null_model_scale: float
) -> DataFrame:
    """Assign each author to the group with the best modularity gain (``camp``); sum weights by ticker and ``camp``."""
    volumes = tickers.rows.select(
        "ticker",
        "group",
        F.sum("degree").over(Window.partitionBy("group")).alias("volume"),
    )
    labelled_edges = join_dimension(edges, volumes, ["ticker"]).repartition("user_id")
    author_window = Window.partitionBy("user_id")
    expected = F.sum("weight").over(author_window) * null_model_scale * col("volume")
    scored = labelled_edges.withColumn(
        "surplus",
        F.sum("weight").over(Window.partitionBy("user_id", "group")) - expected,
    )
    best_group = F.max(struct("surplus", "group")).over(author_window)["group"]
    return (
        scored.withColumn("camp", best_group)
        .groupBy("ticker", "camp")
        .agg(F.sum("weight").alias("weight"))
    )


def _reassign_tickers(
    community_weights: DataFrame, null_model_scale: float
) -> DataFrame:
    """Assign each ticker to the group with the best modularity gain, given the authors' groups."""
    group_totals = community_weights.groupBy("camp").agg(
        F.sum("weight").alias("following")
    )
    candidates = community_weights.join(group_totals, "camp").withColumn(
        "degree", F.sum("weight").over(Window.partitionBy("ticker"))
    )
    gain = (col("weight") - col("degree") * null_model_scale * col("following")).alias(
        "surplus"
    )
    best = candidates.groupBy("ticker", "degree").agg(
        F.max(struct(gain, "camp", "following")).alias("best")
    )
    return best.selectExpr(
        "ticker", "degree", "best.camp AS group", "best.following", "best.surplus"
    )


def _merge_communities(
    community_weights: DataFrame, tickers: DataFrame, null_model_scale: float
) -> DataFrame:
    """Merge each group into the neighbour with the best positive gain, if that one is larger and not itself moving."""
    groups = tickers.groupBy("group", "following").agg(F.sum("degree").alias("volume"))
    cross_edges = community_weights.join(tickers, "ticker").filter("camp <> group")
    group_edges = cross_edges.selectExpr(
        "weight", "stack(2, group, camp, camp, group) AS (one, other)"
    )
    group_edges = group_edges.groupBy("one", "other").agg(
        F.sum("weight").alias("weight")
    )
    for side in ("one", "other"):
        group_edges = group_edges.join(
            groups.toDF(side, f"{side}_following", f"{side}_volume"), side
        )
    expected = (
        expr(
            "double(one_volume) * other_following + double(other_volume) * one_following"
        )
        * null_model_scale
    )
    is_target_larger = expr(
        "other_volume > one_volume OR other_volume = one_volume AND other > one AS upward"
    )
    best_target = F.max(
        struct((col("weight") - expected).alias("gain"), "other", is_target_larger)
    )
    candidates = (
        group_edges.groupBy("one")
        .agg(best_target.alias("best"))
        .filter("best.gain > 0 AND best.upward")
    )
    candidates = candidates.selectExpr("one AS group", "best.other AS host")
    merges = candidates.join(
        candidates.selectExpr("group AS host"), "host", "left_anti"
    )
    return tickers.join(merges, "group", "left").selectExpr(
        "ticker", "degree", "coalesce(host, group) AS group"
    )


def _compute_cohesion(edges: DataFrame, members: DataFrame) -> DataFrame:
    labelled_edges = join_dimension(
        edges, members.select("ticker", "group"), ["ticker"]
    )
    in_group_counts = labelled_edges.withColumn(
        "inside", count("*").over(Window.partitionBy("user_id", "group"))
    )
    return in_group_counts.groupBy("ticker").agg(
        expr("avg(try_divide(inside - 1, breadth - 1)) AS cohesion")
    )
