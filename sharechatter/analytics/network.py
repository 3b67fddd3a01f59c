"""Graph analytics over replies and mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from sharechatter.functions.scores import probability_or_null
from sharechatter.operators import graphs
from sharechatter.operators.joins import lookup_join
from sharechatter.operators.mentions import with_account_class
from sharechatter.scratch import stage


def mention_flows(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count replies and mentions between bot, human and unscored accounts. Replies are not counted as mentions."""
    stack_args = "'reply', in_reply_to_user_id, 'mention', nullif(parsed_user_mentions_id, in_reply_to_user_id)"
    edges = posts.selectExpr(
        "user_id", f"stack(2, {stack_args}) AS (link_kind, target)"
    ).filter("user_id <> target")
    per_pair = edges.groupBy("link_kind", "user_id", "target").count()
    classified = with_account_class(per_pair, accounts, name="from_class", census=posts)
    per_target = classified.groupBy("link_kind", "from_class", "target").agg(
        F.sum("count").alias("links"), count("*").alias("account_pairs")
    )
    flows = (
        with_account_class(per_target, accounts, "target", "to_class")
        .groupBy("link_kind", "from_class", "to_class")
        .agg(
            F.sum("links").alias("links"),
            F.sum("account_pairs").alias("account_pairs"),
            count("*").alias("targets"),
        )
    )
    total_outgoing = F.sum("links").over(Window.partitionBy("link_kind", "from_class"))
    return flows.withColumn("from_share", col("links") / total_outgoing)


def influence_rank(
    posts: DataFrame, accounts: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each account's PageRank in the mention graph, weighted by mention count, with its bot score."""
    edges = stage(
        _build_mention_edges(posts)
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    ).rows
    ranks = graphs.page_rank(edges, steps, damping).toDF(
        "user_id", "influence", "mentioned_by"
    )
    return ranks.join(accounts.select("user_id", "cap_english"), "user_id", "left")


def estimated_scores(
    posts: DataFrame, accounts: DataFrame, steps: int = 10
) -> DataFrame:
    """Estimate bot scores for unscored accounts by propagating known scores up to ``steps`` mention hops."""
    edges = _build_undirected_edges(posts)
    known_scores = accounts.select(
        col("user_id").alias("node"),
        probability_or_null(col("cap_english")).alias("value"),
    ).dropna()
    unscored_nodes = graphs.compute_degrees(edges).join(
        known_scores, "node", "left_anti"
    )
    estimates = unscored_nodes.join(
        graphs.propagate_values(edges, known_scores, steps), "node", "left"
    )
    return estimates.selectExpr(
        "node AS user_id", "value AS estimated_cap", "hops", "degree AS neighbours"
    )


def core_depth(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each account's k-core number in the mention graph, with its author class."""
    cores = graphs.core_numbers(_build_undirected_edges(posts))
    return with_account_class(
        cores.selectExpr(
            "node AS user_id", "degree AS neighbours", "int(core) AS core_number"
        ),
        accounts,
    )


def reply_threads(posts: DataFrame) -> DataFrame:
    """Return each post's thread root among the stored posts, its depth and the thread size.

    ``root_is_reply`` flags threads whose root replies to a post that is not stored. All four columns are
    null for posts whose reply chain leads into a cycle.
    """
    replies = posts.selectExpr("tweet_id AS node", "in_reply_to_status_id AS parent")
    stored_ids = posts.selectExpr("tweet_id AS parent")
    node_roots = graphs.find_tree_roots(
        lookup_join(
            replies.filter("parent IS NOT NULL"), stored_ids, ["parent"], "left_semi"
        )
    )
    descendant_counts = node_roots.groupBy("root").count()
    roots = replies.join(node_roots, "node", "left_anti").selectExpr(
        "node AS root", "parent IS NOT NULL AS root_is_reply"
    )
    threads = roots.join(descendant_counts, "root", "left").selectExpr(
        "root", "coalesce(count, 0) + 1 AS thread_posts", "root_is_reply"
    )
    root_posts = threads.selectExpr("*", "root AS node", "0L AS depth")
    all_posts = lookup_join(node_roots, threads, ["root"], "left").unionByName(
        root_posts
    )
    return all_posts.selectExpr(
        "node AS tweet_id",
        "root AS root_id",
        "int(depth)",
        "thread_posts",
        "root_is_reply",
    )


def _build_mention_edges(posts: DataFrame) -> DataFrame:
    return posts.selectExpr(
        "user_id AS source", "parsed_user_mentions_id AS target"
    ).filter("source <> target")


def _build_undirected_edges(posts: DataFrame) -> DataFrame:
    return stage(graphs.symmetrize_edges(_build_mention_edges(posts))).rows
