"""Detect coordinated accounts from duplicate text, co-shared links and same-day symbol mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    struct,
    unix_date,
    when,
)

from sharechatter.functions.scores import SUSPENDED, author_class
from sharechatter.functions.text import normalise_text
from sharechatter.functions.times import (
    MICROS_PER_SECOND,
    floor_div,
    seconds_between,
    utc_date,
)
from sharechatter.operators import graphs
from sharechatter.operators.cosharing import repeated_co_shares
from sharechatter.operators.joins import lookup_join
from sharechatter.operators.mentions import explode_symbol_mentions, with_account_class
from sharechatter.operators.similarity import find_similar_sets
from sharechatter.scratch import stage


def copied_text_campaigns(
    posts: DataFrame, accounts: DataFrame, min_authors: int = 3
) -> DataFrame:
    """Find messages posted by at least ``min_authors`` accounts on the same day, ignoring links and mentions."""
    grouped_posts = posts.filter(
        "user_id IS NOT NULL AND created_at IS NOT NULL"
    ).groupBy(
        normalise_text("tweet_text_short").alias("message"),
        utc_date(col("created_at")).alias("post_date"),
        "user_id",
    )
    per_author = grouped_posts.agg(
        count("*").alias("posts"),
        F.min(struct("created_at", "tweet_id")).alias("first"),
        F.max("created_at").alias("last_at"),
    )
    first_post = F.min("first")
    messages = (
        with_account_class(per_author, accounts, census=posts)
        .groupBy("message", "post_date")
        .agg(
            F.sum("posts").alias("posts"),
            count("*").alias("authors"),
            count_if(col("author_class") == "bot").alias("bot_authors"),
            first_post["tweet_id"].alias("first_tweet_id"),
            seconds_between(first_post["created_at"], F.max("last_at")).alias(
                "span_seconds"
            ),
        )
    )
    # Use a single predicate so that the empty-message filter is not pushed down to the scan, where it would
    # normalise every text a second time.
    return messages.filter(when(col("message") != "", col("authors")) >= min_authors)


def link_pairs(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find account pairs that posted two or more of the same links within a minute, with each pair's bot count."""
    classified = pairs = repeated_co_shares(posts)
    for side in "ab":
        classified = with_account_class(
            classified, accounts, f"user_{side}", f"class_{side}", census=pairs
        )
    return classified.select(
        "user_a",
        "user_b",
        "shared_links",
        "post_pairs",
        floor_div(col("min_gap_micros"), MICROS_PER_SECOND).alias("min_gap_seconds"),
        expr("int(class_a = 'bot') + int(class_b = 'bot') AS bots"),
    )


def link_rings(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Assign each account in :func:`link_pairs` to a ring, its connected component in the co-sharing graph."""
    pairs = repeated_co_shares(posts).selectExpr("user_a AS source", "user_b AS target")
    edges = stage(graphs.symmetrize_edges(pairs)).rows
    members = graphs.connected_components(edges).join(
        graphs.compute_degrees(edges), "node"
    )
    statuses = accounts.selectExpr("user_id AS node", "id_str", "cap_english")
    enriched_members = stage(members.join(statuses, "node", "left")).rows
    rings = enriched_members.groupBy("component").agg(
        F.min("node").alias("ring_id"),
        count("*").alias("ring_size"),
        count_if(author_class(col("cap_english")) == "bot").alias("ring_bots"),
        count_if(col("id_str") == SUSPENDED).alias("ring_suspended"),
    )
    return lookup_join(enriched_members, rings, ["component"]).selectExpr(
        "node AS user_id",
        "ring_id",
        "ring_size",
        "degree AS ties",
        "ring_bots",
        "ring_suspended",
    )


def lockstep_accounts(
    posts: DataFrame, min_footprint: int = 5, threshold: float = 0.5
) -> DataFrame:
    """Find account pairs with similar footprints, where a footprint is an account's set of (day, symbol) mentions."""
    valid_posts = posts.filter("user_id IS NOT NULL AND created_at IS NOT NULL")
    mentions = explode_symbol_mentions(
        valid_posts,
        col("user_id").alias("set_id"),
        utc_date(col("created_at")).alias("day"),
    )
    footprints = mentions.select(
        "set_id", concat_ws(" ", unix_date("day"), "symbol").alias("token")
    ).distinct()
    pairs = find_similar_sets(footprints, threshold, min_footprint)
    return pairs.withColumnsRenamed({"set_a": "user_a", "set_b": "user_b"})
