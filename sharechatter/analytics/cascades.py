"""Retweet cascades, built by matching the retweets that the collector drops to their original posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, unix_seconds, when

from sharechatter.functions.text import is_retweet, extract_retweeted_text
from sharechatter.functions.times import parse_created_at
from sharechatter.operators.mentions import with_account_class
from sharechatter.operators.prefixes import join_matching_prefixes
from sharechatter.operators.ranking import first_per_key
from sharechatter.operators.timelines import asof_join_forward, running_sums
from sharechatter.scratch import stage


def retweet_cascades(deliveries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each retweet with its ``original_id``, ``delay_seconds`` and position in the original's cascade.

    Payloads do not include the original's id, so it is inferred: the latest original by the first mentioned account
    that starts with the quoted text and was posted at or before the retweet, with ties broken by highest id.
    ``spread_rank`` ranks a cascade's retweets by time, then id, and ``bots_before`` counts the preceding bot
    retweets. Unmatched retweets have only ``tweet_id``, ``user_id`` and ``is_bot`` populated.

    Posts are deduplicated to their first delivery, and dropped if it has no author, text or parseable timestamp.
    """
    posts = stage(_get_first_deliveries(deliveries)).rows
    retweets = posts.filter("is_retweet")
    classified = with_account_class(retweets, accounts, census=retweets).withColumn(
        "is_bot", col("author_class") == "bot"
    )
    joined = _join_originals(classified, posts.filter("NOT is_retweet"), retweets)

    is_bot = col("is_bot").cast("long")
    matched = joined.filter("original_id IS NOT NULL")
    ranked = running_sums(
        matched, "original_id", ["second", "tweet_id"], retweets=lit(1), bots=is_bot
    )
    retweet_cols = ["tweet_id", "user_id", "is_bot"]
    cascades = ranked.select(
        *retweet_cols,
        "original_id",
        "delay_seconds",
        col("total_retweets").alias("cascade_size"),
        col("retweets").alias("spread_rank"),
        (col("bots") - is_bot).alias("bots_before"),
    )
    return cascades.unionByName(
        joined.filter("original_id IS NULL").select(*retweet_cols),
        allowMissingColumns=True,
    )


def _get_first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the first delivery of each post. For retweets, ``author`` and ``text`` refer to the quoted post."""
    projected = deliveries.filter("id IS NOT NULL").selectExpr(
        "id",
        "arrival_id",
        "user.id AS user_id",
        "text",
        "created_at",
        "get(entities.user_mentions.id, 0) AS mentioned",
    )
    first_deliveries = first_per_key(projected, ["id"], ["arrival_id"]).withColumns(
        {
            "second": unix_seconds(parse_created_at(col("created_at"))),
            "is_retweet": is_retweet("text"),
        }
    )
    return first_deliveries.dropna(subset=["user_id", "text", "second"]).select(
        col("id").alias("tweet_id"),
        "user_id",
        "second",
        "is_retweet",
        expr("if(is_retweet, mentioned, user_id) AS author"),
        when(col("is_retweet"), extract_retweeted_text("text"))
        .otherwise(col("text"))
        .alias("text"),
    )


def _join_originals(
    retweets: DataFrame, originals: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Match retweets to originals, using a prefix join to find candidates and an as-of join to pick the latest.

    Neither step builds a per-author cross join of retweets and posts. The as-of join searches forward and picks the
    minimum, so timestamps are negated and ids bitwise-inverted to reverse their sort order.
    """
    prefix_matches = join_matching_prefixes(
        originals, quotes.selectExpr("author", "text AS prefix"), "author"
    )
    candidates = prefix_matches.selectExpr(
        "struct(author, prefix AS text) AS quote",
        "-second AS age",
        "~tweet_id AS rival",
    )
    probes = retweets.selectExpr(
        "tweet_id",
        "user_id",
        "is_bot",
        "struct(author, text) AS quote",
        "-second AS age",
    )
    return asof_join_forward(
        stage(probes).rows, stage(candidates).rows, "quote", "age", ["age", "rival"]
    ).selectExpr(
        "tweet_id",
        "user_id",
        "is_bot",
        "-age AS second",
        "~match.rival AS original_id",
        "match.age - age AS delay_seconds",
    )
