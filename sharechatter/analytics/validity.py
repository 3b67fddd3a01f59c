"""Uncertainty and bias checks for bot share estimates, and scan priorities for improving coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    sqrt,
    try_divide,
    when,
)

from sharechatter.operators.accounts import pending_accounts
from sharechatter.operators.joins import join_dimension
from sharechatter.operators.mentions import (
    sum_for_class,
    ticker_mentions,
    with_account_class,
)


def bot_share_uncertainty(
    listing: DataFrame, posts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return each mentioned ticker's bot share with its missing-data bounds and sampling error.

    ``lowest_share`` and ``highest_share`` assume that all unscored authors are humans or bots, respectively.
    ``standard_error`` is clustered by author, since all of an author's posts share a class; it requires at
    least two scored authors. ``effective_authors`` is the effective sample size: the number of equally active
    authors that would carry as much evidence. It is close to 1 when one account dominates.
    """
    per_author = (
        ticker_mentions(posts, listing, "user_id").groupBy("ticker", "user_id").count()
    )
    classified = with_account_class(per_author, accounts).withColumn(
        "square", F.pow("count", 2)
    )
    totals = classified.groupBy("ticker").agg(
        F.sum("count").alias("posts"),
        count_if(col("author_class") != "unscored").alias("scored_authors"),
        *(
            sum_for_class(label, name).alias(f"{label}_{name}")
            for label in ("bot", "human")
            for name in ("count", "square")
        ),
    )
    scored_posts = col("bot_count") + col("human_count")
    num_authors = col("scored_authors")
    share = try_divide("bot_count", scored_posts)
    residual_sum_sq = (
        col("bot_square") * (1 - share) ** 2 + col("human_square") * share**2
    )
    return totals.select(
        "ticker",
        "posts",
        "scored_authors",
        share.alias("bot_share"),
        (col("bot_count") / col("posts")).alias("lowest_share"),
        (1 - col("human_count") / col("posts")).alias("highest_share"),
        when(
            num_authors > 1,
            sqrt(residual_sum_sq * num_authors / (num_authors - 1)) / scored_posts,
        ).alias("standard_error"),
        try_divide(scored_posts**2, col("bot_square") + col("human_square")).alias(
            "effective_authors"
        ),
    )


def search_term_undercount(listing: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the share of each mentioned ticker's posts that counting by ``search_term`` would miss.

    A post is attributed only to the first search term that returned it, so tickers late in the listing are
    undercounted.
    """
    counts = (
        ticker_mentions(posts, listing, "search_term")
        .groupBy("ticker")
        .agg(
            count("*").alias("posts"),
            expr("count_if(upper(search_term) = '$' || ticker) AS credited_posts"),
        )
    )
    return counts.withColumn("missed_share", 1 - col("credited_posts") / col("posts"))


def scan_priorities(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rank pending accounts by the number of stored posts that scanning each one would cover.

    Accounts with the same post count share a ``priority``. ``scans_needed`` is the number of calls required to
    scan every account of that priority or higher, and ``posts_covered`` is the fraction of all pending posts
    those scans cover.
    """
    post_counts = posts.groupBy("user_id").agg(count("*").alias("posts"))
    pending = (
        pending_accounts(accounts)
        .select("user_id")
        .join(post_counts, "user_id", "left")
        .fillna({"posts": 0})
    )
    # n posts yield at most about sqrt(2n) distinct counts, so the unpartitioned windows below stay small.
    tiers = pending.groupBy("posts").agg(
        count("*").alias("accounts"), F.sum("posts").alias("tier_posts")
    )
    running_window = Window.orderBy(desc("posts"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_scans = F.sum("accounts").over(running_window)
    ranked = tiers.select(
        "posts",
        (cumulative_scans - col("accounts") + 1).alias("priority"),
        cumulative_scans.alias("scans_needed"),
        try_divide(
            F.sum("tier_posts").over(running_window),
            F.sum("tier_posts").over(full_window),
        ).alias("posts_covered"),
    )
    return join_dimension(pending, ranked, ["posts"]).select("user_id", *ranked.columns)
