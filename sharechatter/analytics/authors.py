"""Author behaviour metrics, per author and per author class."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    grouping_id,
    hour,
    isnotnull,
    lit,
    max_by,
    percentile,
    struct,
    trunc,
    weekday,
    when,
)

from sharechatter.functions.tags import distinct_upper
from sharechatter.functions.text import extract_url_host
from sharechatter.functions.times import (
    SECONDS_PER_DAY,
    EXCHANGE_ZONE,
    MICROS_PER_SECOND,
    seconds_between,
    utc_date,
    to_local_time,
)
from sharechatter.operators.mentions import (
    sum_for_class,
    explode_symbol_mentions,
    with_account_class,
)
from sharechatter.operators.timelines import consecutive_gaps, build_version_history

# Inclusive weekday (1 is Monday) and hour ranges of the exchange's trading session.
TRADING_WEEKDAYS = (1, 5)
TRADING_HOURS = (10, 15)

PROFILE_FIELDS = ("screen_name", "name", "location", "description")


def activity_profiles(posts: DataFrame) -> DataFrame:
    """Return per-author post volume, cashtag stuffing, link and reply shares, cadence and latest follower count.

    The median gap between posts is exact and needs one counter per distinct gap. The gaps sum to at most the
    observed time span, so even ten years of posts yield only about 25,000 distinct whole-second values.
    """
    authored_posts = posts.filter("user_id IS NOT NULL")
    recency_key = when(isnotnull("created_at"), struct("created_at", "tweet_id"))
    post_stats = authored_posts.groupBy("user_id").agg(
        count("*").alias("posts"),
        F.max(coalesce(array_size(distinct_upper("cashtags")), lit(0))).alias(
            "max_symbols_per_post"
        ),
        (count("url_in_tweet") / count("*")).alias("link_share"),
        (count("in_reply_to_status_id") / count("*")).alias("reply_share"),
        count_distinct(utc_date(col("created_at"))).alias("active_days"),
        max_by("followers_count", recency_key).alias("latest_followers"),
    )
    symbol_counts = (
        explode_symbol_mentions(authored_posts, "user_id")
        .groupBy("user_id")
        .agg(count_distinct("symbol").alias("symbols"))
    )
    median_gap = percentile("gap_micros", 0.5, col("times")) / MICROS_PER_SECOND
    gaps = consecutive_gaps(authored_posts, "user_id", "created_at")
    gap_stats = gaps.groupBy("user_id").agg(median_gap.alias("median_gap_seconds"))
    return (
        post_stats.join(symbol_counts, "user_id", "left")
        .join(gap_stats, "user_id", "left")
        .selectExpr(
            "user_id",
            "posts",
            "coalesce(symbols, 0) AS symbols",
            "max_symbols_per_post",
            "link_share",
            "reply_share",
            "active_days",
            "median_gap_seconds",
            "latest_followers",
        )
    )


def build_profile_history(deliveries: DataFrame) -> DataFrame:
    """Return each author's profile versions with their validity periods (SCD Type 2), to detect renamed accounts."""
    snapshots = deliveries.filter("`user`.id IS NOT NULL").selectExpr(
        "`user`.id AS user_id",
        "fetched_at",
        "arrival_id",
        *(f"`user`.{field}" for field in PROFILE_FIELDS),
    )
    return build_version_history(
        snapshots.distinct(), "user_id", "fetched_at", "arrival_id", PROFILE_FIELDS
    )


def creation_cohorts(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate authors by account creation month, since bot farms register their accounts in batches.

    ``mean_days_to_first_post`` is the mean time from registration to an author's first stored post.
    """
    per_author = (
        posts.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.min("date_user_created").alias("registered"),
            F.min("created_at").alias("first_post"),
            count("*").alias("posts"),
        )
    )
    days_to_first_post = (
        seconds_between(col("registered"), col("first_post")) / SECONDS_PER_DAY
    )
    cohort = trunc(utc_date(col("registered")), "month").alias("cohort")
    cohorts = (
        with_account_class(per_author, accounts)
        .groupBy(cohort)
        .agg(
            count("*").alias("authors"),
            F.sum("posts").alias("posts"),
            *(
                count_if(col("author_class") == label).alias(f"{label}_authors")
                for label in ("bot", "human")
            ),
            avg(days_to_first_post).alias("mean_days_to_first_post"),
        )
    )
    return cohorts.withColumn(
        "bot_share", expr("try_divide(bot_authors, bot_authors + human_authors)")
    )


def market_hours(
    posts: DataFrame, accounts: DataFrame, zone: str = EXCHANGE_ZONE
) -> DataFrame:
    """Return each author class's distribution of posts by weekday and hour, in the exchange's time zone."""
    local_time = to_local_time(col("created_at"), zone)
    by_author_hour = posts.filter("created_at IS NOT NULL").groupBy(
        "user_id",
        (weekday(local_time) + 1).alias("local_weekday"),
        hour(local_time).alias("local_hour"),
    )
    in_session = col("local_weekday").between(*TRADING_WEEKDAYS) & col(
        "local_hour"
    ).between(*TRADING_HOURS)
    by_class = with_account_class(by_author_hour.count(), accounts).groupBy(
        "author_class", "local_weekday", "local_hour", in_session.alias("in_session")
    )
    class_share = col("posts") / F.sum("posts").over(Window.partitionBy("author_class"))
    return by_class.agg(F.sum("count").alias("posts")).withColumn(
        "class_share", class_share
    )


def activity_cube(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate posts, authors and engagement by month, source app and author class, with all subtotals.

    ``rolled_up`` is the grouping ID bitmask (4 for month, 2 for app, 1 for class), which distinguishes subtotals
    from null dimension values. The cube expands each row eightfold, so its input is pre-aggregated to one row
    per author, month and app.
    """
    post_month = trunc(utc_date(col("created_at")), "month").alias("post_month")
    per_author = posts.groupBy(post_month, "source", "user_id").agg(
        count("*").alias("posts"),
        count("url_in_tweet").alias("link_posts"),
        expr("sum(coalesce(favorite_count, 0)) AS likes"),
        expr("sum(coalesce(retweet_count, 0)) AS retweets"),
    )
    dimensions = ("post_month", "source", "author_class")
    cube = (
        with_account_class(per_author, accounts)
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            count_distinct("user_id").alias("authors"),
            *(
                F.sum(metric).alias(metric)
                for metric in ("posts", "link_posts", "likes", "retweets")
            ),
        )
    )
    return cube.select(
        "rolled_up", *dimensions, "posts", "authors", "link_posts", "likes", "retweets"
    )


def link_hosts(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count posts, links and authors per URL host, with the bot share of posts classified as bot or human."""
    per_author = (
        posts.filter("url_in_tweet IS NOT NULL")
        .groupBy("url_in_tweet", "user_id")
        .count()
    )
    with_host = per_author.withColumn("host", extract_url_host("url_in_tweet")).filter(
        "host IS NOT NULL"
    )
    host_stats = (
        with_account_class(with_host, accounts, census=posts)
        .groupBy("host")
        .agg(
            F.sum("count").alias("posts"),
            count_distinct("url_in_tweet").alias("links"),
            count_distinct("user_id").alias("authors"),
            sum_for_class("bot", "count").alias("bot_posts"),
            sum_for_class("human", "count").alias("human_posts"),
        )
    )
    return host_stats.withColumn(
        "bot_share", expr("try_divide(bot_posts, bot_posts + human_posts)")
    )
