"""Per-ticker metrics on post volume, authors and bot activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    expr,
    lead,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    try_divide,
    unix_date,
    when,
)

from sharechatter.functions.scores import SUSPENDED, author_class, probability_or_null
from sharechatter.functions.tags import distinct_lower, distinct_upper
from sharechatter.functions.times import SECONDS_PER_HOUR, utc_date
from sharechatter.operators.joins import join_dimension
from sharechatter.operators.listing import listed_tickers
from sharechatter.operators.mentions import (
    sum_for_class,
    classify_posts,
    explode_symbol_mentions,
    ticker_mentions,
    with_account_class,
)
from sharechatter.operators.ranking import top_per_key
from sharechatter.operators.timelines import add_window_counts
from sharechatter.scratch import stage

_DAYS_PER_WEEK = 7


def bot_share(listing: DataFrame, posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return post counts, author counts and the bot share for every ticker, including those with no mentions."""
    per_author = (
        ticker_mentions(posts, listing, "user_id").groupBy("ticker", "user_id").count()
    )
    zero_counts = listed_tickers(listing).withColumn("count", lit(0))
    with_scores = per_author.join(
        accounts.select("user_id", "id_str", "cap_english"), "user_id", "left"
    )
    count = col("count")
    cap = probability_or_null(col("cap_english"))
    classified = with_scores.unionByName(
        zero_counts, allowMissingColumns=True
    ).withColumn("author_class", author_class(cap))
    scored_posts = F.sum(when(cap.isNotNull(), count).otherwise(0))
    return classified.groupBy("ticker").agg(
        F.sum(count).alias("posts"),
        F.count("user_id").alias("authors"),
        scored_posts.alias("scored_posts"),
        sum_for_class("bot", "count").alias("bot_posts"),
        count_if(col("author_class") == "bot").alias("bot_authors"),
        F.sum(when(col("id_str") == SUSPENDED, count).otherwise(0)).alias(
            "suspended_posts"
        ),
        try_divide(sum_for_class("bot", "count"), scored_posts).alias("bot_share"),
        try_divide(F.sum(cap * count), scored_posts).alias("mean_cap"),
    )


def daily_activity(
    listing: DataFrame, posts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return one row per ticker and day from its first post to its last, zero-filling days with no posts."""
    metrics = ("posts", "authors", "bot_posts", "likes")
    date_window = Window.partitionBy("ticker").orderBy("post_date")
    fill_end_date = coalesce(
        date_sub(lead("post_date").over(date_window), 1), "post_date"
    )
    daily = _aggregate_daily_activity(listing, posts, accounts).withColumn(
        "until", fill_end_date
    )
    exploded = daily.select(
        "ticker",
        *metrics,
        posexplode(sequence("post_date", "until")).alias("lull", "post_date"),
    )
    zero_filled = exploded.selectExpr(
        "ticker",
        "post_date",
        *(f"if(lull = 0, {name}, 0) AS {name}" for name in metrics),
    )
    return zero_filled.withColumn(
        "posts_7d", F.sum("posts").over(date_window.rowsBetween(1 - _DAYS_PER_WEEK, 0))
    )


def volume_spikes(
    listing: DataFrame,
    posts: DataFrame,
    accounts: DataFrame,
    min_posts: int = 5,
    min_lift: int = 3,
) -> DataFrame:
    """Find days when a ticker has at least ``min_posts`` posts and ``min_lift`` times the prior week's daily mean."""
    prior_week = (
        Window.partitionBy("ticker")
        .orderBy(unix_date("post_date"))
        .rangeBetween(-_DAYS_PER_WEEK, -1)
    )
    with_baseline = _aggregate_daily_activity(listing, posts, accounts).withColumns(
        {
            f"prior_{name}": coalesce(F.sum(name).over(prior_week), lit(0))
            for name in ("posts", "bot_posts")
        }
    )
    weekly_rate = _DAYS_PER_WEEK * col("posts")
    spikes = with_baseline.filter(
        (col("posts") >= min_posts) & (weekly_rate >= min_lift * col("prior_posts"))
    )
    lift = try_divide(weekly_rate, "prior_posts").alias("lift")
    return spikes.select(
        "ticker",
        "post_date",
        "posts",
        "prior_posts",
        lift,
        "bot_posts",
        "prior_bot_posts",
    )


def top_authors(
    listing: DataFrame, posts: DataFrame, accounts: DataFrame, k: int = 10
) -> DataFrame:
    """Return each ticker's top ``k`` authors by post count, with their share of its posts and their bot score."""
    mentions = ticker_mentions(posts.filter("user_id IS NOT NULL"), listing, "user_id")
    per_author = mentions.groupBy("ticker", "user_id").agg(F.count("*").alias("posts"))
    totals = per_author.groupBy("ticker").agg(F.sum("posts").alias("total"))
    ranked = top_per_key(
        per_author, ["ticker"], [desc("posts"), "user_id"], k, "author_rank"
    )
    enriched = ranked.join(totals, "ticker").join(
        accounts.select("user_id", "cap_english"), "user_id", "left"
    )
    post_share = (col("posts") / col("total")).alias("post_share")
    return enriched.select(
        "ticker", "user_id", "author_rank", "posts", post_share, "cap_english"
    )


def top_hashtags(listing: DataFrame, posts: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` hashtags that most often co-occur with each ticker, excluding the ticker itself."""
    tagged_posts = posts.filter(size("hashtags") > 0)
    mentions = ticker_mentions(
        tagged_posts, listing, "user_id", distinct_lower("hashtags").alias("hashtag")
    )
    pairs = mentions.withColumn("hashtag", explode("hashtag")).filter(
        "hashtag <> lower(ticker)"
    )
    pair_counts = pairs.groupBy("ticker", "hashtag").agg(
        F.count("*").alias("posts"), count_distinct("user_id").alias("authors")
    )
    ranked = top_per_key(
        pair_counts, ["ticker"], [desc("posts"), "hashtag"], k, "tag_rank"
    )
    return ranked.select("ticker", "hashtag", "tag_rank", "posts", "authors")


def cooccurrence(
    listing: DataFrame, posts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the post count, bot post count and Jaccard index for each pair of tickers mentioned in the same post.

    Posts are pre-aggregated by symbol set so that each set is exploded only once. Only listed tickers are
    paired, so the size of the listing bounds both the number of pairs per post and the size of the result.
    """
    grouped = posts.groupBy(
        sort_array(distinct_upper("cashtags")).alias("symbols"), "user_id"
    )
    per_author = grouped.agg(
        F.count("*").alias("posts"), F.min("tweet_id").alias("basket")
    )
    per_symbol_set = (
        with_account_class(per_author, accounts, census=posts)
        .groupBy("symbols")
        .agg(
            F.min("basket").alias("basket"),
            F.sum("posts").alias("posts"),
            sum_for_class("bot", "posts").alias("bot_posts"),
        )
    )
    basket_items = per_symbol_set.select(
        "basket", "posts", "bot_posts", explode("symbols").alias("ticker")
    )
    listed = stage(
        join_dimension(basket_items, listed_tickers(listing), ["ticker"], "left_semi")
    ).rows

    baskets = listed.groupBy("basket", "posts", "bot_posts").agg(
        sort_array(collect_list("ticker")).alias("all")
    )
    exploded = baskets.select("*", posexplode("all").alias("place", "ticker_a"))
    pairs = exploded.withColumn(
        "ticker_b", explode(expr("slice(`all`, place + 2, size(`all`))"))
    )
    pair_counts = pairs.groupBy("ticker_a", "ticker_b").agg(
        *(F.sum(name).alias(name) for name in ("posts", "bot_posts"))
    )
    totals = listed.groupBy("ticker").agg(F.sum("posts"))
    for side in "ab":
        pair_counts = pair_counts.join(
            totals.toDF(f"ticker_{side}", f"posts_{side}"), f"ticker_{side}"
        )
    jaccard = "posts / (posts_a + posts_b - posts) AS jaccard"
    return pair_counts.selectExpr(
        "ticker_a", "ticker_b", "posts", "bot_posts", "posts_a", "posts_b", jaccard
    )


def unlisted_symbols(listing: DataFrame, posts: DataFrame) -> DataFrame:
    """Return mentioned symbols that match no listed ticker; ``in_listing`` flags those dropped during cleaning."""
    mentions = explode_symbol_mentions(posts, "user_id", "created_at")
    unmatched = join_dimension(
        mentions, listed_tickers(listing).toDF("symbol"), ["symbol"], "left_anti"
    )
    symbol_stats = unmatched.groupBy("symbol").agg(
        F.count("*").alias("posts"),
        count_distinct("user_id").alias("authors"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )
    listing_codes = listing.selectExpr(
        "upper(asx_code) AS symbol", "true AS in_listing"
    ).distinct()
    return symbol_stats.join(listing_codes, "symbol", "left").selectExpr(
        "symbol",
        "in_listing IS NOT NULL AS in_listing",
        "posts",
        "authors",
        "first_seen",
        "last_seen",
    )


def human_response(
    posts: DataFrame, accounts: DataFrame, seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Count human posts within ``seconds`` before and after each bot post, per symbol, to show whether bots lead."""
    classified = classify_posts(
        posts.filter("created_at IS NOT NULL"), accounts, "created_at", "cashtags"
    )
    scored = classified.filter("author_class <> 'unscored'")
    per_timestamp = (
        explode_symbol_mentions(scored, "created_at", "author_class")
        .groupBy("symbol", "created_at")
        .agg(
            expr("count_if(author_class = 'bot') AS bots"),
            expr("count_if(author_class = 'human') AS humans"),
        )
    )
    bot_windows = add_window_counts(
        per_timestamp, "symbol", "created_at", "humans", seconds
    ).filter("bots > 0")
    return bot_windows.groupBy("symbol").agg(
        expr("sum(bots) AS bot_posts"),
        expr("sum(bots * before) AS humans_before"),
        expr("sum(bots * after) AS humans_after"),
        expr("sum(if(after > before, bots, 0)) AS followed_by_rise"),
    )


def _aggregate_daily_activity(
    listing: DataFrame, posts: DataFrame, accounts: DataFrame
) -> DataFrame:
    post_date = utc_date(col("created_at")).alias("post_date")
    mentions = ticker_mentions(
        posts.filter("created_at IS NOT NULL"),
        listing,
        post_date,
        "user_id",
        "favorite_count",
    )
    per_author = mentions.groupBy("ticker", "post_date", "user_id").agg(
        F.count("*").alias("posts"), expr("sum(coalesce(favorite_count, 0)) AS likes")
    )
    return (
        with_account_class(per_author, accounts, census=posts)
        .groupBy("ticker", "post_date")
        .agg(
            F.sum("posts").alias("posts"),
            F.count("user_id").alias("authors"),
            sum_for_class("bot", "posts").alias("bot_posts"),
            F.sum("likes").alias("likes"),
        )
    )
