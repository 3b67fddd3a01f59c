"""Collection monitoring: search coverage, missed posts and data integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    upper,
    when,
)

from sharechatter.functions import tags
from sharechatter.functions.scores import has_missing_score, scan_status
from sharechatter.functions.text import is_retweet
from sharechatter.functions.times import MICROS_PER_SECOND, floor_div
from sharechatter.operators.accounts import distinct_authors
from sharechatter.operators.counts import join_counts_to_terms
from sharechatter.operators.joins import join_dimension
from sharechatter.operators.listing import listed_tickers, search_terms
from sharechatter.operators.posts import filter_language, drop_missing_ids
from sharechatter.operators.search import (
    SEARCH_CAP,
    deduplicate_hits,
    match_terms,
    latest_hits_per_term,
)
from sharechatter.operators.timelines import consecutive_gaps
from sharechatter.scratch import stage


def term_matches(
    tickers: DataFrame, deliveries: DataFrame, lang: str | None = "en"
) -> DataFrame:
    """Return the posts matched by each cashtag and hashtag, to compare the two search strategies."""
    terms = search_terms(tickers, "cashtags").union(search_terms(tickers, "hashtags"))
    matches = match_terms(
        filter_language(deliveries, lang).filter("id IS NOT NULL"),
        terms,
        ["cashtags", "hashtags"],
    )
    return matches.groupBy(
        col("term_key").alias("term"), col("id").alias("tweet_id")
    ).agg(
        count_distinct("arrival_id").alias("deliveries"),
        F.min("arrival_id").alias("first_arrival_id"),
    )


def get_latest_posts_per_term(
    terms: DataFrame,
    deliveries: DataFrame,
    cap: int = SEARCH_CAP,
    lang: str | None = "en",
) -> DataFrame:
    """Simulate one search request per term, returning up to ``cap`` latest posts with the term upper-cased."""
    hits = deduplicate_hits(
        match_terms(drop_missing_ids(filter_language(deliveries, lang)), terms)
    )
    latest_hits = latest_hits_per_term(hits, cap)
    return latest_hits.select(
        upper("term").alias("term"),
        "tweet_id",
        "recency_rank",
        "created_at",
        "is_retweet",
    )


def count_posts_lost_to_cap(
    terms: DataFrame,
    deliveries: DataFrame,
    cap: int = SEARCH_CAP,
    lang: str | None = "en",
) -> DataFrame:
    """Count, per term, the posts found by polling and those cut off by the result cap in every round."""
    matches = match_terms(drop_missing_ids(filter_language(deliveries, lang)), terms)
    hits = stage(deduplicate_hits(matches, ["round_no"])).rows
    round_stats = (
        hits.groupBy("term", "round_no")
        .count()
        .groupBy("term")
        .agg(
            F.sum(least("count", lit(cap))).alias("found"),
            count("*").alias("rounds_with_hits"),
            count_if(col("count") > cap).alias("rounds_over_cap"),
        )
    )
    ranked = hits.unionByName(
        latest_hits_per_term(hits, cap, ["round_no"]), allowMissingColumns=True
    )
    found_flags = ranked.groupBy("term", "tweet_id").agg(
        (count("recency_rank") > 0).alias("was_found")
    )
    post_stats = found_flags.groupBy("term").agg(
        count_if("was_found").alias("distinct_found"),
        count_if(~col("was_found")).alias("lost_posts"),
    )
    metric_cols = (
        "found",
        "distinct_found",
        "rounds_with_hits",
        "rounds_over_cap",
        "lost_posts",
    )
    return join_counts_to_terms(
        terms, round_stats.join(post_stats, "term").select("term", *metric_cols)
    )


def compute_ingestion_funnel(
    listing: DataFrame, deliveries: DataFrame, posts: DataFrame, lang: str = "en"
) -> DataFrame:
    """Count, per polling round, the deliveries dropped for each reason and those that became new posts."""
    exploded = deliveries.select(
        "arrival_id",
        "round_no",
        col("id").alias("tweet_id"),
        expr("id IS NULL OR `user`.id IS NULL AS invalid"),
        (~col("lang").eqNullSafe(lang)).alias("other_language"),
        is_retweet("text").alias("retweet"),
        explode_outer(tags.distinct_upper(tags.cashtag_texts(col("entities")))).alias(
            "symbol"
        ),
    )
    matched = join_dimension(
        exploded,
        listed_tickers(listing).withColumn("symbol", col("ticker")),
        ["symbol"],
        "left",
    )
    arrivals = matched.groupBy(*exploded.drop("symbol").columns).agg(
        (count("ticker") == 0).alias("no_ticker")
    )
    drop_reason = coalesce(
        *(
            when(col(reason), reason)
            for reason in ("invalid", "other_language", "no_ticker", "retweet")
        )
    )
    candidate_id = when(drop_reason.isNull(), col("tweet_id"))
    arrival_counts = arrivals.groupBy(
        "round_no", drop_reason.alias("dropped"), candidate_id.alias("tweet_id")
    ).agg(count("*").alias("arrivals"), F.min("arrival_id").alias("first_arrival"))

    # Each post now has at most one row per round, so its window partition stays small however often it was delivered.
    is_first_arrival = col("first_arrival") == F.min("first_arrival").over(
        Window.partitionBy("tweet_id")
    )
    classified = arrival_counts.join(
        posts.selectExpr("tweet_id", "'already_stored' AS stored"), "tweet_id", "left"
    ).select(
        "round_no",
        "arrivals",
        coalesce("dropped", "stored", lit("repeat")).alias("outcome"),
        (is_first_arrival & isnull("dropped") & isnull("stored"))
        .cast("bigint")
        .alias("new"),
    )
    unpivoted = classified.selectExpr(
        "round_no",
        "stack(2, outcome, arrivals - new, 'new', new) AS (outcome, arrivals)",
    )
    outcome_counts = (
        unpivoted.filter("arrivals > 0")
        .groupBy("round_no", "outcome")
        .agg(F.sum("arrivals").alias("arrivals"))
    )
    return outcome_counts.withColumn(
        "round_share",
        col("arrivals") / F.sum("arrivals").over(Window.partitionBy("round_no")),
    )


def summarise_search_health(attempts: DataFrame) -> DataFrame:
    """Summarise, per term, failed attempts, rounds without a success and the longest gap between successes."""
    succeeded_at = when(isnull("error"), col("requested_at")).alias("succeeded_at")
    calls = attempts.select("attempt_id", "search_id", "round_no", "term", succeeded_at)
    succeeded = isnotnull("succeeded_at")
    round_count = count_distinct("round_no")
    summary = (
        calls.distinct()
        .groupBy("term")
        .agg(
            count_distinct("search_id").alias("searches"),
            count("*").alias("attempts"),
            count_if(~succeeded).alias("failed_attempts"),
            round_count.alias("rounds_searched"),
            (round_count - count_distinct(when(succeeded, col("round_no")))).alias(
                "rounds_missed"
            ),
            F.max("succeeded_at").alias("last_success_at"),
        )
    )
    gaps = consecutive_gaps(calls.filter(succeeded).distinct(), "term", "succeeded_at")
    longest_gaps = gaps.groupBy("term").agg(
        floor_div(F.max("gap_micros"), MICROS_PER_SECOND).alias("longest_gap_seconds")
    )
    return summary.join(longest_gaps, "term", "left")


def integrity_audit(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per ``issue`` and offending ``record_id``. The result is empty if all checks pass."""
    post_checks = {
        "no_author": isnull("user_id"),
        "no_time": isnull("created_at"),
        "retweet": is_retweet("tweet_text_short"),
        "post_id_mismatch": expr("NOT tweet_id_str <=> CAST(tweet_id AS STRING)"),
    }
    is_scored = scan_status(col("id_str")) == "scored"
    account_flags = accounts.select(
        "user_id",
        (is_scored & expr("id_str <> CAST(user_id AS STRING)")).alias("wrong_id"),
        (is_scored & has_missing_score()).alias("incomplete"),
    )
    all_users = account_flags.join(
        distinct_authors(posts).withColumn("has_posts", lit(True)), "user_id", "full"
    )
    account_checks = {
        "unregistered_author": isnull("incomplete"),
        "account_without_posts": isnull("has_posts"),
        "account_id_mismatch": col("wrong_id"),
        "incomplete_scores": col("incomplete"),
    }
    post_violations = posts.select(
        explode(tags.matching_condition_names(post_checks)), "tweet_id"
    )
    account_violations = all_users.select(
        explode(tags.matching_condition_names(account_checks)), "user_id"
    )
    return post_violations.union(account_violations).toDF("issue", "record_id")
