"""Queries that prepare tickers, collect posts and report on collection."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sharechatter.analytics import collection as reports
from sharechatter.functions.scores import scan_status
from sharechatter.functions.tags import cashtag_texts
from sharechatter.jobs import (
    archives,
    collection,
    engagement,
    maintenance,
    screening,
    tickers,
)
from sharechatter.jobs.all_stages import run_all_stages
from sharechatter.jobs.fetching import collect_live
from sharechatter.operators import posts
from sharechatter.operators.listing import (
    cashtag_terms,
    ordinary_shares,
    search_terms,
    to_tickers,
)
from sharechatter.operators.ranking import deduplicate_by_key
from sharechatter.operators.recorded_calls import (
    recorded_fetcher,
    recorded_searches,
    replay_searches,
)
from sharechatter.scratch import scratch_path
from sharechatter.sources import json_lines
from sharechatter.sources.datasets import (
    stream_tables_to_completion,
    create_empty_store,
    read_table,
    read_tables,
    create_temp_store,
)
from sharechatter.sources.listing_files import read_tickers, write_listing
from sharechatter.streaming.polling import follow_rounds


def prepare_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ticker file from a CSV export of the listing and read it back."""
    export_path = scratch_path(spark, "listing")
    ticker_path = scratch_path(spark, "tickers")
    write_listing(read_table(spark, data_dir, "listing"), export_path)
    tickers.prepare_tickers(spark, export_path, ticker_path)
    return read_tickers(spark, ticker_path)


def collect_posts_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one capped search round over all raw posts and return the rows inserted into the post table."""
    listing, raw_posts = read_tables(spark, data_dir, "listing", "raw_posts")
    store = create_temp_store(spark, data_dir)
    tickers.publish_tickers(listing, store.ticker_path)
    return collection.collect_round(
        store, raw_posts, tickers.load_terms(spark, store.ticker_path)
    ).new_posts.rows


def collect_posts_polling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the polling collector over every recorded round and return the resulting post table."""
    listing, raw_posts = read_tables(spark, data_dir, "listing", "raw_posts")
    store = create_temp_store(spark, data_dir)
    terms = cashtag_terms(listing)
    maintenance.maintain(store)
    # The recorded data is complete, so any of its rows can signal that its round is ready to process.
    stream_tables_to_completion(
        spark,
        data_dir,
        partial(follow_rounds, store, terms, lambda: raw_posts),
        "raw_posts",
    )
    posts_with_rounds = store.posts.read().join(
        store.table(collection.POST_ROUNDS).read(), "tweet_id", "left"
    )
    return posts_with_rounds.select(
        "tweet_id",
        "round_no",
        "search_term",
        "user_id",
        "created_at",
        "retweet_count",
        "favorite_count",
    )


def poll_live_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live collector against recorded API responses and return the inserted posts."""
    listing, attempts, results = read_tables(
        spark, data_dir, "listing", "search_attempts", "search_results"
    )
    store = create_temp_store(spark, data_dir)
    searches = recorded_searches(cashtag_terms(listing), attempts, results)
    report = collect_live(
        store,
        searches,
        recorded_fetcher,
        "replay",
        arguments=["attempts", "answer"],
        delay=0,
    )
    search_cols = ["round_no", "search_id", "search_term"]
    return report.new_posts.select(
        "tweet_id",
        *search_cols,
        "user_id",
        "tweet_text_short",
        "created_at",
        "favorite_count",
    )


def listing_to_scored_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three stages on an empty store and return each author's post count and main scores."""
    store = create_empty_store(spark)
    run_all_stages(
        store, *read_tables(spark, data_dir, "listing", "raw_posts", "score_responses")
    )
    author_stats = (
        store.posts.read()
        .groupBy("user_id")
        .agg(F.count("*").alias("posts"), F.min("tweet_id").alias("first_tweet_id"))
    )
    status = scan_status(col("id_str")).alias("status")
    return author_stats.join(store.accounts.read(), "user_id").select(
        *author_stats.columns,
        status,
        "screen_name",
        "cap_english",
        "cap_universal",
        "raw_eng_overall",
    )


def backfill_post_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the post table from the archive and return the inserted posts with their source file names."""
    listing, lines = read_tables(spark, data_dir, "listing", "post_lines")
    store = create_temp_store(spark, data_dir)
    new_posts = archives.backfill(
        store, json_lines.parse_post_lines(lines), cashtag_terms(listing)
    )
    return new_posts.select(
        "tweet_id",
        "user_id",
        "tweet_text_short",
        "created_at",
        "retweet_count",
        "cashtags",
        "search_term",
        "file_name",
    )


def read_post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the post archive from files and return each non-blank line's main fields or its rejection reason."""
    archive_dir = scratch_path(spark, "archive")
    json_lines.write_lines(read_table(spark, data_dir, "post_lines"), archive_dir)
    lines = archives.quarantine_corrupt_lines(
        create_empty_store(spark), json_lines.read_posts(spark, archive_dir)
    )
    return lines.select(
        "status",
        col("id").alias("tweet_id"),
        col("user.id").alias("user_id"),
        "text",
        "lang",
        "retweet_count",
        "possibly_sensitive",
        cashtag_texts(col("entities")).alias("cashtags"),
        "bad_line",
    )


def flatten_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw posts by ``arrival_id`` and flatten them to the post table schema."""
    raw_posts = deduplicate_by_key(
        read_table(spark, data_dir, "raw_posts"), "arrival_id"
    )
    return posts.flatten_posts(raw_posts, keep=["arrival_id"])


def validate_post_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw posts for a table with 255-character columns and return each one's rejection reason, if any."""
    validated_posts = screening.validate_posts(
        read_table(spark, data_dir, "raw_posts"), scratch_path(spark, "screened")
    )
    return validated_posts.select(
        "arrival_id", "tweet_id", "reject_reason", "long_columns"
    )


def round_start_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge retweets, register authors and return one row with the table row counts before and after."""
    report = asdict(maintenance.maintain(create_temp_store(spark, data_dir)))
    return spark.range(1, numPartitions=1).selectExpr(
        *(f"{count}L AS {name}" for name, count in report.items())
    )


def purge_stored_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete any remaining retweets and return the resulting post table."""
    store = create_temp_store(spark, data_dir)
    maintenance.purge_retweets(store)
    return store.posts.read().select(
        "tweet_id", "user_id", "tweet_text_short", "search_term"
    )


def register_new_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the authors of all stored posts and return the account table with new accounts flagged."""
    store = create_temp_store(spark, data_dir)
    new_accounts = maintenance.register_authors(
        store, store.posts.read()
    ).rows.selectExpr("user_id", "true AS is_new")
    return (
        store.accounts.read()
        .join(new_accounts, "user_id", "left")
        .selectExpr(
            "user_id",
            "id_str",
            "screen_name",
            "cap_english",
            "is_new IS NOT NULL AS is_new",
        )
    )


def refresh_post_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each post's latest retweet and like counts and return them with the changes from the stored counts."""
    store = create_temp_store(spark, data_dir)
    engagement.upsert_engagement_counts(store, read_table(spark, data_dir, "raw_posts"))
    return engagement.compute_engagement_deltas(store)


def match_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English posts matching each cashtag and hashtag, to compare the two search methods."""
    listing, raw_posts = read_tables(spark, data_dir, "listing", "raw_posts")
    return reports.term_matches(to_tickers(ordinary_shares(listing)), raw_posts)


def newest_posts_per_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 300 English posts per cashtag, as a single search request would."""
    listing, raw_posts = read_tables(spark, data_dir, "listing", "raw_posts")
    return reports.get_latest_posts_per_term(cashtag_terms(listing), raw_posts)


def found_per_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts found by polling and the posts missed because of the result limit, per search term."""
    listing, raw_posts = read_tables(spark, data_dir, "listing", "raw_posts")
    return reports.count_posts_lost_to_cap(
        search_terms(to_tickers(ordinary_shares(listing))), raw_posts
    )


def collection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw posts by polling round and ingestion outcome, so that every dropped payload is accounted for."""
    return reports.compute_ingestion_funnel(
        *read_tables(spark, data_dir, "listing", "raw_posts", "stored_posts")
    )


def search_health_per_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report collection gaps per term: failed requests, missed rounds and the longest interval between successes."""
    return reports.summarise_search_health(
        read_table(spark, data_dir, "search_attempts")
    )


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored posts and accounts that fail integrity checks and need repair before analysis."""
    return reports.integrity_audit(
        *read_tables(spark, data_dir, "stored_posts", "accounts")
    )


def fetch_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every logged search under the retry policy and return its posts and outcome."""
    return replay_searches(read_table(spark, data_dir, "search_attempts"))
