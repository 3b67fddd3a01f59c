"""Queries on listed shares and the posts that mention them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sharechatter.analytics import (
    listings,
    market,
    sentiment,
    sketches,
    tickers,
    validity,
)
from sharechatter.jobs.reach import rebuild_daily_reach
from sharechatter.sources.datasets import read_table, read_tables, create_temp_store


def dedup_listing_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the listing to one ordinary share per company, so that no company is searched twice."""
    return listings.select_one_share_per_company(read_table(spark, data_dir, "listing"))


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers added, removed or changed in each monthly listing, to show which search terms to update."""
    return listings.diff_editions(read_table(spark, data_dir, "listing_history"))


def mentions_by_listing_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute mentions to the company listed at the time of the post, to avoid survivorship bias."""
    return listings.count_mentions_by_edition(
        *read_tables(spark, data_dir, "listing_history", "stored_posts")
    )


def ticker_bot_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportion of each ticker's scored posts that come from bots."""
    return tickers.bot_share(
        *read_tables(spark, data_dir, "listing", "stored_posts", "accounts")
    )


def ticker_bot_share_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uncertainty in each ticker's bot share due to unscored and high-volume authors."""
    return validity.bot_share_uncertainty(
        *read_tables(spark, data_dir, "listing", "stored_posts", "accounts")
    )


def search_term_undercount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many of each ticker's posts are attributed to another search term."""
    return validity.search_term_undercount(
        *read_tables(spark, data_dir, "listing", "stored_posts")
    )


def ticker_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily time series per ticker for comparison with market data."""
    return tickers.daily_activity(
        *read_tables(spark, data_dir, "listing", "stored_posts", "accounts")
    )


def ticker_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily spikes in each ticker's post volume relative to the previous week, with bot post counts."""
    return tickers.volume_spikes(
        *read_tables(spark, data_dir, "listing", "stored_posts", "accounts")
    )


def top_authors_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's top ten authors by post count, with bot scores, to show who dominates its mentions."""
    return tickers.top_authors(
        *read_tables(spark, data_dir, "listing", "stored_posts", "accounts")
    )


def top_hashtags_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hashtags that co-occur most often with each ticker."""
    return tickers.top_hashtags(
        *read_tables(spark, data_dir, "listing", "stored_posts")
    )


def cashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and bot posts for each pair of tickers mentioned together."""
    return tickers.cooccurrence(
        *read_tables(spark, data_dir, "listing", "stored_posts", "accounts")
    )


def cashtag_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily bullishness per symbol for bot, human and unscored authors."""
    return sentiment.daily_sentiment(
        *read_tables(spark, data_dir, "stored_posts", "accounts")
    )


def unlisted_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mentioned cashtags missing from the ticker list: foreign symbols and shares dropped during cleaning."""
    return tickers.unlisted_symbols(
        *read_tables(spark, data_dir, "listing", "stored_posts")
    )


def ticker_returns_vs_bot_talk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead, lag and same-session correlations of bot and human post counts with price and volume changes."""
    return market.returns_vs_talk(
        *read_tables(spark, data_dir, "daily_prices", "stored_posts", "accounts")
    )


def surge_abnormal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute abnormal returns around each surge in posts, with bot post counts, to detect pump-and-dump activity."""
    return market.surge_returns(
        *read_tables(spark, data_dir, "daily_prices", "stored_posts", "accounts")
    )


def author_tip_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise forward returns of the tickers each author mentioned, with the author's bot score."""
    return market.tip_records(
        *read_tables(spark, data_dir, "daily_prices", "stored_posts", "accounts")
    )


def approx_ticker_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors per symbol, weekly and overall, from persisted daily sketches."""
    return sketches.estimate_reach_by_period(
        rebuild_daily_reach(create_temp_store(spark, data_dir))
    )


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate follower count quantiles for each symbol's posts, by author class."""
    return sketches.follower_quantiles(
        *read_tables(spark, data_dir, "stored_posts", "accounts")
    )


def approx_frequent_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent hashtags in the raw feed without keeping a counter for every rare hashtag."""
    return sketches.find_frequent_hashtags(read_table(spark, data_dir, "raw_posts"))
