"""Queries on author behaviour, coordination and networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sharechatter.analytics import authors, cascades, coordination, network, tickers
from sharechatter.sources.datasets import read_table, read_tables


def author_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's volume, cadence, links, replies and cashtag stuffing to complement the bot score."""
    return authors.activity_profiles(read_table(spark, data_dir, "stored_posts"))


def author_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each author's profile version history to detect renamed and repurposed accounts."""
    return authors.build_profile_history(read_table(spark, data_dir, "raw_posts"))


def account_creation_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count authors and bots by account creation month."""
    return authors.creation_cohorts(
        *read_tables(spark, data_dir, "stored_posts", "accounts")
    )


def market_hours_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize when bots and humans post, in the exchange's local time."""
    return authors.market_hours(
        *read_tables(spark, data_dir, "stored_posts", "accounts")
    )


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posts, authors and engagement by month, app and author class, with all subtotals."""
    return authors.activity_cube(
        *read_tables(spark, data_dir, "stored_posts", "accounts")
    )


def link_host_bot_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hosts that posts link to, with the share of bot activity for each."""
    return authors.link_hosts(*read_tables(spark, data_dir, "stored_posts", "accounts"))


def human_response_to_bot_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count human posts on a symbol in the hour before and after each bot post, to test whether bots lead."""
    return tickers.human_response(
        *read_tables(spark, data_dir, "stored_posts", "accounts")
    )


def copied_text_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages posted by several accounts on the same day, which indicates a promotion campaign."""
    return coordination.copied_text_campaigns(
        *read_tables(spark, data_dir, "stored_posts", "accounts")
    )


def coordinated_link_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs that repeatedly post the same link within a minute, which suggests a single operator."""
    return coordination.link_pairs(
        *read_tables(spark, data_dir, "stored_posts", "accounts")
    )


def link_sharing_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that repeatedly post the same links at the same time, and count their bots."""
    return coordination.link_rings(
        *read_tables(spark, data_dir, "stored_posts", "accounts")
    )


def approx_lockstep_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs that mention nearly the same symbols on the same days, even with different text."""
    return coordination.lockstep_accounts(read_table(spark, data_dir, "stored_posts"))


def mention_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count replies and mentions between bot, human and unscored accounts, to see whether humans engage with bots."""
    return network.mention_flows(
        *read_tables(spark, data_dir, "stored_posts", "accounts")
    )


def mention_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's influence in the mention network with its bot score, to identify influential bots."""
    return network.influence_rank(
        *read_tables(spark, data_dir, "stored_posts", "accounts")
    )


def propagate_bot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bot scores for unscored accounts from their mention neighbours, to prioritize future scans."""
    return network.estimated_scores(
        *read_tables(spark, data_dir, "stored_posts", "accounts")
    )


def mention_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's core depth in the mention network, to see whether bots reach its dense core."""
    return network.core_depth(*read_tables(spark, data_dir, "stored_posts", "accounts"))


def reply_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each post to the root of its reply thread."""
    return network.reply_threads(read_table(spark, data_dir, "stored_posts"))


def retweet_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered retweet with its original post and cascade position, to see whether bots amplify first."""
    return cascades.retweet_cascades(
        *read_tables(spark, data_dir, "raw_posts", "accounts")
    )
