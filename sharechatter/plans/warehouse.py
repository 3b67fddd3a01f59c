"""Queries that load the stored posts and accounts into catalog tables and run jobs against them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from sharechatter import schemas
from sharechatter.functions.times import EXCHANGE_ZONE
from sharechatter.jobs import erasure, warehouse_imports, warehouse_rounds, warehousing
from sharechatter.operators.accounts import find_deleted_accounts
from sharechatter.operators.joins import lookup_join
from sharechatter.operators.listing import cashtag_terms
from sharechatter.plans.scoring import SEED
from sharechatter.scratch import scratch_path
from sharechatter.sources.datasets import (
    stream_tables_to_completion,
    read_table,
    read_tables,
    create_temp_warehouse,
)
from sharechatter.sources.journal import Journal
from sharechatter.sources.json_lines import parse_post_lines
from sharechatter.streaming.warehousing import follow_rounds, ingest_posts


def catalog_store_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each post and author from the feed in the catalog tables, returning a match flag and the main columns."""
    warehouse = create_temp_warehouse(spark, data_dir)
    deliveries = read_table(spark, data_dir, "raw_posts")
    posts = warehousing.look_up_posts(warehouse, deliveries.select("id"))
    accounts = warehousing.look_up_accounts(warehouse, deliveries.select("user.id"))
    return posts.unionByName(accounts, allowMissingColumns=True)


def catalog_collect_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and score the feed in the catalog tables, then return each account's status and post count."""
    listing, deliveries, responses = read_tables(
        spark, data_dir, "listing", "raw_posts", "score_responses"
    )
    warehouse = create_temp_warehouse(spark, data_dir)
    warehousing.collect(warehouse, deliveries, cashtag_terms(listing))
    warehousing.settle_accounts(warehouse, responses)
    return spark.sql(f"""WITH written AS (
            SELECT user_id, count(*) AS posts, max(tweet_id) AS last_tweet_id
            FROM {warehouse.posts.name} GROUP BY user_id)
        SELECT user_id, id_str, cap_english, date_updated_iso, coalesce(posts, 0) AS posts, last_tweet_id
        FROM {warehouse.accounts.name} LEFT JOIN written USING (user_id)""")


def catalog_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed's new posts into the catalog table and return all posts."""
    warehouse = create_temp_warehouse(spark, data_dir)
    terms = cashtag_terms(read_table(spark, data_dir, "listing"))
    stream_tables_to_completion(
        spark, data_dir, partial(ingest_posts, warehouse, terms), "raw_posts"
    )
    return warehouse.posts.read()


def catalog_capped_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded rounds into the catalog tables and return found and inserted counts per capped search."""
    listing, deliveries = read_tables(spark, data_dir, "listing", "raw_posts")
    warehouse = create_temp_warehouse(spark, data_dir)
    journal = _create_temp_journal(spark)
    warehouse_rounds.maintain(warehouse)
    # The recorded feed is complete, so each of its rows can serve as the notification for its round.
    start_query = partial(
        follow_rounds, warehouse, journal, cashtag_terms(listing), lambda: deliveries
    )
    stream_tables_to_completion(spark, data_dir, start_query, "raw_posts")
    return warehouse_rounds.compute_search_yields(journal)


def catalog_backfill_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the catalog table from the JSON Lines archive and return all posts."""
    listing, lines = read_tables(spark, data_dir, "listing", "post_lines")
    warehouse = create_temp_warehouse(spark, data_dir)
    warehouse_imports.backfill(
        warehouse,
        _create_temp_journal(spark),
        parse_post_lines(lines),
        cashtag_terms(listing),
    )
    return warehouse.posts.read().select(
        "tweet_id",
        "user_id",
        "tweet_text_short",
        "created_at",
        "retweet_count",
        "cashtags",
        "search_term",
    )


def catalog_import_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import both legacy dumps into the catalog tables and return each post with its author's scan result."""
    posts, accounts = read_tables(spark, data_dir, "legacy_posts", "legacy_accounts")
    warehouse = create_temp_warehouse(spark, data_dir)
    warehouse_imports.import_accounts(warehouse, accounts, EXCHANGE_ZONE)
    warehouse_imports.import_posts(warehouse, posts)
    scans = warehouse.accounts.read().selectExpr(
        "user_id", "true AS registered", "id_str", "date_updated_iso", "cap_english"
    )
    joined = lookup_join(
        warehouse.posts.read(), scans, ["user_id"], "left", spread_by=["tweet_id"]
    )
    return joined.select(*schemas.POST, *scans.columns[1:]).fillna(
        {"registered": False}
    )


def catalog_score_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run scoring, refresh from later responses, and return each catalog account with any error from the run."""
    warehouse = create_temp_warehouse(spark, data_dir)
    journal = _create_temp_journal(spark)
    responses = read_table(spark, data_dir, "score_responses")
    warehouse_rounds.score_accounts(warehouse, journal, responses, seed=SEED)
    warehouse_rounds.refresh_scores(warehouse, responses)
    errors = journal.read(warehouse_rounds.SCAN_ERRORS).selectExpr(
        "user_id", "error AS scan_error"
    )
    return warehouse.accounts.read().join(
        warehouse.accounts.bucketed(errors), "user_id", "left"
    )


def purge_retweets_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge retweets, rewriting only the affected date partitions, and return daily post counts before and after."""
    warehouse = create_temp_warehouse(spark, data_dir, by_day=True)
    counts_before = erasure.purge_retweets(warehouse).withColumn(
        "post_date", col("day").cast("date")
    )
    combined = counts_before.unionByName(
        warehouse.posts.read().select("post_date", "tweet_id"), allowMissingColumns=True
    )
    return combined.groupBy("post_date").agg(
        F.sum("posts_before").alias("posts_before"),
        count("tweet_id").alias("posts_after"),
        (F.sum("retweets") > 0).alias("rewritten"),
    )


def erase_deleted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted accounts and return the remaining posts with their reply and mention references."""
    warehouse = create_temp_warehouse(spark, data_dir, by_day=True)
    erasure.erase_accounts(
        warehouse, find_deleted_accounts(read_table(spark, data_dir, "score_responses"))
    )
    return warehouse.posts.read().select(
        "tweet_id",
        "user_id",
        "post_date",
        "in_reply_to_user_id",
        "in_reply_to_screen_name",
        "in_reply_to_status_id",
        "parsed_user_mentions_id",
        "parsed_user_mentions_screen_name",
    )


def _create_temp_journal(spark: SparkSession) -> Journal:
    return Journal(spark, scratch_path(spark, "journal"))
