"""Delete rows from the warehouse: leftover retweets, and deleted accounts along with their posts.

Each job first scans a few columns to find the affected day partitions, then rewrites only those. The jobs are
idempotent, and rerunning an interrupted job completes it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, count, count_if, expr

from sharechatter.functions.text import is_retweet
from sharechatter.operators.joins import is_under_broadcast_row_limit, lookup_join
from sharechatter.operators.posts import drop_retweets
from sharechatter.scratch import StagedResult, stage
from sharechatter.sources.warehouse import CatalogTable, Warehouse, get_distinct_days

log = logging.getLogger(__name__)

# Maps each post column that references another account to the columns to null out when that account is erased.
_ACCOUNT_REFERENCE_COLUMNS = {
    "in_reply_to_user_id": (
        "in_reply_to_user_id",
        "in_reply_to_screen_name",
        "in_reply_to_status_id",
    ),
    "parsed_user_mentions_id": (
        "parsed_user_mentions_id",
        "parsed_user_mentions_screen_name",
    ),
}


@dataclass(frozen=True)
class ErasureReport:
    """Counts of erased accounts and posts, posts with a reply or mention reference cleared, and days rewritten."""

    accounts_erased: int
    posts_erased: int
    posts_cleared: int
    days_rewritten: int


def purge_retweets(warehouse: Warehouse) -> DataFrame:
    """Delete retweets and return the ``posts_before`` and ``retweets`` counts for each ``day``.

    Only day partitions that contain a retweet are rewritten.
    """
    table = warehouse.posts
    table.finish_rewrite()
    count_exprs = count("*").alias("posts_before"), count_if(
        is_retweet("tweet_text_short")
    ).alias("retweets")
    daily_counts = stage(
        table.read().groupBy(table.day().alias("day")).agg(*count_exprs)
    )
    if days := get_distinct_days(daily_counts.rows.filter("retweets > 0")):
        table.rewrite(drop_retweets(table.read(days)), days)
    log.info("Purged retweets from %d of %d days.", len(days), daily_counts.count)
    return daily_counts.rows


def erase_accounts(warehouse: Warehouse, ids: DataFrame) -> ErasureReport:
    """Erase the accounts in ``ids.user_id``, registered or not, and their posts, and clear references to them.

    Replies to an erased account have their three reply columns set to null, and posts that mention it first have
    both mention columns set to null. Post text is unchanged. Files written by an earlier run are moved to the
    warehouse's ``replaced_folder`` rather than deleted, so erasure is permanent only once the owner deletes it.
    """
    posts = warehouse.posts
    accounts = warehouse.accounts
    for table in (posts, accounts):
        table.finish_rewrite()
    erased_ids = stage(ids.select("user_id").dropna().distinct())

    affected = _find_affected_posts(posts, erased_ids)
    if days := get_distinct_days(affected.rows):
        flagged_posts = _join_erasure_flags(
            posts.read(days).withColumn("day", posts.day()), affected
        )
        cleared_columns = {
            name: expr(f"if(gone_{ref}, NULL, {name})")
            for ref, names in _ACCOUNT_REFERENCE_COLUMNS.items()
            for name in names
        }
        posts.rewrite(
            flagged_posts.filter("gone_user_id IS NOT TRUE").withColumns(
                cleared_columns
            ),
            days,
        )

    if accounts_erased := accounts.rows_for(erased_ids.rows).count():
        accounts.rewrite(
            accounts.read().join(
                accounts.bucketed(erased_ids.rows), "user_id", "left_anti"
            )
        )

    posts_erased = affected.metrics["erased"]
    report = ErasureReport(
        accounts_erased, posts_erased, affected.count - posts_erased, len(days)
    )
    log.info("%s", report)
    return report


def _find_affected_posts(posts: CatalogTable, erased_ids: StagedResult) -> StagedResult:
    """Stage the ``tweet_id``, ``day`` and ``gone_<column>`` flags of posts that reference an erased account."""
    id_columns = ["user_id", *_ACCOUNT_REFERENCE_COLUMNS]
    references = posts.read().unpivot(
        ["tweet_id", posts.day().alias("day")], id_columns, "role", "account"
    )
    ids = erased_ids.rows.toDF("account")
    matches = lookup_join(
        references.filter("account IS NOT NULL"),
        ids,
        ["account"],
        "left_semi",
        table_rows=erased_ids.count,
    )
    flags = (bool_or(col("role") == name).alias(f"gone_{name}") for name in id_columns)
    return stage(
        matches.groupBy("tweet_id", "day").agg(*flags), erased=count_if("gone_user_id")
    )


def _join_erasure_flags(posts: DataFrame, affected: StagedResult) -> DataFrame:
    """Join the erasure flags to the stored posts without limiting parallelism to one task per bucket."""
    if is_under_broadcast_row_limit(affected.count):
        return posts.join(broadcast(affected.rows.drop("day")), "tweet_id", "left")
    # Include the day in the join key. With tweet_id alone, a single task would read a bucket across all days.
    flags = affected.rows.withColumnsRenamed(
        {"tweet_id": "flagged_id", "day": "flagged_day"}
    )
    return posts.join(
        flags, expr("tweet_id = flagged_id AND day <=> flagged_day"), "left"
    )
