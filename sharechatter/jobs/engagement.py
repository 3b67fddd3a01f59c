"""Track current retweet and like counts separately from the post table, which holds only the initial counts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, expr, isnull, lit, when

from sharechatter.operators.ranking import first_per_key
from sharechatter.scratch import WriteResult
from sharechatter.sources.store import Store
from sharechatter.sources.tables import TableSpec

log = logging.getLogger(__name__)

ENGAGEMENT = TableSpec(
    "engagement",
    {
        "tweet_id": "bigint",
        "retweet_count": "bigint",
        "favorite_count": "bigint",
        "refreshed_at": "timestamp",
        "arrival_id": "bigint",
    },
    ("tweet_id",),
)


def upsert_engagement_counts(store: Store, deliveries: DataFrame) -> WriteResult:
    """Upsert each post's most recently fetched counts into ``engagement`` and return the changed rows.

    A stored post that was never refetched is inserted with its initial counts. An older snapshot never
    overwrites a newer one, so the upsert is idempotent and deliveries can be applied in any order.
    """
    engagement = store.table(ENGAGEMENT)
    initial_counts = store.posts.read().select(
        "tweet_id", "retweet_count", "favorite_count"
    )
    fetched_counts = deliveries.selectExpr(
        "id AS tweet_id",
        "retweet_count",
        "favorite_count",
        "fetched_at AS refreshed_at",
        "arrival_id",
    ).dropna()
    snapshots = (
        engagement.read()
        .withColumn("is_saved", lit(True))
        .unionByName(initial_counts, allowMissingColumns=True)
        .unionByName(fetched_counts, allowMissingColumns=True)
    )
    newest_first = [
        desc_nulls_last(name) for name in ("refreshed_at", "arrival_id", "is_saved")
    ]
    written = engagement.upsert(
        first_per_key(snapshots, ["tweet_id"], newest_first).filter("is_saved IS NULL")
    )
    log.info("Wrote the counters of %d posts.", written.count)
    return written


def compute_engagement_deltas(store: Store) -> DataFrame:
    """Return each post's current counts and how they differ from its initial counts."""
    initial_counts = store.posts.read().selectExpr(
        "tweet_id",
        "true AS is_stored",
        "retweet_count AS first_retweets",
        "favorite_count AS first_favorites",
    )
    is_unchanged = expr(
        "retweet_count <=> first_retweets AND favorite_count <=> first_favorites"
    )
    action = (
        when(isnull("is_stored"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return (
        store.table(ENGAGEMENT)
        .read()
        .join(initial_counts, "tweet_id", "left")
        .select(
            "tweet_id",
            "retweet_count",
            "favorite_count",
            "refreshed_at",
            action.alias("action"),
            (col("favorite_count") - col("first_favorites")).alias("favorite_gain"),
        )
    )
