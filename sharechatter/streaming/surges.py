"""Alerts when several known bots mention the same symbol within one clock hour."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    timestamp_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from sharechatter.functions.scores import author_class
from sharechatter.functions.tags import cashtag_texts, distinct_upper
from sharechatter.functions.times import SECONDS_PER_HOUR, parse_created_at, time_bucket
from sharechatter.operators.joins import lookup_join
from sharechatter.operators.posts import drop_missing_ids
from sharechatter.operators.ranking import top_per_key
from sharechatter.operators.spans import BatchRange
from sharechatter.sources.store import Store
from sharechatter.sources.tables import TableSpec
from sharechatter.streaming.batches import for_each_batch

log = logging.getLogger(__name__)

BOTS_PER_SURGE = 3

_SYMBOL_HOUR_COLUMNS = {"hour_start": "timestamp", "symbol": "string"}

SURGE_WATCH = TableSpec(
    "surge_watch",
    {
        **_SYMBOL_HOUR_COLUMNS,
        "user_id": "bigint",
        "arrival_id": "bigint",
        "fetched_at": "timestamp",
    },
    (*_SYMBOL_HOUR_COLUMNS, "user_id"),
)
SURGE_ALERTS = TableSpec(
    "surge_alerts",
    {
        **_SYMBOL_HOUR_COLUMNS,
        "first_bots": "array<bigint>",
        "alert_arrival_id": "bigint",
        "alerted_at": "timestamp",
    },
    tuple(_SYMBOL_HOUR_COLUMNS),
)


def watch_bot_surges(
    store: Store,
    deliveries: DataFrame,
    every: str | None = None,
    bots: int = BOTS_PER_SURGE,
) -> StreamingQuery:
    """Append one row to ``surge_alerts`` in the batch where a symbol and hour reaches ``bots`` distinct bots.

    ``surge_watch`` stores only the first ``bots`` bots per symbol and hour, so state stays bounded regardless
    of surge size. Authors are classified using the current accounts table at each batch.
    """
    state = store.table(SURGE_WATCH)
    alerts = store.table(SURGE_ALERTS)

    def process_batch(batch: DataFrame, _label: str) -> None:
        hour_range, author_range = BatchRange.several(batch, "hour_start", "user_id")
        known_bots = store.accounts.read_within(author_range).filter(
            author_class(col("cap_english")) == "bot"
        )
        bot_posts = lookup_join(
            batch, known_bots.select("user_id"), ["user_id"], "left_semi"
        )
        new_mentions = state.absent(
            _get_first_bot_arrivals(bot_posts), hour_range
        ).withColumn("is_new", lit(True))
        candidates = (
            state.read_within(hour_range)
            .withColumn("is_new", lit(False))
            .unionByName(new_mentions)
        )
        state.append(
            top_per_key(
                candidates,
                list(_SYMBOL_HOUR_COLUMNS),
                ["is_new", "arrival_id"],
                bots,
                "place",
            ).filter("is_new")
        )
        triggered_alerts = _build_surge_alerts(state.read_within(hour_range), bots)
        log.info(
            "Raised %d alerts.",
            alerts.append(alerts.absent(triggered_alerts, hour_range)).count,
        )

    hour_bucket = time_bucket(parse_created_at(col("created_at")), SECONDS_PER_HOUR)
    posts = drop_missing_ids(deliveries).select(
        timestamp_seconds(hour_bucket * SECONDS_PER_HOUR).alias("hour_start"),
        distinct_upper(cashtag_texts(col("entities"))).alias("symbols"),
        col("user.id").alias("user_id"),
        "arrival_id",
        "fetched_at",
    )
    return for_each_batch(
        posts,
        process_batch,
        store.checkpoint_path("watch_bot_surges"),
        every,
        cache=True,
    )


def _get_first_bot_arrivals(posts: DataFrame) -> DataFrame:
    mentions = posts.filter("hour_start IS NOT NULL").withColumn(
        "symbol", explode("symbols")
    )
    return mentions.groupBy(*_SYMBOL_HOUR_COLUMNS, "user_id").agg(
        F.min("arrival_id").alias("arrival_id"),
        min_by("fetched_at", "arrival_id").alias("fetched_at"),
    )


def _build_surge_alerts(state_df: DataFrame, bots: int) -> DataFrame:
    sorted_arrivals = sort_array(collect_list(struct("arrival_id", "user_id")))
    surges = state_df.groupBy(*_SYMBOL_HOUR_COLUMNS).agg(
        sorted_arrivals["user_id"].alias("first_bots"),
        F.max("arrival_id").alias("alert_arrival_id"),
        max_by("fetched_at", "arrival_id").alias("alerted_at"),
    )
    return surges.filter(size("first_bots") == bots)
