"""Streaming activity counts per symbol, over one-hour windows that slide every 30 minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, explode, struct, window
from pyspark.sql.streaming import StreamingQuery

from sharechatter.functions.tags import cashtag_texts, distinct_upper
from sharechatter.functions.text import is_retweet
from sharechatter.functions.times import SECONDS_PER_HOUR, parse_created_at
from sharechatter.operators.spans import BatchRange
from sharechatter.sources.store import Store
from sharechatter.sources.tables import TableSpec
from sharechatter.streaming.batches import for_each_batch

_WINDOW_KEY_COLUMNS = {"window_start": "timestamp", "symbol": "string"}
_MEASURES = ("posts", "authors", "retweets")

SYMBOL_WINDOWS = TableSpec(
    "symbol_windows",
    {**_WINDOW_KEY_COLUMNS, **dict.fromkeys(_MEASURES, "bigint")},
    tuple(_WINDOW_KEY_COLUMNS),
)
WINDOW_MEMBERS = TableSpec(
    "window_members",
    {**_WINDOW_KEY_COLUMNS, "measure": "string", "member": "bigint"},
    ("member", "window_start", "symbol", "measure"),
)


def track_symbol_windows(
    store: Store, deliveries: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain exact distinct counts of posts, authors and retweets in ``symbol_windows``.

    ``window_members`` holds the deduplication state, one row per counted member, which spreads a hot window
    across all tasks. Each batch adds its new members to the stored counts, no matter how late they arrive.
    """
    members = store.table(WINDOW_MEMBERS)
    windows = store.table(SYMBOL_WINDOWS)

    def process_batch(batch: DataFrame, label: str) -> None:
        time_range = BatchRange(batch, "created_at", SECONDS_PER_HOUR)
        id_range = BatchRange(batch, explode(array("id", "user_id")))
        new_members = members.append(
            members.absent(_members(batch), id_range, time_range), label
        ).rows
        increments = new_members.groupBy(*_WINDOW_KEY_COLUMNS).agg(
            *(count_if(col("measure") == name).alias(name) for name in _MEASURES)
        )
        stored_counts = windows.read_within(time_range).select(
            *_WINDOW_KEY_COLUMNS, struct(*_MEASURES).alias("saved")
        )
        total_exprs = (
            f"{name} + coalesce(saved.{name}, 0) AS {name}" for name in _MEASURES
        )
        windows.upsert(
            increments.join(
                stored_counts, list(_WINDOW_KEY_COLUMNS), "left"
            ).selectExpr(*_WINDOW_KEY_COLUMNS, *total_exprs),
            label,
        )

    mentions = deliveries.filter("id IS NOT NULL").select(
        "id",
        col("user.id").alias("user_id"),
        is_retweet("text").alias("is_retweet"),
        parse_created_at(col("created_at")).alias("created_at"),
        distinct_upper(cashtag_texts(col("entities"))).alias("symbols"),
    )
    return for_each_batch(
        mentions,
        process_batch,
        store.checkpoint_path("track_symbol_windows"),
        every,
        cache=True,
    )


def _members(mentions: DataFrame) -> DataFrame:
    windowed = mentions.withColumn(
        "window_start", window("created_at", "1 hour", "30 minutes")["start"]
    )
    unpivot_expr = "stack(3, 'posts', id, 'authors', user_id, 'retweets', if(is_retweet, id, NULL)) AS (measure, member)"
    members = windowed.withColumn("symbol", explode("symbols")).selectExpr(
        *_WINDOW_KEY_COLUMNS, unpivot_expr
    )
    return members.filter("member IS NOT NULL").distinct()
