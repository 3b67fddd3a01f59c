"""Streaming sessionization of posts, used to detect accounts that post continuously."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from sharechatter.functions.times import parse_created_at
from sharechatter.operators.spans import BatchRange
from sharechatter.operators.timelines import aggregate_bursts, chain_overlapping_spans
from sharechatter.scratch import stage
from sharechatter.sources.store import Store
from sharechatter.sources.tables import DELETED_COLUMN, TransactionalTable, TableSpec
from sharechatter.streaming.batches import for_each_batch

SESSION_GAP_SECONDS = 1_800

_EVENT_COLUMNS = {"created_at": "timestamp", "user_id": "bigint", "tweet_id": "bigint"}

SESSION_EVENTS = TableSpec("session_events", _EVENT_COLUMNS, tuple(_EVENT_COLUMNS))
AUTHOR_SESSIONS = TableSpec(
    "author_sessions",
    {
        "user_id": "bigint",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "posts": "bigint",
    },
    ("session_start", "user_id"),
)

# A row is appended for each new maximum session duration. The maximum bounds the lookback window of a batch.
MAX_SESSION_DURATIONS = TableSpec("session_records", {"micros": "bigint"})

_SESSION_DURATION_EXPR = "unix_micros(session_end) - unix_micros(session_start)"


def track_sessions(
    store: Store,
    deliveries: DataFrame,
    every: str | None = None,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Maintain ``author_sessions``, ending a session after more than ``gap_seconds`` of inactivity.

    New posts are merged with their authors' nearby stored sessions, without reprocessing those sessions' posts.
    A late post may extend a session or merge two; superseded sessions are deleted in the same upsert.
    """
    events, sessions, max_durations = map(
        store.table, (SESSION_EVENTS, AUTHOR_SESSIONS, MAX_SESSION_DURATIONS)
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        new_events = events.append(
            events.absent(batch.dropna().distinct(), BatchRange(batch, "created_at")),
            label,
        ).rows
        stored_max = max_durations.read().agg(F.max("micros")).first()[0]
        max_duration = (
            sessions.read().selectExpr(f"max({_SESSION_DURATION_EXPR})").first()[0] or 0
            if stored_max is None
            else stored_max
        )
        existing_sessions = find_extendable_sessions(
            sessions, new_events, gap_seconds, max_duration
        )
        new_bursts = aggregate_bursts(new_events, "user_id", "created_at", gap_seconds)
        changes = stage(
            _compute_session_changes(existing_sessions, new_bursts, gap_seconds),
            longest=expr(f"max({_SESSION_DURATION_EXPR})"),
        )
        if (
            max_duration := max(max_duration, changes.metrics["longest"] or 0)
        ) != stored_max:
            max_durations.append(
                store.spark.range(1, numPartitions=1).select(
                    lit(max_duration).alias("micros")
                )
            )
        sessions.upsert(changes.rows, label)

    posts = deliveries.select(
        parse_created_at(col("created_at")).alias("created_at"),
        col("user.id").alias("user_id"),
        col("id").alias("tweet_id"),
    )
    return for_each_batch(
        posts, process_batch, store.checkpoint_path("track_sessions"), every, cache=True
    )


def find_extendable_sessions(
    sessions: TransactionalTable,
    posts: DataFrame,
    gap_seconds: int,
    max_duration_micros: int,
) -> DataFrame:
    """Return the stored sessions that the posts can extend. Time and author filters apply before updates are merged."""
    time_range = BatchRange(posts, "created_at", gap_seconds)
    author_range = BatchRange(posts, "user_id")
    lookback_filter = time_range.may_be_reached_from(
        "session_start", max_duration_micros
    )
    candidates = sessions.read(
        lambda df: author_range.narrow(df.filter(lookback_filter), "user_id")
    )
    overlapping = candidates.filter(time_range.overlaps("session_start", "session_end"))
    return overlapping.join(posts.select("user_id").distinct(), "user_id", "left_semi")


def _compute_session_changes(
    existing_sessions: DataFrame, new_bursts: DataFrame, gap_seconds: int
) -> DataFrame:
    existing_spans = existing_sessions.selectExpr(
        "user_id", "session_start AS start", "session_end AS end", "posts AS events"
    )
    spans = existing_spans.withColumn("is_new", lit(False)).unionByName(
        new_bursts.withColumn("is_new", lit(True))
    )
    # Every span contributes to its merged session; a stored session whose start changed also emits a tombstone for its old key.
    stack_expr = "stack(2, chain_start, false, if(is_new OR start = chain_start, NULL, start), true)"
    change_rows = chain_overlapping_spans(spans, "user_id", gap_seconds).selectExpr(
        "*", f"{stack_expr} AS (session_start, {DELETED_COLUMN})"
    )
    merged = (
        change_rows.filter("session_start IS NOT NULL")
        .groupBy("user_id", "session_start", DELETED_COLUMN)
        .agg(
            F.max("end").alias("session_end"),
            F.sum("events").alias("posts"),
            F.max("is_new").alias("has_grown"),
        )
    )
    return merged.filter(f"has_grown OR {DELETED_COLUMN}")
