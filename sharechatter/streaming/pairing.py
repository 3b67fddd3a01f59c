"""Streaming as-of join of each incoming post to the next bot score requested for its author."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nvl, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from sharechatter.functions.times import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    seconds_between,
)
from sharechatter.operators.joins import lookup_join
from sharechatter.operators.posts import drop_missing_ids
from sharechatter.operators.spans import BatchRange
from sharechatter.operators.timelines import asof_join_forward
from sharechatter.sources.store import Store
from sharechatter.sources.tables import TableSpec
from sharechatter.streaming.batches import for_each_batch

_ARRIVAL_COLUMNS = {
    "arrival_id": "bigint",
    "tweet_id": "bigint",
    "user_id": "bigint",
    "fetched_at": "timestamp",
}
_SCORE_COLUMNS = {
    "requested_at": "timestamp",
    "response_id": "bigint",
    "cap_english": "double",
}

FRESH_SCORES = TableSpec(
    "fresh_scores",
    {**_SCORE_COLUMNS, "user_id": "bigint"},
    ("requested_at", "response_id"),
)
POST_SCORE_PAIRS = TableSpec(
    "post_score_pairs",
    {
        **_ARRIVAL_COLUMNS,
        "response_id": "bigint",
        "cap_english": "double",
        "wait_seconds": "bigint",
    },
    ("fetched_at", "arrival_id"),
)


def pair_posts_with_scores(
    store: Store,
    deliveries_df: DataFrame,
    responses_df: DataFrame,
    every: str | None = None,
    max_wait_seconds: int = SECONDS_PER_DAY,
) -> StreamingQuery:
    """Upsert each delivery into ``post_score_pairs`` with its author's first score within ``max_wait_seconds``.

    Either side may arrive first. A delivery is written immediately, with a null score if there is no match yet,
    and is joined again whenever a score arrives that could be its earliest match.
    """
    scores_table = store.table(FRESH_SCORES)
    pairs_table = store.table(POST_SCORE_PAIRS)

    def process_batch(batch_df: DataFrame, _label: str) -> None:
        time_range = BatchRange(
            batch_df, coalesce("fetched_at", "requested_at"), max_wait_seconds
        )
        new_scores_df = batch_df.filter("response_id IS NOT NULL").select(
            *FRESH_SCORES.columns
        )
        scores_table.append(scores_table.absent(new_scores_df.distinct(), time_range))

        affected_pairs_df = _find_pairs_to_update(
            new_scores_df,
            pairs_table.read().filter(time_range.holds("fetched_at")),
            max_wait_seconds,
        )
        pending_df = (
            batch_df.filter("arrival_id IS NOT NULL")
            .select(*_ARRIVAL_COLUMNS)
            .union(affected_pairs_df.select(*_ARRIVAL_COLUMNS))
            .distinct()
        )
        pairs_table.upsert(
            _join_arrivals_to_scores(
                pending_df,
                scores_table.read().filter(time_range.holds("requested_at")),
                max_wait_seconds,
            )
        )

    arrivals_df = drop_missing_ids(deliveries_df).selectExpr(
        "arrival_id", "id AS tweet_id", "`user`.id AS user_id", "fetched_at"
    )
    valid_scores_df = responses_df.filter(
        "error IS NULL AND result.cap.english IS NOT NULL"
    ).selectExpr(
        "user_id", "requested_at", "response_id", "result.cap.english AS cap_english"
    )
    events_df = arrivals_df.unionByName(valid_scores_df, allowMissingColumns=True)
    return for_each_batch(
        events_df,
        process_batch,
        store.checkpoint_path("pair_posts_with_scores"),
        every,
        cache=True,
    )


def _find_pairs_to_update(
    new_scores_df: DataFrame, pairs_df: DataFrame, max_wait_seconds: int
) -> DataFrame:
    """Return the stored pairs for which a new score could be the first match or precede the current one."""
    score_ranges_df = new_scores_df.groupBy("user_id").agg(
        F.min("requested_at").alias("first"), F.max("requested_at").alias("last")
    )
    within_wait_limit = seconds_between(col("fetched_at"), col("first")) <= nvl(
        "wait_seconds", lit(max_wait_seconds)
    )
    return lookup_join(pairs_df, score_ranges_df, ["user_id"]).filter(
        within_wait_limit & (col("fetched_at") <= col("last"))
    )


def _join_arrivals_to_scores(
    arrivals_df: DataFrame, scores_df: DataFrame, max_wait_seconds: int
) -> DataFrame:
    joined_df = asof_join_forward(
        arrivals_df, scores_df, "user_id", "fetched_at", list(_SCORE_COLUMNS)
    )
    fetched_at = col("fetched_at")
    requested_at = col("match.requested_at")
    within_wait_limit = (
        unix_micros(requested_at) - unix_micros(fetched_at)
        <= max_wait_seconds * MICROS_PER_SECOND
    )
    return joined_df.withColumn("match", when(within_wait_limit, col("match"))).select(
        *_ARRIVAL_COLUMNS,
        "match.response_id",
        "match.cap_english",
        seconds_between(fetched_at, requested_at).alias("wait_seconds"),
    )
