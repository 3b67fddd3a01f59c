"""The live collector: streams polling rounds, calls a user-supplied client and records per-round metrics.

Each micro-batch finishes by writing its rounds to ``round_ledger``. All earlier writes use the batch's round range
as their idempotency label, so a batch replayed after a restart repeats no requests and reports the same counts.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from sharechatter.jobs.fetching import collect_live, searches_of_rounds
from sharechatter.jobs.maintenance import maintain
from sharechatter.operators.calls import Fetcher
from sharechatter.sources.rounds import MAX_ROUND, stream_rounds
from sharechatter.sources.store import Store
from sharechatter.sources.tables import TableSpec
from sharechatter.streaming.batches import POLL_INTERVAL, for_each_batch

log = logging.getLogger(__name__)

# Returns the searches to run for an inclusive (first_round, last_round) range.
SearchPlan = Callable[[int, int], DataFrame]

_LEDGER_METRICS = (
    "searches",
    "failed_searches",
    "waits",
    "found",
    "inserted",
    "total_posts",
)
ROUND_LEDGER = TableSpec(
    "round_ledger",
    {"round_no": "int", **dict.fromkeys(_LEDGER_METRICS, "bigint")},
    ("round_no",),
)


def start_polling(
    store: Store,
    terms_df: DataFrame,
    fetcher: Fetcher,
    every: str | None = POLL_INTERVAL,
    **options: Any,
) -> StreamingQuery:
    """Run store maintenance, then search for each term once per trigger interval; ``every=None`` runs one round.

    Round numbers continue from the last completed round. ``options`` are passed to
    :func:`~sharechatter.jobs.fetching.collect_live`, for example a ``quota`` shared by all calls.
    """
    maintain(store)
    rounds_df = stream_rounds(store.spark, last_finished_round(store))
    return _start_round_stream(
        store, rounds_df, partial(searches_of_rounds, terms_df), fetcher, every, options
    )


def backfill_rounds(
    store: Store,
    search_plan: SearchPlan,
    fetcher: Fetcher,
    last_round: int,
    first_round: int = 1,
    rounds_per_batch: int = MAX_ROUND,
    **options: Any,
) -> DataFrame:
    """Run all pending rounds up to ``last_round`` back to back and return the ledger.

    ``first_round`` applies only if the store has no completed rounds. Multiple rounds are processed in a single
    pass, with the same result as running them sequentially.
    """
    while (last_completed := last_finished_round(store, first_round - 1)) < last_round:
        rounds_df = stream_rounds(
            store.spark, last_completed, last_round, rounds_per_batch
        )
        _start_round_stream(
            store, rounds_df, search_plan, fetcher, None, options
        ).awaitTermination()
    return store.table(ROUND_LEDGER).read()


def last_finished_round(store: Store, default: int = 0) -> int:
    """Return the last round of the ledger's latest batch, even if that batch had no searches and wrote no rows."""
    return max(
        (int(label.rpartition("_")[2]) for label in store.table(ROUND_LEDGER).labels()),
        default=default,
    )


def build_ledger_rows(
    searches_df: DataFrame, post_rounds_df: DataFrame, initial_post_count: int
) -> DataFrame:
    """Aggregate a batch's ``search_log`` and ``post_rounds`` rows into per-round metrics.

    The unpartitioned window is safe because its input has only one row per round.
    """
    inserted_df = post_rounds_df.selectExpr("round_no", "tweet_id")
    metrics_df = (
        searches_df.unionByName(inserted_df, allowMissingColumns=True)
        .groupBy("round_no")
        .agg(
            expr("count(outcome) AS searches"),
            expr("count_if(outcome <> 'ok') AS failed_searches"),
            expr("sum(waits) AS waits"),
            expr("sum(found) AS found"),
            expr("count(tweet_id) AS inserted"),
        )
    )
    running_total = F.sum("inserted").over(Window.orderBy("round_no"))
    return metrics_df.withColumn("total_posts", running_total + initial_post_count)


def _start_round_stream(
    store: Store,
    rounds_df: DataFrame,
    search_plan: SearchPlan,
    fetcher: Fetcher,
    every: str | None,
    options: dict[str, Any],
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, _label: str) -> None:
        first_round, last_round = batch_df.first()
        label = f"rounds_{first_round}_{last_round}"
        ledger = store.table(ROUND_LEDGER)
        if label not in ledger.labels():
            report = collect_live(
                store, search_plan(first_round, last_round), fetcher, label, **options
            )
            initial_post_count = store.posts.read().count() - report.credited.count
            ledger.append(
                build_ledger_rows(
                    report.searches, report.credited.rows, initial_post_count
                ),
                label,
            )
            log.info(
                "Rounds %d to %d added %d posts.",
                first_round,
                last_round,
                report.credited.count,
            )

    return for_each_batch(
        rounds_df, process_batch, store.checkpoint_path("live_rounds"), every
    )
