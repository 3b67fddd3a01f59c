"""Incremental warehouse ingestion: from a streaming feed, round by round, or by polling a live service.

Batches only insert keys missing from the catalog tables, so replaying one after a restart is idempotent.
Other jobs, such as a scoring run, may write to the tables between batches.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from sharechatter.jobs import warehouse_rounds, warehousing
from sharechatter.jobs.collection import POST_ROUNDS
from sharechatter.jobs.warehouse_clients import SEARCH_LOG, collect_live
from sharechatter.operators.calls import Fetcher
from sharechatter.operators.search import SEARCH_CAP
from sharechatter.sources.journal import Journal
from sharechatter.sources.rounds import MAX_ROUND, stream_rounds
from sharechatter.sources.warehouse import Warehouse
from sharechatter.streaming.batches import POLL_INTERVAL, for_each_batch
from sharechatter.streaming.live import ROUND_LEDGER, SearchPlan, build_ledger_rows
from sharechatter.streaming.polling import get_announced_deliveries

log = logging.getLogger(__name__)


def ingest_posts(
    warehouse: Warehouse,
    terms: DataFrame,
    deliveries: DataFrame,
    every: str | None = None,
    lang: str | None = "en",
    cache: bool = False,
) -> StreamingQuery:
    """Insert new original posts that match a term, and their authors, keeping the first delivery of each.

    Triggers at the interval ``every``, or processes the backlog and stops. Set ``cache`` for a JSON feed.
    """

    def process_batch(batch: DataFrame, _label: str) -> None:
        warehouse.refresh()
        warehousing.collect(warehouse, batch, terms, lang)

    return for_each_batch(
        deliveries,
        process_batch,
        warehouse.checkpoint_path("ingest_posts"),
        every,
        cache,
    )


def follow_rounds(
    warehouse: Warehouse,
    journal: Journal,
    terms: DataFrame,
    read_deliveries: Callable[[], DataFrame],
    notices: DataFrame,
    every: str | None = None,
    cap: int | None = SEARCH_CAP,
    lang: str | None = "en",
) -> StreamingQuery:
    """Search each round of a feed, limiting results to ``cap``, once the ``notices`` stream marks it complete.

    ``read_deliveries`` returns the current snapshot of the payloads. A backlog of rounds is processed in one pass,
    and a round without a notice stays pending even if later rounds are complete.
    """

    def process_batch(batch: DataFrame, _label: str) -> None:
        announced_deliveries, rounds = get_announced_deliveries(
            read_deliveries(), batch
        )
        if rounds:
            warehouse.refresh()
            warehouse_rounds.collect_rounds(
                warehouse, journal, announced_deliveries, rounds, terms, cap, lang
            )

    return for_each_batch(
        notices.select("round_no"),
        process_batch,
        journal.checkpoint_path("feed_rounds"),
        every,
    )


class LiveCollector:
    """Runs the searches in ``plan`` round by round, stores the posts, and records each round in the journal's ledger.

    ``options`` are passed to :func:`~sharechatter.operators.calls.fetch_with`, such as a ``quota`` for all calls.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        journal: Journal,
        plan: SearchPlan,
        fetcher: Fetcher,
        **options: Any,
    ):
        self.warehouse, self.journal = warehouse, journal
        self._plan = plan
        self._fetcher = fetcher
        self._options = options

    def poll(self, every: str | None = POLL_INTERVAL) -> StreamingQuery:
        """Purge retweets and register authors, then run one round per interval; ``every=None`` runs a single round."""
        warehouse_rounds.maintain(self.warehouse)
        return self._start(
            stream_rounds(self.warehouse.spark, self.last_finished_round()), every
        )

    def catch_up(
        self, last_round: int, first_round: int = 1, rounds_per_batch: int = MAX_ROUND
    ) -> None:
        """Backfill all unfinished rounds up to ``last_round`` back to back. A new journal starts at ``first_round``."""
        while (last_finished := self.last_finished_round(first_round - 1)) < last_round:
            rounds = stream_rounds(
                self.warehouse.spark, last_finished, last_round, rounds_per_batch
            )
            self._start(rounds, None).awaitTermination()

    def ledger(self) -> DataFrame:
        """Return the metrics of every finished round that ran at least one search."""
        return self.journal.read(ROUND_LEDGER).filter("searches > 0")

    def last_finished_round(self, default: int = 0) -> int:
        """Return the last round of the latest finished batch, or ``default`` if there is none."""
        return (
            self.journal.read(ROUND_LEDGER)
            .agg(coalesce(F.max("round_no"), lit(default)))
            .first()[0]
        )

    def _start(self, rounds: DataFrame, every: str | None) -> StreamingQuery:
        return for_each_batch(
            rounds, self._collect, self.journal.checkpoint_path("live_rounds"), every
        )

    def _collect(self, batch: DataFrame, _label: str) -> None:
        first_round, last_round = batch.first()
        if self.last_finished_round(first_round - 1) >= last_round:
            return
        rounds = range(first_round, last_round + 1)
        searches = self._plan(first_round, last_round)
        self.warehouse.refresh()
        report = collect_live(
            self.warehouse,
            self.journal,
            searches,
            rounds,
            self._fetcher,
            **self._options,
        )
        self._close(rounds)
        log.info(
            "Rounds %d to %d added %d posts.",
            first_round,
            last_round,
            report.posts_added,
        )

    def _close(self, rounds: range) -> None:
        """Append the rounds to the ledger as a single file. The last round gets a row even if it had no searches."""
        last_round_df = self.warehouse.spark.range(
            rounds[-1], rounds.stop, numPartitions=1
        ).selectExpr("int(id) AS round_no")
        searches = self.journal.read(SEARCH_LOG, rounds).unionByName(
            last_round_df, allowMissingColumns=True
        )
        added_posts = self.journal.read(POST_ROUNDS, rounds)
        prior_post_count = self.warehouse.posts.read().count() - added_posts.count()
        self.journal.append(
            ROUND_LEDGER,
            build_ledger_rows(searches, added_posts, prior_post_count)
            .fillna(0)
            .coalesce(1),
        )
