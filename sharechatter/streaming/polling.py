"""The polling collector: ingests the latest posts for each search term in every round.

The result cap applies per round, so all of a round's files must be searched together. The stream
therefore reads round completion notices rather than the payload files themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from sharechatter.jobs.collection import collect_by_round
from sharechatter.jobs.maintenance import maintain
from sharechatter.operators.joins import lookup_join
from sharechatter.operators.search import SEARCH_CAP
from sharechatter.scratch import stage
from sharechatter.sources.feeds import stream_feed
from sharechatter.sources.store import Store
from sharechatter.streaming.batches import for_each_batch

ROUND_NOTICE_COLUMNS = {"round_no": "int"}


def start_collector(
    store: Store,
    terms: DataFrame,
    read_deliveries: Callable[[], DataFrame],
    notices_path: str,
    every: str | None = None,
    cap: int | None = SEARCH_CAP,
    lang: str | None = "en",
) -> StreamingQuery:
    """Run store maintenance, then start :func:`follow_rounds` on the notices arriving in ``notices_path``.

    Maintenance only needs to run once because collection never adds retweets or unregistered authors.
    """
    maintain(store)
    notices = stream_feed(store.spark, notices_path, ROUND_NOTICE_COLUMNS)
    return follow_rounds(store, terms, read_deliveries, notices, every, cap, lang)


def follow_rounds(
    store: Store,
    terms: DataFrame,
    read_deliveries: Callable[[], DataFrame],
    notices: DataFrame,
    every: str | None = None,
    cap: int | None = SEARCH_CAP,
    lang: str | None = "en",
) -> StreamingQuery:
    """Ingest the rounds listed in the ``notices`` stream, in order.

    ``read_deliveries`` returns the payloads available at call time. A backlog of rounds is processed in a
    single pass, and a restarted collector resumes from its first incomplete round. A round is not processed
    until its notice arrives, even if later rounds already have notices.
    """

    def process_batch(batch_df: DataFrame, _label: str) -> None:
        announced_df, _ = get_announced_deliveries(read_deliveries(), batch_df)
        collect_by_round(store, announced_df, terms, cap, lang)

    return for_each_batch(
        notices.select("round_no"),
        process_batch,
        store.checkpoint_path("follow_rounds"),
        every,
    )


def get_announced_deliveries(
    deliveries_df: DataFrame, notices: DataFrame
) -> tuple[DataFrame, range]:
    """Return the deliveries for the rounds listed in ``notices``, and the range spanning those rounds."""
    staged_rounds = stage(
        notices.distinct(), first=F.min("round_no"), last=F.max("round_no")
    )
    first_round = staged_rounds.metrics["first"]
    last_round = staged_rounds.metrics["last"]
    in_range_df = deliveries_df.filter(col("round_no").between(first_round, last_round))
    announced_df = lookup_join(
        in_range_df,
        staged_rounds.rows,
        ["round_no"],
        "left_semi",
        table_rows=staged_rounds.count,
    )
    return announced_df, (
        range(0) if first_round is None else range(first_round, last_round + 1)
    )
