"""Search and score with user-supplied API clients, writing directly to the warehouse.

API calls cost money, so every response is written to a journal before it is processed. All downstream writes are
idempotent, so a job can be interrupted at any point and rerun without repeating saved calls or duplicating rows.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from sharechatter.functions.scores import is_usable
from sharechatter.jobs import fetching, warehousing
from sharechatter.jobs.collection import POST_ROUNDS
from sharechatter.jobs.fetching import SEARCH, SEARCH_ANSWERS, CheckedAnswers
from sharechatter.jobs.scoring import CALLS_PER_CHECKPOINT, SCORE_RESPONSES
from sharechatter.operators import accounts as registry
from sharechatter.operators.calls import Fetcher, Scorer, fetch_with, score_with
from sharechatter.operators.ranking import split_into_ranges
from sharechatter.scratch import stage
from sharechatter.sources.journal import Journal
from sharechatter.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SEARCH_LOG = replace(fetching.SEARCH_LOG, keys=tuple(SEARCH))
BAD_PAYLOADS = replace(fetching.BAD_PAYLOADS, keys=(*SEARCH, "place"))


@dataclass(frozen=True)
class LiveScanReport:
    """Counts of accounts requested (``asked``), rate-limited calls (``refusals``) and accounts resolved (``settled``).

    ``settled`` can exceed ``asked`` because it includes responses saved by an interrupted run.
    """

    asked: int
    refusals: int
    settled: int


def collect_live(
    warehouse: Warehouse,
    journal: Journal,
    searches: DataFrame,
    rounds: range,
    fetcher: Fetcher,
    **options: Any,
) -> warehousing.LoadReport:
    """Run the ``searches`` for the given ``rounds`` and insert the new original posts and their authors.

    Behaviour and ``options`` match :func:`sharechatter.jobs.fetching.collect_live`, and the same four auxiliary
    tables are written to the journal. A search with a completion row in the journal is skipped regardless of its
    outcome, since its payloads are in the same file as that row.
    """
    completed = journal.read(SEARCH_ANSWERS, rounds).filter("outcome IS NOT NULL")
    fetched = fetch_with(
        searches.join(completed, list(SEARCH), "left_anti"),
        fetcher,
        keep=list(SEARCH),
        **options,
    )
    journal.append(
        SEARCH_ANSWERS, fetched.withColumn("fetched_at", current_timestamp())
    )

    responses = CheckedAnswers(journal.read(SEARCH_ANSWERS, rounds))
    quarantined_count = journal.add_missing(
        BAD_PAYLOADS, responses.bad_payloads(), rounds
    )
    search_count = journal.add_missing(SEARCH_LOG, responses.per_search(), rounds)
    log.info(
        "%d searches returned %d payloads; %d are set aside.",
        search_count,
        responses.payloads.count,
        quarantined_count,
    )

    # Write the attribution first: once a post is stored, nothing else shows which round inserted it.
    new_hits = stage(warehouse.posts.absent(responses.first_originals()))
    journal.add_missing(
        POST_ROUNDS, new_hits.rows.withColumnRenamed("place", "arrival_id"), rounds
    )
    return warehousing.add_posts(warehouse, stage(responses.posts(new_hits)).rows)


def score_live(
    warehouse: Warehouse,
    journal: Journal,
    scorer: Scorer,
    budget: int | None = registry.SCAN_BUDGET,
    seed: int | None = None,
    calls_per_save: int | None = CALLS_PER_CHECKPOINT,
    prepare: Callable[[DataFrame], DataFrame] = lambda ids: ids,
    **options: Any,
) -> LiveScanReport:
    """Call ``scorer(user_id)`` for up to ``budget`` random pending accounts (all if ``None``) and resolve them.

    Accounts with a usable response in the journal are resolved without a call, and those with only empty responses
    may be sampled again. Responses are checkpointed about every ``calls_per_save`` accounts, but the account table
    is rewritten only once. See :func:`~sharechatter.jobs.scoring.score_accounts_live` for the other parameters.
    """
    accounts = warehouse.accounts
    saved_responses = journal.read(SCORE_RESPONSES)
    accounts.finish_rewrite()
    ids_with_response = accounts.bucketed(
        saved_responses.filter(is_usable()).select("user_id")
    )
    candidates = registry.pending_accounts(accounts.read()).join(
        ids_with_response, "user_id", "left_anti"
    )
    sample = stage(
        (
            candidates
            if budget is None
            else registry.sample_pending(candidates, budget, seed)
        ).select("user_id")
    )

    throttled_count = 0
    last_id = saved_responses.selectExpr("coalesce(max(response_id), -1)").first()[0]
    for ids in split_into_ranges(
        sample.rows,
        "user_id",
        math.ceil(sample.count / calls_per_save) if calls_per_save else 1,
    ):
        responses = score_with(
            prepare(ids), scorer, first_response_id=last_id + 1, **options
        )
        batch_metrics = journal.append(
            SCORE_RESPONSES,
            responses,
            refusals=F.sum("refusals"),
            last_id=F.max("response_id"),
        )
        if batch_metrics["count"]:
            throttled_count = throttled_count + batch_metrics["refusals"]
            last_id = batch_metrics["last_id"]

    report = LiveScanReport(
        sample.count,
        throttled_count,
        warehousing.settle_accounts(warehouse, journal.read(SCORE_RESPONSES)),
    )
    log.info("%s", report)
    return report
