"""Stage 3: assign bot scores to registered accounts."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr, lit

from sharechatter import schemas
from sharechatter.functions.scores import is_usable
from sharechatter.operators import accounts as registry
from sharechatter.operators.accounts import SCAN_BUDGET
from sharechatter.operators.calls import SCORED, Scorer, score_with
from sharechatter.operators.counts import scan_coverage
from sharechatter.operators.ranking import split_into_ranges
from sharechatter.operators.spans import BatchRange
from sharechatter.scratch import WriteResult
from sharechatter.sources.store import Store
from sharechatter.sources.tables import TableSpec

log = logging.getLogger(__name__)

CALLS_PER_CHECKPOINT = 1_000

SCAN_DRAWS = TableSpec(
    "scan_draws", {"run_no": "int", "user_id": "bigint"}, ("run_no", "user_id")
)
SCAN_OUTCOMES = TableSpec(
    "scan_outcomes",
    {
        "user_id": "bigint",
        "run_no": "int",
        "response_id": "bigint",
        "error": "string",
        **schemas.ACCOUNT_SCAN,
    },
    ("user_id",),
)
SCORE_RESPONSES = TableSpec("score_responses", SCORED, ("response_id",))


@dataclass(frozen=True)
class ScanReport:
    """Counts for a scoring run: accounts ``attempted`` and resolved (``settled``), then ``scanned`` out of ``total``.

    A live run also reports its API ``calls`` and how many of them were rate-limited (``refusals``).
    """

    run_no: int
    budget: int | None
    attempted: int
    settled: int
    scanned: int
    total: int
    calls: int = 0
    refusals: int = 0


class ScoreRequestResult(NamedTuple):
    """All saved ``responses``, the number of new API ``calls``, and how many were rate-limited (``refusals``)."""

    responses: DataFrame
    calls: int
    refusals: int


def score_accounts(
    store: Store,
    responses: DataFrame,
    budget: int | None = SCAN_BUDGET,
    seed: int | None = None,
) -> ScanReport:
    """Run the next scan: sample up to ``budget`` pending accounts (all if ``None``) and apply their ``responses``.

    Any error tags the account as suspended and is recorded in ``scan_outcomes``. An account
    without a usable response stays pending. An interrupted run resumes with its saved sample.
    """
    return _run_scan(store, lambda _sample: responses, budget, seed)


def score_accounts_live(
    store: Store,
    scorer: Scorer,
    budget: int | None = SCAN_BUDGET,
    seed: int | None = None,
    calls_per_save: int | None = CALLS_PER_CHECKPOINT,
    prepare: Callable[[DataFrame], DataFrame] = lambda ids: ids,
    **options: Any,
) -> ScanReport:
    """Like :func:`score_accounts`, but fetch the responses by calling ``scorer(user_id)``.

    ``options`` are passed to :func:`~sharechatter.operators.calls.score_with`, e.g. a ``quota`` shared by all calls.
    Rate-limited calls are retried after a wait and never suspend an account. ``prepare`` can add columns to the
    sampled ids for a scorer that takes other ``arguments``.

    A run can take hours, so responses are checkpointed about every ``calls_per_save`` accounts and an interruption
    loses at most one batch. Pass ``None`` to save only once.
    """
    batch_results: list[ScoreRequestResult] = []

    def fetch_responses(sample: WriteResult) -> DataFrame:
        num_batches = math.ceil(sample.count / calls_per_save) if calls_per_save else 1
        for ids in split_into_ranges(
            sample.rows.select("user_id"), "user_id", num_batches
        ):
            batch_results.append(request_scores(store, prepare(ids), scorer, **options))
        return batch_results[-1].responses

    report = _run_scan(store, fetch_responses, budget, seed)
    return replace(
        report,
        calls=sum(batch.calls for batch in batch_results),
        refusals=sum(batch.refusals for batch in batch_results),
    )


def process_backlog(
    store: Store,
    responses: DataFrame,
    runs: int,
    share: float,
    max_budget: int = SCAN_BUDGET,
) -> list[ScanReport]:
    """Execute the remaining scoring runs up to run number ``runs``, seeding each with its run number.

    The budget is the fraction ``share`` of the backlog before run 1. On restart it is recovered from
    that run's saved sample, so the remaining runs match those of an uninterrupted series.
    """
    samples_table = store.table(SCAN_DRAWS)
    if _format_run_label(1) in samples_table.labels():
        budget = samples_table.read().filter("run_no = 1").count()
    else:
        budget = min(
            math.ceil(share * registry.pending_accounts(store.accounts.read()).count()),
            max_budget,
        )
    return [
        score_accounts(store, responses, budget, seed=run_no)
        for run_no in range(_get_next_run_no(store), runs + 1)
    ]


def request_scores(
    store: Store, requests: DataFrame, scorer: Scorer, **options: Any
) -> ScoreRequestResult:
    """Call the scorer for the requested accounts and append its responses to ``score_responses``.

    API calls cost money, so accounts that are unknown, resolved or already have a usable response are skipped.
    Accounts with only empty responses are retried.
    """
    responses_table = store.table(SCORE_RESPONSES)
    saved_responses = responses_table.read()
    pending = registry.filter_pending_ids(
        requests, store.accounts.read_within(BatchRange(requests, "user_id"))
    )
    to_score = pending.join(saved_responses.filter(is_usable()), "user_id", "left_anti")
    next_id = saved_responses.selectExpr("coalesce(max(response_id) + 1, 0)").first()[0]
    responses = score_with(to_score, scorer, first_response_id=next_id, **options)
    observation = Observation()
    response_count = responses_table.append(
        responses.observe(observation, expr("coalesce(sum(refusals), 0) AS refusals"))
    ).count
    throttled_count = observation.get["refusals"] if response_count else 0
    log.info(
        "Made %d scoring calls, of which a rate limit refused %d.",
        response_count + throttled_count,
        throttled_count,
    )
    return ScoreRequestResult(
        responses_table.read(), response_count + throttled_count, throttled_count
    )


def apply_responses(
    store: Store,
    responses: DataFrame,
    id_range: BatchRange,
    label: str,
    run_no: int | None = None,
) -> WriteResult:
    """Apply ``responses`` (one per account) to the pending accounts, recording each in ``scan_outcomes`` first.

    The account table read is pruned to ``id_range``, which covers the accounts that may have a response.
    """
    accounts = store.accounts.read_within(id_range)
    pending_responses = registry.filter_pending_ids(responses, accounts).withColumn(
        "run_no", lit(run_no)
    )
    outcomes = store.table(SCAN_OUTCOMES).upsert(pending_responses, label)
    return store.accounts.upsert(
        registry.resolve_pending_accounts(accounts, outcomes.rows), label
    )


def refresh_scores(store: Store, responses: DataFrame) -> WriteResult:
    """Rescore or unsuspend every account that has a successful response newer than its last scan."""
    written = store.accounts.upsert(
        registry.refresh_stale(store.accounts.read(), responses)
    )
    log.info("Refreshed %d accounts.", written.count)
    return written


def _run_scan(
    store: Store,
    get_responses: Callable[[WriteResult], DataFrame],
    budget: int | None,
    seed: int | None,
) -> ScanReport:
    run_no = _get_next_run_no(store)
    accounts = store.accounts.read()
    ids = (
        registry.pending_accounts(accounts)
        if budget is None
        else registry.sample_pending(accounts, budget, seed)
    )
    sample = store.table(SCAN_DRAWS).append(
        ids.withColumn("run_no", lit(run_no)), _format_run_label(run_no)
    )
    responses = registry.lookup_responses(
        sample.rows, get_responses(sample), sample.count
    )
    resolved = apply_responses(
        store,
        responses,
        BatchRange(sample.rows, "user_id"),
        _format_run_label(run_no),
        run_no,
    )
    coverage = scan_coverage(store.accounts.read()).select("scanned", "total").first()
    log.info(
        "Run %d attempted %d accounts (budget: %s) and settled %d.",
        run_no,
        sample.count,
        budget,
        resolved.count,
    )
    log.info("%d of %d accounts are scanned.", coverage.scanned, coverage.total)
    return ScanReport(
        run_no, budget, sample.count, resolved.count, coverage.scanned, coverage.total
    )


def _format_run_label(run_no: int) -> str:
    return f"scan_{run_no}"


def _get_next_run_no(store: Store) -> int:
    committed_labels = store.accounts.labels()
    return next(
        run_no
        for run_no in count(1)
        if _format_run_label(run_no) not in committed_labels
    )
