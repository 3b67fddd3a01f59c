"""Recurring warehouse jobs for a study: maintenance, capped search rounds, and budgeted scoring runs.

Any output other than posts and accounts is written to a journal first. All writes are idempotent,
so an interrupted job can simply be rerun.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from sharechatter.jobs import erasure, warehousing
from sharechatter.jobs.collection import POST_ROUNDS, REJECTED_PAYLOADS
from sharechatter.jobs.maintenance import MaintenanceReport
from sharechatter.operators import accounts as registry
from sharechatter.operators import search
from sharechatter.operators.counts import scan_coverage
from sharechatter.operators.posts import get_missing_id_rejects
from sharechatter.operators.ranking import deduplicate_by_key
from sharechatter.scratch import scratch_scope, stage
from sharechatter.sources.journal import Journal
from sharechatter.sources.tables import TableSpec
from sharechatter.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ROUND_YIELDS = TableSpec(
    "round_yields",
    {"round_no": "int", "term": "string", "found": "bigint", "retweets": "bigint"},
    ("round_no", "term"),
)
# A feed has its own round numbering, so its post attributions are stored separately from those of live searches.
FEED_POST_ROUNDS = replace(POST_ROUNDS, name="feed_post_rounds")
SCAN_ERRORS = TableSpec(
    "scan_errors",
    {
        "user_id": "bigint",
        "response_id": "bigint",
        "requested_at": "timestamp",
        "error": "string",
    },
    ("user_id", "response_id"),
)


@dataclass(frozen=True)
class ScoringRunReport:
    """Counts for a scoring run: accounts ``attempted`` and resolved (``settled``), then ``scanned`` of ``total``."""

    attempted: int
    settled: int
    scanned: int
    total: int


def maintain(warehouse: Warehouse) -> MaintenanceReport:
    """Purge leftover retweets from the affected day partitions, then register the authors of the remaining posts."""
    sum_exprs = (coalesce(F.sum(name), lit(0)) for name in ("posts_before", "retweets"))
    post_count, purged_count = erasure.purge_retweets(warehouse).agg(*sum_exprs).first()
    accounts_added = warehousing.register_authors(warehouse, warehouse.posts.read())
    account_count = warehouse.accounts.read().count()
    return MaintenanceReport(
        post_count,
        purged_count,
        post_count - purged_count,
        account_count - accounts_added,
        accounts_added,
        account_count,
    )


def collect_rounds(
    warehouse: Warehouse,
    journal: Journal,
    deliveries: DataFrame,
    rounds: range,
    terms: DataFrame,
    cap: int | None = search.SEARCH_CAP,
    lang: str | None = "en",
) -> warehousing.LoadReport:
    """Search the deliveries of complete ``rounds`` in one pass, with the same result as running them sequentially.

    Each term matches its ``cap`` newest posts per round, and retweets count towards the cap. A new original post is
    stored from its earliest round and term, as recorded in ``feed_post_rounds``. Per-search counts are written to
    ``round_yields``, and deliveries missing a post id or author id to ``rejected_payloads``.
    """
    group_columns = ["round_no"]
    round_deliveries = deliveries.filter(
        col("round_no").between(rounds.start, rounds.stop - 1)
    )
    payloads = search.filter_searchable(round_deliveries, lang)
    rejected_count = journal.add_missing(
        REJECTED_PAYLOADS,
        deduplicate_by_key(get_missing_id_rejects(round_deliveries), "arrival_id"),
        rounds,
    )
    with scratch_scope():
        hits = stage(search.get_capped_hits(payloads, terms, cap, group_columns))
        count_exprs = count("*").alias("found"), count_if("is_retweet").alias(
            "retweets"
        )
        journal.add_missing(
            ROUND_YIELDS,
            hits.rows.groupBy(*ROUND_YIELDS.keys).agg(*count_exprs),
            rounds,
        )

        new_hits = stage(
            warehouse.posts.absent(search.first_hit_per_post(hits.rows, group_columns))
        )
        journal.add_missing(FEED_POST_ROUNDS, new_hits.rows, rounds)
        new_posts = stage(
            search.build_posts_from_hits(payloads, terms, new_hits.rows, new_hits.count)
        )
        log.info(
            "Found %d posts, of which %d are new, and set aside %d payloads.",
            hits.count,
            new_hits.count,
            rejected_count,
        )
        return warehousing.add_posts(warehouse, new_posts.rows)


def compute_search_yields(journal: Journal, rounds: range | None = None) -> DataFrame:
    """Return the number of posts ``found`` for each round and term with hits, broken down into ``retweets``,
    ``inserted`` and ``known`` (already in the table or found by an earlier search).
    """
    key_columns = list(ROUND_YIELDS.keys)
    inserted_counts = (
        journal.read(FEED_POST_ROUNDS, rounds)
        .groupBy(key_columns)
        .agg(count("*").alias("inserted"))
    )
    yields = (
        journal.read(ROUND_YIELDS, rounds)
        .join(inserted_counts, key_columns, "left")
        .fillna({"inserted": 0})
    )
    return yields.withColumn("known", expr("found - retweets - inserted"))


def score_accounts(
    warehouse: Warehouse,
    journal: Journal,
    responses: DataFrame,
    budget: int | None = registry.SCAN_BUDGET,
    seed: int | None = None,
) -> ScoringRunReport:
    """Sample up to ``budget`` pending accounts (all if ``None``) and resolve each from its earliest usable response.

    Any error tags the account as suspended and is recorded in ``scan_errors``. An account without a usable response
    stays pending. All of a run's account updates are saved in a single write.
    """
    table = warehouse.accounts
    table.finish_rewrite()
    with scratch_scope():
        pending = registry.pending_accounts(table.read())
        sample = stage(
            (
                pending
                if budget is None
                else registry.sample_pending(pending, budget, seed)
            ).select("user_id")
        )
        matched_responses = stage(
            registry.lookup_responses(sample.rows, responses, sample.count)
        ).rows
        errors = matched_responses.filter("error IS NOT NULL").withColumnRenamed(
            "date_updated_iso", "requested_at"
        )
        journal.add_missing(SCAN_ERRORS, errors)
        resolved_count = warehousing.upsert_accounts(
            warehouse,
            registry.resolve_pending_accounts(
                pending, table.bucketed(matched_responses)
            ),
        )
    report = ScoringRunReport(
        sample.count,
        resolved_count,
        *scan_coverage(table.read()).select("scanned", "total").first(),
    )
    log.info("%s", report)
    return report


def refresh_scores(warehouse: Warehouse, responses: DataFrame) -> int:
    """Rescore or unsuspend every account with a successful response newer than its last scan, and return the count."""
    table = warehouse.accounts
    table.finish_rewrite()
    latest_successes = table.bucketed(registry.get_latest_successes(responses))
    return warehousing.upsert_accounts(
        warehouse, registry.apply_newer_scores(table.read(), latest_successes)
    )
