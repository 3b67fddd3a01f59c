"""Queries that score accounts and report on the scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from sharechatter.analytics import scores as reports
from sharechatter.analytics.validity import scan_priorities
from sharechatter.functions.scores import scan_status
from sharechatter.jobs import scoring
from sharechatter.jobs.archives import load_archived_responses, quarantine_corrupt_lines
from sharechatter.operators import accounts, counts
from sharechatter.operators.recorded_calls import (
    recorded_scorer,
    with_recorded_response,
)
from sharechatter.scratch import scratch_path
from sharechatter.sources import json_lines
from sharechatter.sources.datasets import (
    create_empty_store,
    read_table,
    read_tables,
    create_temp_store,
)

SEED = 42


def score_accounts_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score one random batch of pending accounts and return the updated account table."""
    store = create_temp_store(spark, data_dir)
    scoring.score_accounts(
        store, read_table(spark, data_dir, "score_responses"), seed=SEED
    )
    return store.accounts.read()


def score_accounts_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three scoring batches, each a quarter of the backlog.

    Return every account with the number of times it was sampled and the run that resolved it.
    """
    store = create_temp_store(spark, data_dir)
    scoring.process_backlog(
        store, read_table(spark, data_dir, "score_responses"), runs=3, share=0.25
    )
    sample_counts = store.table(scoring.SCAN_DRAWS).read().groupBy("user_id").count()
    outcomes = store.table(scoring.SCAN_OUTCOMES).read().select("user_id", "run_no")
    return (
        store.accounts.read()
        .join(sample_counts, "user_id", "left")
        .join(outcomes, "user_id", "left")
        .selectExpr(
            "user_id",
            "id_str",
            "cap_english",
            "cap_universal",
            "date_updated_iso",
            "int(coalesce(count, 0)) AS times_drawn",
            "run_no AS finished_in_run",
        )
    )


def backfill_score_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all pending accounts from archived scoring responses and return the account table."""
    store = create_temp_store(spark, data_dir)
    lines = read_table(spark, data_dir, "score_lines")
    scoring.score_accounts(
        store,
        load_archived_responses(store, json_lines.parse_score_lines(lines)),
        budget=None,
    )
    return store.accounts.read()


def score_with_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response for each pending account from a scorer that replays recorded responses."""
    store = create_temp_store(spark, data_dir)
    pending = accounts.pending_accounts(store.accounts.read()).select("user_id")
    requests = with_recorded_response(
        pending, read_table(spark, data_dir, "score_responses")
    )
    result = scoring.request_scores(
        store, requests, recorded_scorer, arguments=["recorded"]
    )
    return accounts.flatten_responses(result.responses).selectExpr(
        "user_id",
        "date_updated_iso AS called_at",
        "error",
        "id_str",
        "cap_english",
        "cap_universal",
        "raw_eng_overall",
    )


def refresh_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest successful responses and return every account with the action taken on it."""
    store = create_temp_store(spark, data_dir)
    previous_state = store.accounts.read().select(
        "user_id",
        scan_status(col("id_str")).alias("status"),
        col("cap_english").alias("previous_cap_english"),
    )
    changed = scoring.refresh_scores(
        store, read_table(spark, data_dir, "score_responses")
    ).rows
    action = (
        when(isnull("changed"), "kept")
        .when(col("status") == "pending", "scored")
        .when(col("status") == "suspended", "restored")
        .otherwise("rescored")
    )
    history = previous_state.join(
        changed.selectExpr("user_id", "true AS changed"), "user_id", "left"
    )
    return (
        store.accounts.read()
        .join(history.withColumn("action", action), "user_id")
        .select(
            "user_id",
            "action",
            "id_str",
            "date_updated_iso",
            "cap_english",
            "cap_universal",
            "previous_cap_english",
        )
    )


def read_score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the score archive from files and return each non-blank line's main fields or rejection reason."""
    archive_dir = scratch_path(spark, "archive")
    json_lines.write_lines(read_table(spark, data_dir, "score_lines"), archive_dir)
    return quarantine_corrupt_lines(
        create_empty_store(spark), json_lines.read_responses(spark, archive_dir)
    ).selectExpr(
        "status",
        "user_id",
        "requested_at",
        "error",
        "result.user.user_data.id_str",
        "result.cap.english AS cap_english",
        "result.raw_scores.universal.overall AS raw_universal_overall",
        "bad_line",
    )


def flatten_score_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate scoring responses and flatten them into the account table's columns."""
    return accounts.deduplicate_responses(
        read_table(spark, data_dir, "score_responses")
    )


def sample_pending_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next scoring batch: a reproducible random sample of up to 50,000 pending accounts."""
    return accounts.sample_pending(read_table(spark, data_dir, "accounts"), seed=SEED)


def pending_scan_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pending accounts by post count, so that the first scans cover the most posts."""
    return scan_priorities(*read_tables(spark, data_dir, "stored_posts", "accounts"))


def guard_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each requested account needs a paid scoring call."""
    return accounts.request_statuses(
        *read_tables(spark, data_dir, "score_responses", "accounts")
    )


def scan_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scanned accounts and the runs needed to clear the backlog."""
    return counts.scan_coverage(read_table(spark, data_dir, "accounts"))


def score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each of the 30 scores to help choose a threshold."""
    return reports.histograms(read_table(spark, data_dir, "accounts"))


def score_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the English and language-independent models to show where model choice matters."""
    return reports.model_agreement(read_table(spark, data_dir, "accounts"))


def suspension_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise scoring failures and recovery rates by cause to distinguish permanent from transient errors."""
    return reports.suspension_causes(read_table(spark, data_dir, "score_responses"))
