"""Account registry operations: register accounts, select them for scanning and apply scoring responses."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count_distinct,
    desc,
    lit,
    md5,
    substring,
)

from sharechatter import schemas
from sharechatter.functions import scores
from sharechatter.operators.joins import is_under_broadcast_row_limit
from sharechatter.operators.ranking import (
    block_offsets,
    deduplicate_by_key,
    first_per_key,
    number_rows,
)

# Maximum number of accounts per scoring run.
SCAN_BUDGET = 50_000

# The scoring service's error for an account that no longer exists.
ACCOUNT_NOT_FOUND_ERROR = "user not found"

_DIGEST_BLOCK_DIGITS = 3


def distinct_authors(posts: DataFrame) -> DataFrame:
    """Return the distinct non-null ``user_id`` values of the posts."""
    return posts.select("user_id").filter("user_id IS NOT NULL").distinct()


def to_pending_accounts(ids: DataFrame) -> DataFrame:
    """Build account rows for the given ids, with every other column null."""
    null_columns = (
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in schemas.ACCOUNT.items()
        if name != "user_id"
    )
    return ids.selectExpr("user_id", *null_columns)


def new_accounts(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return pending account rows for authors who are not yet registered."""
    return to_pending_accounts(
        distinct_authors(posts).join(accounts, "user_id", "left_anti")
    )


def pending_accounts(accounts: DataFrame) -> DataFrame:
    """Return the accounts that are neither scored nor marked as suspended."""
    return accounts.filter("id_str IS NULL")


def lookup_account(accounts: DataFrame, user_id: int) -> DataFrame:
    """Return one account's ``id_str`` and ``status``, or no rows if it is not registered."""
    status = scores.scan_status(col("id_str")).alias("status")
    return accounts.filter(col("user_id") == user_id).select(
        "user_id", "id_str", status
    )


def sample_pending(
    accounts: DataFrame, n: int = SCAN_BUDGET, seed: int | None = None
) -> DataFrame:
    """Uniformly sample exactly ``n`` pending accounts, or all if fewer, as ``user_id`` and ``draw_rank``.

    Accounts are ordered by a hash of seed and id, so a sample is reproducible and a larger one extends
    it. Row counts for the 4,096 hash prefixes determine which prefixes the sample needs; all others are
    filtered out at the scan. ``seed=None`` uses a random seed.
    """
    seed = secrets.randbits(63) if seed is None else seed
    digest = md5(concat(lit(f"{seed}:"), col("user_id").cast("string")))
    pending = pending_accounts(accounts).select("user_id", digest.alias("digest"))
    prefix = substring("digest", 1, _DIGEST_BLOCK_DIGITS)
    prefix_offsets = broadcast(
        block_offsets(pending, prefix).filter(col("_offset") < n)
    )
    sampled = number_rows(
        pending, prefix, ["digest", "user_id"], "position", prefix_offsets
    ).filter(col("position") < n)
    return sampled.select(
        "user_id", (col("position") + 1).cast("int").alias("draw_rank")
    )


def filter_pending_ids(ids: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keep rows whose account is registered and still pending, dropping both unknown and already scanned ids."""
    return ids.join(pending_accounts(accounts), "user_id", "left_semi")


def request_statuses(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each requested account's request count, status and ``should_score`` flag."""
    request_counts = requests.groupBy("user_id").agg(
        count_distinct("response_id").alias("requests")
    )
    statuses = accounts.select(
        "user_id", "id_str", scores.scan_status(col("id_str")).alias("status")
    )
    joined = request_counts.join(statuses, "user_id", "left").fillna(
        {"status": "unknown"}
    )
    return joined.withColumn("should_score", col("status") == "pending")


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Flatten each response into ``response_id``, ``user_id``, ``error`` and the 35 scan result columns."""
    return responses.select(
        "response_id", "user_id", "error", *scores.response_columns()
    )


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Flatten responses and deduplicate repeated deliveries by ``response_id``."""
    return deduplicate_by_key(flatten_responses(responses), "response_id")


def get_first_responses(
    responses: DataFrame, order_by: Sequence[str] = ("date_updated_iso", "response_id")
) -> DataFrame:
    """Return each account's first usable response, flattened. By default, this is the earliest requested."""
    return first_per_key(
        flatten_responses(responses.filter(scores.is_usable())), ["user_id"], order_by
    )


def lookup_responses(ids: DataFrame, responses: DataFrame, id_count: int) -> DataFrame:
    """Return the earliest usable response for each id. Ids without one are omitted and stay pending.

    A small id set is broadcast so that only the matching responses are shuffled.
    """
    user_ids = ids.select("user_id")
    if is_under_broadcast_row_limit(id_count):
        return get_first_responses(responses.join(broadcast(user_ids), "user_id"))
    return get_first_responses(responses).join(user_ids, "user_id")


def get_latest_successes(responses: DataFrame) -> DataFrame:
    """Return each account's most recently requested successful response, flattened."""
    newest_first = [desc("date_updated_iso"), desc("response_id")]
    return first_per_key(
        flatten_responses(responses.filter(scores.is_success())),
        ["user_id"],
        newest_first,
    )


def find_deleted_accounts(
    responses: DataFrame, error: str = ACCOUNT_NOT_FOUND_ERROR
) -> DataFrame:
    """Return the ``user_id`` of every account whose most recently requested response has exactly this error."""
    outcomes = responses.select(
        "user_id",
        "requested_at",
        "response_id",
        (col("error") == error).alias("is_gone"),
    )
    latest = first_per_key(
        outcomes, ["user_id"], [desc("requested_at"), desc("response_id")]
    )
    return latest.filter("is_gone").select("user_id")


def apply_scores(accounts: DataFrame, scan_results: DataFrame) -> DataFrame:
    """Return the accounts that have a scan result, with all 35 result columns replaced together. Never inserts."""
    non_scan_columns = [
        name for name in schemas.ACCOUNT if name not in schemas.ACCOUNT_SCAN
    ]
    return (
        accounts.select(*non_scan_columns)
        .join(scan_results, "user_id")
        .selectExpr(*schemas.ACCOUNT)
    )


def mark_suspended(accounts: DataFrame, failed: DataFrame) -> DataFrame:
    """Return the accounts in ``failed``, marked as suspended and otherwise unchanged."""
    failed_accounts = accounts.join(failed, "user_id", "left_semi")
    return failed_accounts.withColumn("id_str", lit(scores.SUSPENDED))


def resolve_pending_accounts(accounts: DataFrame, scan_results: DataFrame) -> DataFrame:
    """Return updated rows for pending accounts with a scan result: scored on success, suspended on any error."""
    pending = pending_accounts(accounts)
    scored = apply_scores(pending, scan_results.filter("error IS NULL"))
    return scored.unionByName(
        mark_suspended(pending, scan_results.filter("error IS NOT NULL"))
    )


def refresh_stale(accounts: DataFrame, responses: DataFrame) -> DataFrame:
    """Return updated rows for accounts, in any status, with a successful response newer than their last scan."""
    return apply_newer_scores(accounts, get_latest_successes(responses))


def apply_newer_scores(accounts: DataFrame, scan_results: DataFrame) -> DataFrame:
    """Like :func:`apply_scores`, but skip results no newer than the last scan. Expects one result per account."""
    last_scans = accounts.select(
        "user_id", "botolite_bs", col("date_updated_iso").alias("last_scan")
    )
    joined = last_scans.join(scan_results, "user_id")
    return joined.filter(
        "last_scan IS NULL OR last_scan < date_updated_iso"
    ).selectExpr(*schemas.ACCOUNT)
