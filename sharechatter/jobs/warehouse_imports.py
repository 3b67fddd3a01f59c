"""Import historical data into the warehouse from JSON Lines archives and legacy-format dumps.

Behaviour matches :mod:`~sharechatter.jobs.archives` and :mod:`~sharechatter.jobs.exchange`. Stored posts
are never shuffled or rewritten, and all imports are idempotent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, struct

from sharechatter.jobs import archives, warehousing
from sharechatter.jobs.exchange import AccountImport, merge_accounts
from sharechatter.operators import legacy
from sharechatter.operators.posts import drop_retweets
from sharechatter.operators.ranking import first_per_key
from sharechatter.scratch import scratch_scope, stage
from sharechatter.sources.journal import Journal
from sharechatter.sources.warehouse import Warehouse


@dataclass(frozen=True)
class BackfillReport:
    """Counts of rows ``added`` from an archive and of distinct corrupt lines newly ``quarantined``."""

    added: warehousing.LoadReport
    quarantined: int


@dataclass(frozen=True)
class PostImportReport:
    """Counts of rows ``added`` from a post dump and of unparseable values per affected column (``unreadable``)."""

    added: warehousing.LoadReport
    unreadable: dict[str, int]


def backfill(
    warehouse: Warehouse,
    journal: Journal,
    parsed_lines: DataFrame,
    terms: DataFrame,
    lang: str | None = "en",
) -> BackfillReport:
    """Insert each new original post from its first line that matches a term, and register new authors as pending.

    The archive is parsed once. Corrupt lines go to the journal's ``damaged_lines`` with their file name and reason.
    """
    with scratch_scope():
        lines = stage(archives.filter_archive_lines(parsed_lines, terms, lang)).rows
        quarantined_count = journal.add_missing(
            archives.DAMAGED_LINES, archives.summarise_corrupt_lines(lines)
        )
        new_posts = stage(warehouse.posts.absent(archives.extract_posts(lines)))
        return BackfillReport(
            warehousing.add_posts(warehouse, new_posts.rows), quarantined_count
        )


def archived_responses(journal: Journal, parsed_lines: DataFrame) -> DataFrame:
    """Return a score archive's usable lines as scoring responses, quarantining corrupt lines in ``damaged_lines``."""
    lines = stage(parsed_lines).rows
    journal.add_missing(archives.DAMAGED_LINES, archives.summarise_corrupt_lines(lines))
    return archives.extract_responses(lines)


def import_posts(warehouse: Warehouse, legacy_posts: DataFrame) -> PostImportReport:
    """Insert the new original posts from a dump, along with their authors. Unparseable values become null."""
    with scratch_scope():
        new_posts = stage(
            warehouse.posts.absent(drop_retweets(legacy_posts)),
            lost=struct(*legacy.unreadable_counts()),
        )
        load_report = warehousing.add_posts(
            warehouse, legacy.posts_from_legacy(new_posts.rows)
        )
    return PostImportReport(
        load_report,
        {
            name: count
            for name, count in new_posts.metrics["lost"].asDict().items()
            if count
        },
    )


def import_accounts(
    warehouse: Warehouse, legacy_accounts: DataFrame, zone: str = "UTC"
) -> AccountImport:
    """Insert new accounts from a dump with timestamps in ``zone``, and apply its scan results to pending accounts.

    If no pending account is resolved, the new rows are appended. Otherwise the account table is rewritten once.
    """
    table = warehouse.accounts
    table.finish_rewrite()
    source_accounts = legacy.accounts_from_legacy(
        legacy_accounts.filter("user_id IS NOT NULL"), zone
    )
    new_rows, report = merge_accounts(
        table.read(), table.bucketed(_deduplicate_accounts(source_accounts))
    )
    if report.settled:
        warehousing.upsert_accounts(warehouse, new_rows)
    elif report.inserted:
        table.append(new_rows)
    return report


def _deduplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Deduplicate accounts from overlapping dumps, preferring the latest scores, then a failed scan, then any row."""
    return first_per_key(
        accounts,
        ["user_id"],
        [desc_nulls_last("date_updated_iso"), asc_nulls_last("id_str")],
    )
