"""Relational database jobs: export data, score accounts in place, and migrate from a legacy database."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from sharechatter import schemas
from sharechatter.jobs.exchange import (
    AccountImport,
    PostImport,
    import_legacy_accounts,
    import_legacy_posts,
)
from sharechatter.operators.accounts import lookup_responses, resolve_pending_accounts
from sharechatter.scratch import scratch_scope, stage
from sharechatter.session import get_settings_by_prefix
from sharechatter.sources import jdbc
from sharechatter.sources.jdbc import Database
from sharechatter.sources.store import ACCOUNTS, POSTS, Store

log = logging.getLogger(__name__)

LAYOUT_PREFIX = "spark.sharechatter.legacy."

# The legacy collector's table names, and its names for the columns that are named differently in the store.
_POST_TABLE = "tweepy_cashtags_main"
_ACCOUNT_TABLE = "users"
_LEGACY_COLUMN_NAMES = {
    "derived_url": "derived_URL",
    "search_term": "tweepy_search_term",
    "date_updated_iso": "date_updated_ISO",
}


@dataclass(frozen=True)
class LegacyLayout:
    """Table and column names of a legacy database. ``columns`` maps store names to legacy names."""

    posts_table: str = _POST_TABLE
    accounts_table: str = _ACCOUNT_TABLE
    columns: Mapping[str, str] = field(default_factory=_LEGACY_COLUMN_NAMES.copy)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> LegacyLayout:
        """Override the defaults with ``spark.sharechatter.legacy.posts_table``, ``accounts_table`` and ``column.*``."""
        overrides = get_settings_by_prefix(spark, LAYOUT_PREFIX)
        columns = _LEGACY_COLUMN_NAMES | get_settings_by_prefix(
            spark, f"{LAYOUT_PREFIX}column."
        )
        return cls(
            overrides.get("posts_table", _POST_TABLE),
            overrides.get("accounts_table", _ACCOUNT_TABLE),
            columns,
        )


@dataclass(frozen=True)
class MigrationReport:
    """Counts of rows read and of posts dropped as retweets or duplicates, plus the results of both imports."""

    posts_read: int
    posts_dropped: int
    accounts_read: int
    posts: PostImport
    accounts: AccountImport


@dataclass(frozen=True)
class AccountUpdateReport:
    """The number of accounts updated (``settled``), and the database's resulting ``scanned`` and ``total`` counts."""

    settled: int
    scanned: int
    total: int


def export_to_database(store: Store, database: Database) -> None:
    """Insert missing posts and accounts into the database's ``posts`` and ``accounts`` tables."""
    for spec in (POSTS, ACCOUNTS):
        jdbc.write_jdbc(store.table(spec).read(), database, spec)


def update_pending_accounts(
    database: Database, responses: DataFrame
) -> AccountUpdateReport:
    """Update each pending account in the database with the scores or error tag from its earliest usable response.

    Resolved accounts are never modified and unknown accounts are not inserted, so the job is idempotent.
    """
    spark = responses.sparkSession
    jdbc.ensure_table(spark, database, ACCOUNTS)
    with scratch_scope():
        pending = stage(
            jdbc.read_jdbc(spark, database, ACCOUNTS).filter("id_str IS NULL")
        )
        updates = resolve_pending_accounts(
            pending.rows, lookup_responses(pending.rows, responses, pending.count)
        )
        updated_count = jdbc.update_where_null(
            stage(updates).rows,
            database,
            ACCOUNTS,
            list(schemas.ACCOUNT_SCAN),
            while_null="id_str",
        )
    scanned, total = jdbc.count_non_null(spark, database, ACCOUNTS, "id_str")
    log.info(
        "Settled %d accounts; %d of %d are scanned.", updated_count, scanned, total
    )
    return AccountUpdateReport(updated_count, scanned, total)


def migrate(
    store: Store, source: Database, layout: LegacyLayout, zone: str
) -> MigrationReport:
    """Migrate the accounts and original posts from a database with the legacy schema, without modifying it.

    ``zone`` is the time zone of the source's scan timestamps. A source with a missing column is rejected before any
    write. Authors missing from its account table are registered as pending. The migration is idempotent.
    """
    table_schemas = {
        layout.posts_table: schemas.LEGACY_POST,
        layout.accounts_table: schemas.LEGACY_ACCOUNT,
    }
    validated_dfs = [
        jdbc.read_external_table(store.spark, source, *table, layout.columns)
        for table in table_schemas.items()
    ]
    legacy_posts, legacy_accounts = map(stage, validated_dfs)
    account_import = import_legacy_accounts(store, legacy_accounts.rows, zone)
    post_import = import_legacy_posts(store, legacy_posts.rows)
    dropped_count = legacy_posts.count - post_import.new_posts.count
    log.info(
        "Read %d posts and %d accounts, and dropped %d posts.",
        legacy_posts.count,
        legacy_accounts.count,
        dropped_count,
    )
    return MigrationReport(
        legacy_posts.count,
        dropped_count,
        legacy_accounts.count,
        post_import,
        account_import,
    )
