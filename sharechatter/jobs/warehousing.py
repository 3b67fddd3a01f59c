"""Core warehouse jobs: load data, collect posts, score accounts, and look up posts and accounts by id."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sharechatter import schemas
from sharechatter.operators import accounts as registry
from sharechatter.operators.joins import lookup_join
from sharechatter.operators.search import (
    first_originals,
    match_terms,
    filter_searchable,
)
from sharechatter.scratch import stage
from sharechatter.sources.warehouse import CatalogTable, Warehouse

FILES_PER_BUCKET = 4

_POST_LOOKUP_COLUMNS = ("user_id", "created_at", "tweet_text_short")
_ACCOUNT_LOOKUP_COLUMNS = ("id_str", "cap_english")


@dataclass(frozen=True)
class LoadReport:
    """The number of rows inserted into each table."""

    posts_added: int
    accounts_added: int


def load(warehouse: Warehouse, posts: DataFrame, accounts: DataFrame) -> LoadReport:
    """Insert the posts and accounts with new keys. Existing rows are never updated, so the load is idempotent."""
    accounts_added = warehouse.accounts.insert(accounts)
    return LoadReport(warehouse.posts.insert(posts), accounts_added)


def collect(
    warehouse: Warehouse,
    deliveries: DataFrame,
    terms: DataFrame,
    lang: str | None = "en",
) -> LoadReport:
    """Insert each new original post from its first delivery matching a term, and register new authors as pending."""
    posts = first_originals(
        match_terms(filter_searchable(deliveries, lang), terms), ["arrival_id"]
    )
    return add_posts(warehouse, stage(warehouse.posts.absent(posts)).rows)


def add_posts(warehouse: Warehouse, new_posts: DataFrame) -> LoadReport:
    """Append posts, which must be deduplicated and not yet stored, and register their new authors as pending.

    Authors are written first, so a failure between the writes loses none: a rerun finds the same posts missing.
    """
    accounts_added = register_authors(warehouse, new_posts)
    return LoadReport(warehouse.posts.append(new_posts), accounts_added)


def register_authors(warehouse: Warehouse, posts: DataFrame) -> int:
    """Insert the posts' new authors as pending accounts and return the number inserted."""
    return warehouse.accounts.insert(
        registry.to_pending_accounts(registry.distinct_authors(posts))
    )


def settle_accounts(warehouse: Warehouse, responses: DataFrame) -> int:
    """Score or suspend each pending account from its earliest usable response, if any, and return the number updated.

    Parquet rows cannot be updated in place, so the account table is rewritten if any account changes.
    """
    table = warehouse.accounts
    table.finish_rewrite()
    first_responses = table.bucketed(registry.get_first_responses(responses))
    return upsert_accounts(
        warehouse, registry.resolve_pending_accounts(table.read(), first_responses)
    )


def upsert_accounts(warehouse: Warehouse, new_rows: DataFrame) -> int:
    """Upsert ``new_rows``, which must be unique by ``user_id``, in a single table rewrite and return their count."""
    table = warehouse.accounts
    updates = stage(new_rows.select(*schemas.ACCOUNT))
    if updates.count:
        unchanged = table.read().join(
            table.bucketed(updates.rows.select("user_id")), "user_id", "left_anti"
        )
        table.rewrite(unchanged.unionByName(updates.rows))
    return updates.count


def compact(warehouse: Warehouse, files_per_bucket: int = FILES_PER_BUCKET) -> None:
    """Compact the small files left by inserts so that a lookup opens one file per bucket. The data is unchanged.

    Only tables or day partitions with more than ``files_per_bucket`` files in a bucket are rewritten.
    """
    for table in (warehouse.posts, warehouse.accounts):
        table.finish_rewrite()
        if days := table.fragmented_days(files_per_bucket):
            table.rewrite(table.read(days), days)


def look_up_accounts(warehouse: Warehouse, ids: DataFrame) -> DataFrame:
    """Return a ``found`` flag, the account status and the main score for each distinct id in single-column ``ids``."""
    accounts = _lookup_by_ids(
        warehouse.accounts, ids, "user_id", *_ACCOUNT_LOOKUP_COLUMNS
    )
    return accounts.select(lit("accounts").alias("table_name"), "*")


def look_up_posts(warehouse: Warehouse, ids: DataFrame) -> DataFrame:
    """Return a ``found`` flag, the post and its author's score for each distinct id in single-column ``ids``."""
    posts = stage(_lookup_by_ids(warehouse.posts, ids, *_POST_LOOKUP_COLUMNS))
    authors = stage(
        warehouse.accounts.rows_for(posts.rows.select("user_id")).select(
            "user_id", *_ACCOUNT_LOOKUP_COLUMNS
        )
    )
    scored_posts = lookup_join(
        posts.rows,
        authors.rows,
        ["user_id"],
        "left",
        table_rows=authors.count,
        spread_by=["row_key"],
    )
    return scored_posts.select(
        lit("posts").alias("table_name"), *posts.rows.columns, *_ACCOUNT_LOOKUP_COLUMNS
    )


def _lookup_by_ids(table: CatalogTable, ids: DataFrame, *columns: str) -> DataFrame:
    lookup_keys = stage(ids.toDF("row_key").dropna().distinct()).rows
    matches = table.rows_for(lookup_keys).select(
        col(table.key).alias("row_key"), lit(True).alias("found"), *columns
    )
    bucketed_keys = table.bucketed(lookup_keys.toDF(table.key)).toDF("row_key")
    return bucketed_keys.join(matches, "row_key", "left").fillna({"found": False})
