"""Helpers for a directory of input tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sharechatter import schemas
from sharechatter.scratch import scratch_path
from sharechatter.sources.store import Store
from sharechatter.sources.warehouse import WarehouseLayout, Warehouse

INPUT_TABLES = {
    "listing": schemas.LISTING,
    "listing_history": schemas.LISTING_EDITION,
    "raw_posts": schemas.DELIVERY,
    "post_lines": schemas.ARCHIVE_LINE,
    "search_attempts": schemas.SEARCH_ATTEMPT,
    "search_results": schemas.SEARCH_RESULT,
    "stored_posts": schemas.POST,
    "legacy_posts": schemas.LEGACY_POST,
    "accounts": schemas.ACCOUNT,
    "legacy_accounts": schemas.LEGACY_ACCOUNT,
    "score_responses": schemas.SCORE_RESPONSE,
    "score_lines": schemas.ARCHIVE_LINE,
    "daily_prices": schemas.DAILY_PRICE,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.to_ddl(INPUT_TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def create_temp_warehouse(
    spark: SparkSession, data_dir: str, by_day: bool = False
) -> Warehouse:
    """Create a temporary warehouse in its own database and load the posts and accounts from ``data_dir``."""
    posts, accounts = read_tables(spark, data_dir, "stored_posts", "accounts")
    database = f"sharechatter_{uuid.uuid4().hex}"
    location = scratch_path(spark, "warehouse")
    warehouse = Warehouse(
        spark, database, location, WarehouseLayout.fitting(posts, by_day)
    )
    warehouse.accounts.insert(accounts)
    warehouse.posts.insert(posts)
    return warehouse


def stream_tables_to_completion(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[..., StreamingQuery],
    *names: str,
) -> None:
    """Start a streaming query with one input stream per named table and wait until it has processed all files.

    The files are not ordered by arrival, so they are read as a single micro-batch.
    """
    # A glob pattern lets the path refer to either a single file or a directory.
    schema_by_glob = {
        f"{data_dir}/{{{name}.parquet}}": schemas.to_ddl(INPUT_TABLES[name])
        for name in names
    }
    start_query(
        *(
            spark.readStream.schema(schema).parquet(pattern)
            for pattern, schema in schema_by_glob.items()
        )
    ).awaitTermination()


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty temporary store."""
    return Store(spark, scratch_path(spark, "store"))


def create_temp_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a temporary store seeded with the posts and accounts in ``data_dir``, leaving those files unmodified."""
    posts_path = table_path(data_dir, "stored_posts")
    accounts_path = table_path(data_dir, "accounts")
    return Store(spark, scratch_path(spark, "store"), posts_path, accounts_path)
