"""Collect social media posts about listed shares, score their authors, and analyse the results."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from datetime import date
from functools import partial
from pkgutil import resolve_name
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, desc, explode, lit, split

from sharechatter import files, schemas
from sharechatter.analytics.cascades import retweet_cascades
from sharechatter.analytics.sketches import estimate_reach_by_period
from sharechatter.jobs import (
    all_stages,
    archives,
    collection,
    engagement,
    erasure,
    exchange,
    fetching,
    maintenance,
    relational,
    scoring,
    screening,
    warehouse_clients,
    warehouse_imports,
    warehouse_rounds,
    warehousing,
)
from sharechatter.jobs import tickers as ticker_jobs
from sharechatter.jobs.reach import rebuild_daily_reach
from sharechatter.learning.profile_score import train_profile_score_model
from sharechatter.learning.score_clusters import cluster_accounts
from sharechatter.learning.text_classifier import train_text_classifier
from sharechatter.learning.topics import learn_topics
from sharechatter.operators import calls, counts
from sharechatter.operators.accounts import (
    SCAN_BUDGET,
    lookup_account,
    find_deleted_accounts,
)
from sharechatter.operators.posts import LEGACY_TEXT_LIMIT
from sharechatter.operators.quota import Quota
from sharechatter.operators.search import SEARCH_CAP
from sharechatter.plans.catalog import QUERIES, STUDIES
from sharechatter.sources import jdbc, json_lines
from sharechatter.sources.feeds import read_feed, stream_feed
from sharechatter.sources.journal import Journal
from sharechatter.sources.listing_files import read_listing, read_tickers
from sharechatter.sources.publishing import resolve_published_path
from sharechatter.sources.store import Store
from sharechatter.sources.warehouse import WarehouseLayout, Warehouse
from sharechatter.streaming import ingest as ingestion
from sharechatter.streaming import live, pairing, polling, sessions, surges, windows
from sharechatter.streaming import warehousing as warehouse_streams
from sharechatter.streaming.batches import POLL_INTERVAL

COMMANDS: list[Callable[..., None]] = []

FileFormat = Literal["parquet", "json"]

DATABASE = "sharechatter"

_STREAMING_JOBS = {
    "payloads": ingestion.land_payloads,
    "authors": ingestion.register_authors,
    "windows": windows.track_symbol_windows,
    "sessions": sessions.track_sessions,
    "surges": surges.watch_bot_surges,
}

_MODEL_TRAINERS = {
    "profile_score": lambda store: train_profile_score_model(store).rows,
    "text_classifier": lambda store: train_text_classifier(
        *_read_main_tables(store), store.model_path("text")
    ).rows,
    "topics": lambda store: learn_topics(
        *_read_main_tables(store), store.model_path("topics")
    ),
    "score_clusters": cluster_accounts,
}


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a CLI command."""
    COMMANDS.append(function)
    return function


@command
def init(
    spark: SparkSession,
    store: str,
    posts: str | None = None,
    accounts: str | None = None,
) -> None:
    """Create a store, either empty or backed by existing Parquet posts and accounts."""
    Store(spark, store, posts, accounts)


@command
def prepare_tickers(
    spark: SparkSession, listing: str, output: str, one_per_company: bool = False
) -> None:
    """Convert the exchange listing to a ticker file.

    Other commands read it from STORE/tickers by default.
    """
    ticker_jobs.prepare_tickers(spark, listing, output, one_per_company)


@command
def collect(
    spark: SparkSession,
    store: str,
    feed: str,
    tickers: str | None = None,
    cap: int = SEARCH_CAP,
    lang: str = "en",
    file_format: FileFormat = "parquet",
) -> None:
    """Search a feed once for all tickers and store the new original posts."""
    target = Store(spark, store)
    feed_df = read_feed(spark, feed, schemas.DELIVERY, file_format)
    report = collection.collect_round(
        target,
        feed_df,
        _load_search_terms(target, tickers),
        cap or None,
        _parse_language(lang),
    )
    _write_or_show(
        report.found_per_term.orderBy("found", "term_pos", ascending=[False, True])
    )


@command
def poll(
    spark: SparkSession,
    store: str,
    feed: str,
    notices: str,
    tickers: str | None = None,
    cap: int = SEARCH_CAP,
    lang: str = "en",
    file_format: FileFormat = "parquet",
    continuous: bool = False,
    every: str = POLL_INTERVAL,
) -> None:
    """Collect each round of a feed when its completion notice arrives."""
    target = Store(spark, store)
    polling.start_collector(
        target,
        _load_search_terms(target, tickers),
        lambda: read_feed(spark, feed, schemas.DELIVERY, file_format),
        notices,
        every if continuous else None,
        cap or None,
        _parse_language(lang),
    ).awaitTermination()


@command
def poll_live(
    spark: SparkSession,
    store: str,
    fetcher: str,
    tickers: str | None = None,
    retry_on: str = "sharechatter.operators.calls:ServiceError",
    max_tries: int = calls.MAX_TRIES,
    delay: float = calls.RETRY_DELAY_SECONDS,
    concurrency: int | None = None,
    quota: str | None = None,
    continuous: bool = False,
    every: str = POLL_INTERVAL,
    until_round: int | None = None,
) -> None:
    """Poll a search API for all tickers with a custom client: once, continuously, or to backfill multiple rounds."""
    if continuous and until_round is not None:
        raise SystemExit("Choose either --continuous or --until-round.")
    target = Store(spark, store)
    client = resolve_name(fetcher)
    terms_df = _load_search_terms(target, tickers)
    options = {
        "retry_on": (resolve_name(retry_on),),
        "max_tries": max_tries,
        "delay": delay,
    }
    options |= _build_rate_limit_options(concurrency, quota)
    if until_round is None:
        live.start_polling(
            target, terms_df, client, every if continuous else None, **options
        ).awaitTermination()
    else:
        build_requests = partial(fetching.searches_of_rounds, terms_df)
        live.backfill_rounds(
            target,
            build_requests,
            client,
            until_round,
            arguments=["term", "round_no"],
            **options,
        )
    _write_or_show(target.table(live.ROUND_LEDGER).read().orderBy(desc("round_no")))


@command
def ingest(
    spark: SparkSession,
    store: str,
    feed: str,
    tickers: str | None = None,
    lang: str = "en",
    file_format: FileFormat = "parquet",
    continuous: bool = False,
    every: str = POLL_INTERVAL,
    files_per_batch: int | None = None,
) -> None:
    """Stream all matching posts from a feed into the store, with no search cap."""
    target = Store(spark, store)
    feed_df = stream_feed(spark, feed, schemas.DELIVERY, file_format, files_per_batch)
    ingestion.ingest_posts(
        target,
        _load_search_terms(target, tickers),
        feed_df,
        every if continuous else None,
        _parse_language(lang),
        cache=file_format == "json",
    ).awaitTermination()


@command
def backfill(
    spark: SparkSession,
    store: str,
    archive: str,
    tickers: str | None = None,
    lang: str = "en",
) -> None:
    """Load an archive of post payloads, quarantining malformed records."""
    target = Store(spark, store)
    archives.backfill_folder(
        target, archive, _load_search_terms(target, tickers), _parse_language(lang)
    )


@command
def screen(
    spark: SparkSession,
    feed: str,
    output: str,
    max_length: int = LEGACY_TEXT_LIMIT,
    file_format: FileFormat = "parquet",
) -> None:
    """Flatten and validate a feed, writing the accepted and rejected rows."""
    validated_df = screening.validate_posts(
        read_feed(spark, feed, schemas.DELIVERY, file_format),
        output,
        max_length or None,
    )
    _write_or_show(validated_df.groupBy("verdict", "reject_reason").count())


@command
def score(
    spark: SparkSession,
    store: str,
    responses: str,
    budget: int = SCAN_BUDGET,
    seed: int | None = None,
    file_format: Literal["parquet", "json", "archive"] = "parquet",
) -> None:
    """Score a random batch of pending accounts from saved responses."""
    target = Store.existing(spark, store)
    if file_format == "archive":
        responses_df = archives.load_archived_responses(
            target, json_lines.read_responses(spark, responses)
        )
    else:
        responses_df = read_feed(spark, responses, schemas.SCORE_RESPONSE, file_format)
    scoring.score_accounts(target, responses_df, budget or None, seed)


@command
def score_live(
    spark: SparkSession,
    store: str,
    scorer: str,
    budget: int = SCAN_BUDGET,
    seed: int | None = None,
    concurrency: int | None = None,
    quota: str | None = None,
) -> None:
    """Score a random batch of pending accounts with a custom client, waiting when rate limited."""
    target = Store.existing(spark, store)
    print(
        scoring.score_accounts_live(
            target,
            resolve_name(scorer),
            budget or None,
            seed,
            **_build_rate_limit_options(concurrency, quota),
        )
    )


@command
def run_all(
    spark: SparkSession,
    store: str,
    listing: str,
    feed: str,
    responses: str,
    lang: str = "en",
    file_format: FileFormat = "parquet",
) -> None:
    """Prepare the tickers, collect every matching post and score all authors."""
    all_stages.run_all_stages(
        Store(spark, store),
        read_listing(spark, listing),
        read_feed(spark, feed, schemas.DELIVERY, file_format),
        read_feed(spark, responses, schemas.SCORE_RESPONSE, file_format),
        _parse_language(lang),
    )


@command
def track(
    spark: SparkSession,
    table: Literal[*_STREAMING_JOBS],
    store: str,
    feed: str,
    file_format: FileFormat = "parquet",
    continuous: bool = False,
    every: str = POLL_INTERVAL,
) -> None:
    """Run the streaming job that updates the given table from a feed of posts."""
    feed_df = stream_feed(spark, feed, schemas.DELIVERY, file_format)
    _STREAMING_JOBS[table](
        Store(spark, store), feed_df, every if continuous else None
    ).awaitTermination()


@command
def track_scores(
    spark: SparkSession,
    store: str,
    responses: str,
    file_format: FileFormat = "parquet",
    continuous: bool = False,
    every: str = POLL_INTERVAL,
) -> None:
    """Update pending accounts from a stream of scoring responses."""
    responses_df = stream_feed(spark, responses, schemas.SCORE_RESPONSE, file_format)
    ingestion.apply_scores(
        Store.existing(spark, store), responses_df, every if continuous else None
    ).awaitTermination()


@command
def track_pairs(
    spark: SparkSession,
    store: str,
    feed: str,
    responses: str,
    file_format: FileFormat = "parquet",
    continuous: bool = False,
    every: str = POLL_INTERVAL,
) -> None:
    """Join each incoming post to its author's next score."""
    pairing.pair_posts_with_scores(
        Store(spark, store),
        stream_feed(spark, feed, schemas.DELIVERY, file_format),
        stream_feed(spark, responses, schemas.SCORE_RESPONSE, file_format),
        every if continuous else None,
    ).awaitTermination()


@command
def refresh_scores(
    spark: SparkSession, store: str, responses: str, file_format: FileFormat = "parquet"
) -> None:
    """Replace stale scores and restore suspended accounts from newer responses."""
    responses_df = read_feed(spark, responses, schemas.SCORE_RESPONSE, file_format)
    scoring.refresh_scores(Store.existing(spark, store), responses_df)


@command
def refresh_counters(
    spark: SparkSession, store: str, feed: str, file_format: FileFormat = "parquet"
) -> None:
    """Upsert the latest retweet and like counts into the engagement table."""
    engagement.upsert_engagement_counts(
        Store.existing(spark, store),
        read_feed(spark, feed, schemas.DELIVERY, file_format),
    )


@command
def maintain(spark: SparkSession, store: str) -> None:
    """Purge stored retweets and register missing authors. Stop other writers first."""
    print(maintenance.maintain(Store(spark, store)))


@command
def compact(spark: SparkSession, store: str, table: str) -> None:
    """Rewrite a table sorted by key and list its obsolete directories. Stop its writers first."""
    tables = Store.existing(spark, store).tables()
    if table not in tables:
        raise SystemExit(
            f"The store has no table {table!r}; it has: {', '.join(tables)}"
        )
    tables[table].compact()
    print(*tables[table].log.obsolete_folders(), sep="\n")


@command
def import_legacy(
    spark: SparkSession,
    table: Literal["posts", "accounts"],
    store: str,
    dump: str,
    file_format: FileFormat = "parquet",
    zone: str = "UTC",
) -> None:
    """Import posts or accounts from a dump in the legacy text format."""
    target = Store(spark, store)
    dump_path = resolve_published_path(spark, dump)
    if table == "accounts":
        exchange.import_legacy_accounts(
            target,
            read_feed(spark, dump_path, schemas.LEGACY_ACCOUNT, file_format),
            zone,
        )
        return
    exchange.import_legacy_posts(
        target, _read_legacy_posts(spark, dump_path, file_format)
    )


@command
def export_legacy(
    spark: SparkSession, store: str, output: str, file_format: FileFormat = "parquet"
) -> None:
    """Export posts and accounts in the legacy text format."""
    source = Store.existing(spark, store)
    exchange.export_legacy_posts(source.posts.read(), f"{output}/posts", file_format)
    exchange.export_legacy_accounts(
        source.accounts.read(), f"{output}/accounts", file_format
    )


@command
def load_database(spark: SparkSession, store: str) -> None:
    """Export new posts and accounts to the database configured by the spark.sharechatter.jdbc.* settings."""
    relational.export_to_database(Store.existing(spark, store), _get_database(spark))


@command
def score_database(
    spark: SparkSession, responses: str, file_format: FileFormat = "parquet"
) -> None:
    """Update pending accounts in the configured database from saved responses."""
    responses_df = read_feed(spark, responses, schemas.SCORE_RESPONSE, file_format)
    print(relational.update_pending_accounts(_get_database(spark), responses_df))


@command
def migrate_database(spark: SparkSession, store: str, zone: str) -> None:
    """Migrate the legacy collector's posts and accounts from the configured database into the store."""
    source = _get_database(spark)
    relational.migrate(
        Store(spark, store), source, relational.LegacyLayout.from_settings(spark), zone
    )


@command
def warehouse_load(
    spark: SparkSession,
    warehouse: str,
    store: str | None = None,
    database: str = DATABASE,
    buckets: int | None = None,
    by_day: bool = False,
) -> None:
    """Create the catalog tables if needed, and optionally load new posts and accounts from a store."""
    layout = (
        WarehouseLayout(buckets or WarehouseLayout.buckets, by_day)
        if buckets or by_day
        else None
    )
    target = Warehouse(spark, database, warehouse, layout)
    if store:
        print(
            warehousing.load(target, *_read_main_tables(Store.existing(spark, store)))
        )


@command
def warehouse_collect(
    spark: SparkSession,
    warehouse: str,
    feed: str,
    tickers: str,
    database: str = DATABASE,
    lang: str = "en",
    file_format: FileFormat = "parquet",
) -> None:
    """Load all new matching posts and their authors from a feed into the catalog tables."""
    target = Warehouse(spark, database, warehouse)
    terms_df = ticker_jobs.load_terms(spark, tickers)
    print(
        warehousing.collect(
            target,
            read_feed(spark, feed, schemas.DELIVERY, file_format),
            terms_df,
            _parse_language(lang),
        )
    )


@command
def warehouse_ingest(
    spark: SparkSession,
    warehouse: str,
    feed: str,
    tickers: str,
    database: str = DATABASE,
    lang: str = "en",
    file_format: FileFormat = "parquet",
    continuous: bool = False,
    every: str = POLL_INTERVAL,
    files_per_batch: int | None = None,
) -> None:
    """Stream all matching posts and their authors from a feed into the catalog tables."""
    warehouse_streams.ingest_posts(
        Warehouse(spark, database, warehouse),
        ticker_jobs.load_terms(spark, tickers),
        stream_feed(spark, feed, schemas.DELIVERY, file_format, files_per_batch),
        every if continuous else None,
        _parse_language(lang),
        cache=file_format == "json",
    ).awaitTermination()


@command
def warehouse_poll(
    spark: SparkSession,
    warehouse: str,
    journal: str,
    feed: str,
    notices: str,
    tickers: str,
    database: str = DATABASE,
    cap: int = SEARCH_CAP,
    lang: str = "en",
    file_format: FileFormat = "parquet",
    continuous: bool = False,
    every: str = POLL_INTERVAL,
) -> None:
    """Collect each round of a feed into the catalog tables, up to the search cap, when its completion notice arrives."""
    target = Warehouse(spark, database, warehouse)
    run_journal = Journal(spark, journal)
    print(warehouse_rounds.maintain(target))
    warehouse_streams.follow_rounds(
        target,
        run_journal,
        ticker_jobs.load_terms(spark, tickers),
        lambda: read_feed(spark, feed, schemas.DELIVERY, file_format),
        stream_feed(spark, notices, polling.ROUND_NOTICE_COLUMNS),
        every if continuous else None,
        cap or None,
        _parse_language(lang),
    ).awaitTermination()
    _write_or_show(
        warehouse_rounds.compute_search_yields(run_journal).orderBy(
            desc("round_no"), desc("found"), "term"
        )
    )
    _print_replaced_files_notice(target)


@command
def warehouse_backfill(
    spark: SparkSession,
    warehouse: str,
    journal: str,
    archive: str,
    tickers: str,
    database: str = DATABASE,
    lang: str = "en",
) -> None:
    """Load an archive of post payloads into the catalog tables, quarantining malformed records in the journal."""
    target = Warehouse(spark, database, warehouse)
    terms_df = ticker_jobs.load_terms(spark, tickers)
    archive_df = json_lines.read_posts(spark, archive)
    print(
        warehouse_imports.backfill(
            target, Journal(spark, journal), archive_df, terms_df, _parse_language(lang)
        )
    )


@command
def warehouse_import(
    spark: SparkSession,
    table: Literal["posts", "accounts"],
    warehouse: str,
    dump: str,
    database: str = DATABASE,
    file_format: FileFormat = "parquet",
    zone: str = "UTC",
) -> None:
    """Import posts or accounts from a dump in the legacy text format into the catalog tables."""
    target = Warehouse(spark, database, warehouse)
    dump_path = resolve_published_path(spark, dump)
    if table == "posts":
        print(
            warehouse_imports.import_posts(
                target, _read_legacy_posts(spark, dump_path, file_format)
            )
        )
        return
    warehouse_imports.import_accounts(
        target, read_feed(spark, dump_path, schemas.LEGACY_ACCOUNT, file_format), zone
    )
    _print_replaced_files_notice(target)


@command
def warehouse_poll_live(
    spark: SparkSession,
    warehouse: str,
    journal: str,
    fetcher: str,
    tickers: str,
    database: str = DATABASE,
    retry_on: str = "sharechatter.operators.calls:ServiceError",
    max_tries: int = calls.MAX_TRIES,
    delay: float = calls.RETRY_DELAY_SECONDS,
    concurrency: int | None = None,
    quota: str | None = None,
    continuous: bool = False,
    every: str = POLL_INTERVAL,
) -> None:
    """Poll a search API for all tickers with a custom client, once or continuously, and load the catalog tables."""
    collector = warehouse_streams.LiveCollector(
        Warehouse(spark, database, warehouse),
        Journal(spark, journal),
        partial(fetching.searches_of_rounds, ticker_jobs.load_terms(spark, tickers)),
        resolve_name(fetcher),
        retry_on=(resolve_name(retry_on),),
        max_tries=max_tries,
        delay=delay,
        **_build_rate_limit_options(concurrency, quota),
    )
    collector.poll(every if continuous else None).awaitTermination()
    _write_or_show(collector.ledger().orderBy(desc("round_no")))
    _print_replaced_files_notice(collector.warehouse)


@command
def warehouse_score_live(
    spark: SparkSession,
    warehouse: str,
    journal: str,
    scorer: str,
    database: str = DATABASE,
    budget: int = SCAN_BUDGET,
    seed: int | None = None,
    concurrency: int | None = None,
    quota: str | None = None,
) -> None:
    """Score a random batch of pending accounts in the catalog tables with a custom client, respecting rate limits."""
    target = Warehouse.existing(spark, database, warehouse)
    client = resolve_name(scorer)
    rate_limit_options = _build_rate_limit_options(concurrency, quota)
    print(
        warehouse_clients.score_live(
            target,
            Journal(spark, journal),
            client,
            budget or None,
            seed,
            **rate_limit_options,
        )
    )
    _print_replaced_files_notice(target)


@command
def warehouse_score(
    spark: SparkSession,
    warehouse: str,
    responses: str,
    database: str = DATABASE,
    file_format: FileFormat = "parquet",
) -> None:
    """Update pending accounts in the catalog tables from saved responses."""
    target = Warehouse.existing(spark, database, warehouse)
    updated_count = warehousing.settle_accounts(
        target, read_feed(spark, responses, schemas.SCORE_RESPONSE, file_format)
    )
    print(f"Settled {updated_count} accounts.")
    _print_replaced_files_notice(target)


@command
def warehouse_score_run(
    spark: SparkSession,
    warehouse: str,
    journal: str,
    responses: str,
    database: str = DATABASE,
    budget: int = SCAN_BUDGET,
    seed: int | None = None,
    file_format: Literal["parquet", "json", "archive"] = "parquet",
) -> None:
    """Score a random batch of pending accounts in the catalog tables from saved responses, recording all errors."""
    target = Warehouse.existing(spark, database, warehouse)
    run_journal = Journal(spark, journal)
    if file_format == "archive":
        responses_df = warehouse_imports.archived_responses(
            run_journal, json_lines.read_responses(spark, responses)
        )
    else:
        responses_df = read_feed(spark, responses, schemas.SCORE_RESPONSE, file_format)
    print(
        warehouse_rounds.score_accounts(
            target, run_journal, responses_df, budget or None, seed
        )
    )
    _print_replaced_files_notice(target)


@command
def warehouse_refresh(
    spark: SparkSession,
    warehouse: str,
    responses: str,
    database: str = DATABASE,
    file_format: FileFormat = "parquet",
) -> None:
    """Replace stale scores and restore suspended accounts in the catalog tables from newer responses."""
    target = Warehouse.existing(spark, database, warehouse)
    responses_df = read_feed(spark, responses, schemas.SCORE_RESPONSE, file_format)
    print(
        f"Refreshed {warehouse_rounds.refresh_scores(target, responses_df)} accounts."
    )
    _print_replaced_files_notice(target)


@command
def warehouse_purge(
    spark: SparkSession, warehouse: str, database: str = DATABASE
) -> None:
    """Delete retweets from the catalog tables, rewriting only the affected daily partitions."""
    target = Warehouse.existing(spark, database, warehouse)
    _write_or_show(erasure.purge_retweets(target).filter("retweets > 0").orderBy("day"))
    _print_replaced_files_notice(target)


@command
def warehouse_erase(
    spark: SparkSession,
    warehouse: str,
    responses: str,
    database: str = DATABASE,
    file_format: FileFormat = "parquet",
) -> None:
    """Erase accounts that the scoring service reports as not found, along with their posts and references to them."""
    target = Warehouse.existing(spark, database, warehouse)
    responses_df = read_feed(spark, responses, schemas.SCORE_RESPONSE, file_format)
    print(erasure.erase_accounts(target, find_deleted_accounts(responses_df)))
    _print_replaced_files_notice(target)


@command
def warehouse_compact(
    spark: SparkSession,
    warehouse: str,
    database: str = DATABASE,
    files_per_bucket: int = warehousing.FILES_PER_BUCKET,
) -> None:
    """Compact small files in the catalog tables."""
    target = Warehouse.existing(spark, database, warehouse)
    warehousing.compact(target, files_per_bucket)
    _print_replaced_files_notice(target)


@command
def warehouse_lookup(
    spark: SparkSession,
    table: Literal["posts", "accounts"],
    warehouse: str,
    ids: str,
    database: str = DATABASE,
    output: str | None = None,
) -> None:
    """Look up one or more IDs in the catalog tables."""
    if re.fullmatch(r"-?\d+(,-?\d+)*", ids):
        ids_df = spark.range(1).select(
            explode(split(lit(ids), ",").cast("array<bigint>"))
        )
    else:
        ids_df = spark.read.csv(ids, "id bigint", mode="FAILFAST")
    lookup_fn = (
        warehousing.look_up_posts if table == "posts" else warehousing.look_up_accounts
    )
    _write_or_show(
        lookup_fn(Warehouse.existing(spark, database, warehouse), ids_df), output
    )


@command
def warehouse_sql(
    spark: SparkSession,
    warehouse: str,
    statement: str,
    database: str = DATABASE,
    output: str | None = None,
) -> None:
    """Run a Spark SQL query over the catalog tables DATABASE.posts and DATABASE.accounts."""
    Warehouse.existing(spark, database, warehouse)
    _write_or_show(spark.sql(statement), output)


@command
def warehouse_study(
    spark: SparkSession,
    name: Literal[*STUDIES],
    warehouse: str,
    tickers: str,
    database: str = DATABASE,
    prices: str | None = None,
    lexicon: str | None = None,
    output: str | None = None,
) -> None:
    """Run an analysis of the catalog tables."""
    source = Warehouse.existing(spark, database, warehouse)
    posts_df = source.posts.read().select(*schemas.POST)
    _write_or_show(
        _run_study(name, posts_df, source.accounts.read(), tickers, prices, lexicon),
        output,
    )


@command
def publish_study(spark: SparkSession, store: str, output: str) -> None:
    """Publish all posts joined with their authors' scores, partitioned by day."""
    exchange.publish_study(*_read_main_tables(Store.existing(spark, store)), output)


@command
def status(spark: SparkSession, store: str, account: int | None = None) -> None:
    """Show table row counts and scan coverage, or the status of one account."""
    source = Store.existing(spark, store)
    if account is None:
        _write_or_show(counts.table_totals(*_read_main_tables(source)))
        _write_or_show(counts.scan_coverage(source.accounts.read()))
    else:
        _write_or_show(lookup_account(source.accounts.read(), account))


@command
def sql(
    spark: SparkSession, store: str, statement: str, output: str | None = None
) -> None:
    """Run a Spark SQL query over the store's tables."""
    Store.existing(spark, store).register_views()
    _write_or_show(spark.sql(statement), output)


@command
def study(
    spark: SparkSession,
    name: Literal[*STUDIES],
    store: str,
    tickers: str | None = None,
    prices: str | None = None,
    lexicon: str | None = None,
    output: str | None = None,
) -> None:
    """Run an analysis of the store's posts and accounts."""
    source = Store.existing(spark, store)
    _write_or_show(
        _run_study(
            name,
            *_read_main_tables(source),
            tickers or source.ticker_path,
            prices,
            lexicon,
        ),
        output,
    )


@command
def cascades(
    spark: SparkSession,
    store: str,
    feed: str,
    file_format: FileFormat = "parquet",
    output: str | None = None,
) -> None:
    """Match a feed's retweets to their original posts, and show whether the store's known bots retweeted first."""
    feed_df = read_feed(spark, feed, schemas.DELIVERY, file_format)
    _write_or_show(
        retweet_cascades(feed_df, Store.existing(spark, store).accounts.read()), output
    )


@command
def reach(
    spark: SparkSession, store: str, since: str | None = None, output: str | None = None
) -> None:
    """Update the daily summaries, and estimate distinct authors per symbol by week and overall."""
    daily_reach_df = rebuild_daily_reach(
        Store.existing(spark, store), date.fromisoformat(since) if since else None
    )
    _write_or_show(estimate_reach_by_period(daily_reach_df), output)


@command
def learn(
    spark: SparkSession,
    model: Literal[*_MODEL_TRAINERS],
    store: str,
    output: str | None = None,
) -> None:
    """Train a model on the store's data, save it to the store, and output its results."""
    _write_or_show(_MODEL_TRAINERS[model](Store.existing(spark, store)), output)


@command
def list_queries(_spark: SparkSession) -> None:
    """List the available studies and predefined queries with their descriptions."""
    for kind, registry in (("study", STUDIES), ("query", QUERIES)):
        for name, function in sorted(registry.items()):
            print(f"{kind} {name:<30} {inspect.getdoc(function).splitlines()[0]}")


@command
def query(
    spark: SparkSession,
    name: Literal[*QUERIES],
    data_dir: str,
    output: str | None = None,
) -> None:
    """Run a predefined query on a directory of input tables."""
    _write_or_show(QUERIES[name](spark, data_dir), output)


def _read_main_tables(store: Store) -> tuple[DataFrame, DataFrame]:
    return store.posts.read(), store.accounts.read()


def _read_legacy_posts(
    spark: SparkSession, path: str, file_format: FileFormat
) -> DataFrame:
    legacy_column = relational.LegacyLayout.from_settings(spark).columns["search_term"]
    df = read_feed(
        spark, path, {**schemas.LEGACY_POST, legacy_column: "string"}, file_format
    )
    return df.withColumn("search_term", coalesce("search_term", legacy_column))


def _run_study(
    name: str,
    posts: DataFrame,
    accounts: DataFrame,
    tickers: str,
    prices: str | None,
    lexicon: str | None,
) -> DataFrame:
    spark = posts.sparkSession
    loaders = {
        "listing": lambda: read_tickers(spark, tickers),
        "prices": lambda: read_feed(spark, prices, schemas.DAILY_PRICE),
        "posts": lambda: posts,
        "accounts": lambda: accounts,
    }
    if lexicon:
        loaders["lexicon"] = lambda: spark.read.csv(
            lexicon, "word string, weight double", header=True, mode="FAILFAST"
        )
    study_params = inspect.signature(STUDIES[name]).parameters
    if "prices" in study_params and not prices:
        raise SystemExit("This study needs --prices.")
    return STUDIES[name](
        **{table: load() for table, load in loaders.items() if table in study_params}
    )


def _get_database(spark: SparkSession) -> jdbc.Database:
    if database := jdbc.Database.from_settings(spark):
        return database
    raise SystemExit(f"Name the database in the setting {jdbc.SETTING_PREFIX}url.")


def _load_search_terms(store: Store, ticker_path: str | None) -> DataFrame:
    return ticker_jobs.load_terms(store.spark, ticker_path or store.ticker_path)


def _build_rate_limit_options(
    concurrency: int | None, quota: str | None
) -> dict[str, object]:
    return {
        "max_concurrency": concurrency,
        "quota": Quota.parse(quota) if quota else None,
    }


def _print_replaced_files_notice(warehouse: Warehouse) -> None:
    if files.exists(warehouse.spark, warehouse.replaced_folder):
        print(
            f"The replaced files are in {warehouse.replaced_folder}. Delete that folder to be rid of their rows."
        )


def _parse_language(lang: str) -> str | None:
    return None if lang == "any" else lang


def _write_or_show(df: DataFrame, output: str | None = None) -> None:
    """Write the DataFrame to a new Parquet directory, or show its first rows if no output path is given."""
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=60)
