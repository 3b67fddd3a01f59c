"""End-to-end pipeline: ticker preparation, post collection and account scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sharechatter.jobs.collection import collect_all
from sharechatter.jobs.scoring import ScanReport, score_accounts
from sharechatter.jobs.tickers import load_terms, publish_tickers
from sharechatter.sources.store import Store


def run_all_stages(
    store: Store,
    listing_df: DataFrame,
    feed_df: DataFrame,
    responses_df: DataFrame,
    lang: str | None = "en",
) -> ScanReport:
    """Prepare the tickers, collect every matching post, then score all their authors.

    Each stage skips completed work, so repeating the same call resumes an interrupted run.
    """
    publish_tickers(listing_df, store.ticker_path)
    collect_all(store, feed_df, load_terms(store.spark, store.ticker_path), lang)
    return score_accounts(store, responses_df, budget=None)
