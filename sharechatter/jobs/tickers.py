"""Stage 1: convert the exchange listing into the ticker file that supplies the collectors' search terms."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from sharechatter.operators.listing import (
    deduplicate_listing,
    ordinary_shares,
    search_terms,
    to_tickers,
)
from sharechatter.sources.listing_files import read_listing, read_tickers, write_tickers

log = logging.getLogger(__name__)


def prepare_tickers(
    spark: SparkSession,
    listing_path: str,
    ticker_path: str,
    one_per_company: bool = False,
) -> str:
    """Build the ticker file from a CSV export of the listing and return its output folder."""
    return publish_tickers(
        read_listing(spark, listing_path), ticker_path, one_per_company
    )


def publish_tickers(
    listing: DataFrame, ticker_path: str, one_per_company: bool = False
) -> str:
    """Overwrite the ticker file with the listing's ordinary shares, optionally keeping only the first per company."""
    shares = ordinary_shares(listing)
    folder = write_tickers(
        to_tickers(deduplicate_listing(shares) if one_per_company else shares),
        ticker_path,
    )
    log.info("Wrote the ticker file to %s.", folder)
    return folder


def load_terms(spark: SparkSession, ticker_path: str) -> DataFrame:
    """Return the cashtags to search for, in ticker file order."""
    return search_terms(read_tickers(spark, ticker_path))
