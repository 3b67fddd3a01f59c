"""Derive tickers and their search terms from the exchange's securities listing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, forall, upper

from sharechatter.functions.tags import cashtag_term, hashtag_term
from sharechatter.functions.times import floor_div
from sharechatter.operators.ranking import first_per_key, number_rows

# The security type of an ordinary share.
ORDINARY_SHARE = "ORDINARY FULLY PAID"

# Strings that are treated as missing values.
MISSING_TOKENS = ("", "NA", "N/A", "NULL")

_ROWS_PER_BLOCK = 100_000


def drop_incomplete(
    listing: DataFrame, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Drop rows with a missing value in any string column, which also removes blank lines and footers."""
    string_values = array(
        *(f"`{name}`" for name, dtype in listing.dtypes if dtype == "string")
    )
    return listing.filter(
        forall(
            string_values,
            lambda value: value.isNotNull() & ~value.isin(list(missing_tokens)),
        )
    )


def filter_security_type(
    listing: DataFrame, security_type: str = ORDINARY_SHARE
) -> DataFrame:
    """Keep securities of the given type. The match is case- and whitespace-sensitive."""
    return listing.filter(col("security_type") == security_type)


def ordinary_shares(listing: DataFrame) -> DataFrame:
    """Return the listing rows for ordinary shares, excluding rows with missing values."""
    return filter_security_type(drop_incomplete(listing))


def deduplicate_listing(
    listing: DataFrame, subset: Sequence[str] = ("company_name",)
) -> DataFrame:
    """Deduplicate on ``subset``, keeping the first row in listing order."""
    return first_per_key(listing, subset, ["row_pos"])


def add_term_positions(listing: DataFrame) -> DataFrame:
    """Add ``term_pos``, a zero-based row number in listing order."""
    return number_rows(
        listing, floor_div(col("row_pos"), _ROWS_PER_BLOCK), ["row_pos"], "term_pos"
    )


def to_tickers(shares: DataFrame) -> DataFrame:
    """Build the ticker file rows: ``term_pos``, the listing columns, and each share's hashtag and cashtag terms."""
    listing_columns = [f"`{name}`" for name in shares.columns if name != "row_pos"]
    code = col("asx_code")
    term_columns = hashtag_term(code).alias("hashtags"), cashtag_term(code).alias(
        "cashtags"
    )
    return add_term_positions(shares).select(
        "term_pos", *listing_columns, *term_columns
    )


def search_terms(tickers: DataFrame, column: str = "cashtags") -> DataFrame:
    """Return ``term_pos`` and ``term`` for each search, using the ``cashtags`` or ``hashtags`` column."""
    return tickers.select("term_pos", col(column).alias("term"))


def cashtag_terms(listing: DataFrame) -> DataFrame:
    """Derive cashtag terms directly from a listing. ``term_pos`` has gaps, so use it only for ordering."""
    term = cashtag_term(col("asx_code"))
    return ordinary_shares(listing).select(
        col("row_pos").alias("term_pos"), term.alias("term")
    )


def listed_tickers(listing: DataFrame) -> DataFrame:
    """Return the distinct uppercase codes of ordinary shares as ``ticker``."""
    return ordinary_shares(listing).select(upper("asx_code").alias("ticker")).distinct()
