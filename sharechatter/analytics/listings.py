"""Changes between listing editions, and point-in-time attribution of posts to listed companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lead,
    least,
    upper,
    when,
)

from sharechatter.functions.times import utc_date
from sharechatter.operators.joins import join_dimension
from sharechatter.operators.listing import (
    deduplicate_listing,
    ordinary_shares,
    to_tickers,
)
from sharechatter.operators.mentions import explode_symbol_mentions


def select_one_share_per_company(listing: DataFrame) -> DataFrame:
    """Deduplicate the listing to each company's first ordinary share, with a count of the rows dropped."""
    shares = ordinary_shares(listing)
    dropped_counts = shares.groupBy("company_name").agg(
        (count("*") - 1).alias("dropped_rows")
    )
    tickers = to_tickers(deduplicate_listing(shares)).join(
        dropped_counts, "company_name"
    )
    return tickers.select(
        "term_pos", "asx_code", "company_name", "cashtags", "dropped_rows"
    )


def diff_editions(history: DataFrame) -> DataFrame:
    """Return the tickers added, removed or changed in each edition relative to the previous one."""
    tickers = _get_edition_tickers(history)
    edition_pairs = _get_edition_ranges(history).filter("next_edition IS NOT NULL")
    old_tickers = tickers.join(edition_pairs, "edition").selectExpr(
        "next_edition AS edition",
        "ticker",
        "company_name AS old_name",
        "isin_code AS old_isin",
    )
    new_tickers = tickers.join(
        edition_pairs.selectExpr("next_edition AS edition"), "edition"
    ).selectExpr(
        "edition", "ticker", "company_name AS new_name", "isin_code AS new_isin"
    )
    change_type = (
        when(isnull("old_name"), "added")
        .when(isnull("new_name"), "removed")
        .when(expr("old_name <> new_name OR old_isin <> new_isin"), "changed")
    )
    diff = old_tickers.join(new_tickers, ["edition", "ticker"], "full").select(
        "edition",
        "ticker",
        change_type.alias("change"),
        "old_name",
        "new_name",
        "old_isin",
        "new_isin",
    )
    return diff.filter("change IS NOT NULL")


def count_mentions_by_edition(history: DataFrame, posts: DataFrame) -> DataFrame:
    """Count posts per ever-listed symbol and the edition in effect when posted, with that edition's company name.

    Each edition is exploded to one row per effective day, which turns the date range join into an equi-join.
    """
    tickers = _get_edition_tickers(history).selectExpr(
        "edition", "ticker AS symbol", "company_name"
    )
    calendar = _get_edition_ranges(history).selectExpr(
        "edition",
        "explode(sequence(edition, coalesce(date_sub(next_edition, 1), edition))) AS day",
    )
    day = least(utc_date(col("created_at")), history.agg(F.max("edition")).scalar())
    mentions = explode_symbol_mentions(
        posts.filter("created_at IS NOT NULL"), "tweet_id", "user_id", day.alias("day")
    )
    ever_listed = join_dimension(
        mentions, tickers.select("symbol").distinct(), ["symbol"], "left_semi"
    )
    mention_counts = (
        join_dimension(ever_listed, calendar, ["day"])
        .groupBy("edition", "symbol")
        .agg(count("*").alias("posts"), count_distinct("user_id").alias("authors"))
    )
    return mention_counts.join(tickers, ["edition", "symbol"], "left").selectExpr(
        "edition",
        "symbol",
        "company_name IS NOT NULL AS was_listed",
        "company_name",
        "posts",
        "authors",
    )


def _get_edition_tickers(history: DataFrame) -> DataFrame:
    return deduplicate_listing(
        ordinary_shares(history).withColumn("ticker", upper("asx_code")),
        ["edition", "ticker"],
    )


def _get_edition_ranges(history: DataFrame) -> DataFrame:
    """Pair each ``edition`` with its ``next_edition``. The unpartitioned window has only one row per edition date."""
    next_edition = lead("edition").over(Window.orderBy("edition"))
    return history.select("edition").distinct().withColumn("next_edition", next_edition)
