"""Column expressions for post text and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    collate,
    concat,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    trim,
    when,
)

# Base URL for profile and post links.
TWITTER_BASE_URL = "https://www.twitter.com/"


def is_retweet(text: Column | str) -> Column:
    """Return whether the text starts with ``RT @``, ignoring case and accents. Returns false for null text.

    The binary comparison comes first, so the slower accent-insensitive one is short-circuited for most rows.
    """
    has_mention_marker = substring(text, 3, 2) == " @"
    has_rt_prefix = collate(substring(text, 1, 2), "UNICODE_CI_AI") == "RT"
    return coalesce(has_mention_marker & has_rt_prefix, lit(False))


def extract_retweeted_text(retweet_text: Column | str) -> Column:
    """Extract the text after the first ``: ``, stripping one trailing ellipsis. Returns null if missing or empty."""
    return nullif(
        regexp_replace(get(split(retweet_text, ": ", 2), 1), r"…\z", ""), lit("")
    )


def tokenize_words(text: Column | str) -> Column:
    """Split text into lowercase alphabetic tokens, excluding cashtags, mentions and URLs."""
    cleaned_text = regexp_replace(lower(text), r"(?<!\S)(?:[$@]|http)\S*", "")
    return regexp_extract_all(cleaned_text, lit(r"\p{L}+"), 0)


def extract_source_label(source: Column) -> Column:
    """Extract the client app name, stripping the enclosing HTML anchor tag if present."""
    return when(
        source.contains("<"), regexp_extract(source, r"(?s)^[^>]*>(.*)<", 1)
    ).otherwise(source)


def account_url(screen_name: Column) -> Column:
    """Build an author's profile URL."""
    return concat(lit(TWITTER_BASE_URL), screen_name)


def status_url(screen_name: Column, id_str: Column) -> Column:
    """Build a post's permalink."""
    return concat(account_url(screen_name), lit("/status/"), id_str)


def extract_url_host(url: Column | str) -> Column:
    """Extract the lowercase host of an HTTP(S) URL without a leading ``www.``. Returns null for other URLs."""
    host = lower(regexp_extract(url, r"(?i)^https?://(?:www\.)?([^/?#:]*)", 1))
    return nullif(host, lit(""))


def normalise_text(text: Column | str) -> Column:
    """Lowercase the text, remove URLs and mentions, and collapse whitespace."""
    cleaned_text = regexp_replace(lower(text), r"(?<!\S)(?:https?://|@)\S*", "")
    return trim(regexp_replace(cleaned_text, r"\s+", " "))
