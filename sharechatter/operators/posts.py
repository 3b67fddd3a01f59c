"""Validate post payloads and flatten them into the post table schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, length, size, when

from sharechatter import schemas
from sharechatter.functions import tags, text
from sharechatter.functions.times import parse_created_at

# The maximum text length in the legacy storage format, and the free-text columns that can exceed it.
LEGACY_TEXT_LIMIT = 255
LENGTH_LIMITED_COLUMNS = (
    "cashtags",
    "hashtags",
    "location",
    "name",
    "profile_link",
    "screen_name",
    "url_in_tweet",
    "user_description",
)

# Maps post columns to their source payload fields where the names differ.
_RENAMED_FIELDS = {
    "tweet_id": "id",
    "tweet_id_str": "id_str",
    "tweet_text_short": "text",
    "tweet_language": "lang",
    "profile_link": "`user`.url",
}


def filter_language(payloads: DataFrame, lang: str | None = "en") -> DataFrame:
    """Keep payloads whose language equals ``lang``; ``None`` disables the filter."""
    return payloads if lang is None else payloads.filter(col("lang") == lang)


def drop_missing_ids(payloads: DataFrame) -> DataFrame:
    """Drop payloads with a null post id or author id."""
    return payloads.filter("id IS NOT NULL AND `user`.id IS NOT NULL")


def get_missing_id_rejects(payloads: DataFrame) -> DataFrame:
    """Return the payloads that :func:`drop_missing_ids` drops, with a ``reject_reason``."""
    reason = _missing_key_reason(col("id"), col("user.id"))
    return payloads.filter("id IS NULL OR `user`.id IS NULL").withColumn(
        "reject_reason", reason
    )


def drop_retweets(df: DataFrame, column: str = "tweet_text_short") -> DataFrame:
    """Drop retweets, detected by text prefix only. Quotes and replies count as original posts."""
    return df.filter(~text.is_retweet(column))


def flatten_posts(payloads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten payloads into the ``keep`` columns followed by every post column except ``search_term``."""
    derived = _derived_columns()
    columns = [
        (
            derived[name].alias(name)
            if name in derived
            else expr(f"{_payload_field(name)} AS {name}")
        )
        for name in schemas.POST
        if name != "search_term"
    ]
    return payloads.select(*keep, *columns)


def validate_rows(posts: DataFrame, max_length: int | None = None) -> DataFrame:
    """Add ``long_columns`` and ``reject_reason`` (null for valid rows) to flattened posts.

    A valid post has both a post id and an author id. If ``max_length`` is set, its free-text values must also
    fit in that many characters, with tag lists measured as serialized in the legacy storage format.
    """
    if max_length is None:
        long_columns = array().cast("array<string>")
    else:
        long_columns = tags.matching_condition_names(
            {
                name: length(_as_text(name)) > max_length
                for name in LENGTH_LIMITED_COLUMNS
            }
        )
    reason = _missing_key_reason(col("tweet_id"), col("user_id")).when(
        size("long_columns") > 0, "too_long"
    )
    return posts.withColumn("long_columns", long_columns).withColumn(
        "reject_reason", reason
    )


def _missing_key_reason(tweet_id: Column, user_id: Column) -> Column:
    return when(tweet_id.isNull(), "no_tweet_id").when(user_id.isNull(), "no_user_id")


def _as_text(name: str) -> Column:
    return (
        col(name) if schemas.POST[name] == "string" else tags.format_tag_list(col(name))
    )


def _payload_field(name: str) -> str:
    """Resolve a post column to its payload field, preferring a top-level field over one in ``user``."""
    if name in _RENAMED_FIELDS:
        return _RENAMED_FIELDS[name]
    return name if name in schemas.PAYLOAD else f"`user`.{name.removeprefix('user_')}"


def _derived_columns() -> dict[str, Column]:
    entities = col("entities")
    screen_name = col("user.screen_name")
    mention = tags.first_mention(entities)
    return {
        "created_at": parse_created_at(col("created_at")),
        "date_user_created": parse_created_at(col("user.created_at")),
        "source": text.extract_source_label(col("source")),
        "derived_url": text.status_url(screen_name, col("id_str")),
        "derived_account_url": text.account_url(screen_name),
        "parsed_user_mentions_id": mention["id"],
        "parsed_user_mentions_screen_name": mention["screen_name"],
        "url_in_tweet": tags.first_url(entities),
        "hashtags": tags.hashtag_texts(entities),
        "cashtags": tags.cashtag_texts(entities),
    }
