"""Schemas for the input datasets and the post and account tables."""

from __future__ import annotations

from collections.abc import Mapping

Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def to_struct_ddl(columns: Columns) -> str:
    """Format the columns as a DDL struct type for a nested field."""
    return (
        "struct<"
        + ", ".join(f"`{name}`: {data_type}" for name, data_type in columns.items())
        + ">"
    )


# The exchange's list of securities.
LISTING = {
    "row_pos": "bigint",
    "asx_code": "string",
    "company_name": "string",
    "security_type": "string",
    "isin_code": "string",
}
LISTING_EDITION = {"edition": "date", **LISTING}

# A raw post from the search API, with nested author profile and entities.
PROFILE = {
    "id": "bigint",
    "id_str": "string",
    "name": "string",
    "screen_name": "string",
    "location": "string",
    "url": "string",
    "description": "string",
    "protected": "boolean",
    "verified": "boolean",
    "followers_count": "bigint",
    "friends_count": "bigint",
    "listed_count": "bigint",
    "favourites_count": "bigint",
    "statuses_count": "bigint",
    "created_at": "string",
    "utc_offset": "int",
    "time_zone": "string",
    "geo_enabled": "boolean",
    "lang": "string",
    "contributors_enabled": "boolean",
    "is_translator": "boolean",
    "default_profile": "boolean",
    "default_profile_image": "boolean",
}
ENTITIES = {
    "hashtags": "array<struct<text: string>>",
    "symbols": "array<struct<text: string>>",
    "user_mentions": "array<struct<id: bigint, screen_name: string>>",
    "urls": "array<struct<expanded_url: string>>",
}
PAYLOAD = {
    "id": "bigint",
    "id_str": "string",
    "text": "string",
    "created_at": "string",
    "source": "string",
    "truncated": "boolean",
    "in_reply_to_screen_name": "string",
    "in_reply_to_status_id": "bigint",
    "in_reply_to_user_id": "bigint",
    "is_quote_status": "boolean",
    "retweet_count": "bigint",
    "favorite_count": "bigint",
    "lang": "string",
    "possibly_sensitive": "boolean",
    "user": to_struct_ddl(PROFILE),
    "entities": to_struct_ddl(ENTITIES),
}

# One delivery of a payload. Rows with the same ``arrival_id`` are duplicates.
DELIVERY = {
    "arrival_id": "bigint",
    "round_no": "int",
    "fetched_at": "timestamp",
    **PAYLOAD,
}

# One request to the search API.
SEARCH_ATTEMPT = {
    "attempt_id": "bigint",
    "search_id": "bigint",
    "round_no": "int",
    "term": "string",
    "requested_at": "timestamp",
    "error": "string",
    "post_ids": "array<bigint>",
}

# One payload returned by a search request; ``result_id`` increases in response order.
SEARCH_RESULT = {"result_id": "bigint", "attempt_id": "bigint", **PAYLOAD}

# Closing price and traded volume per ticker and trading day.
DAILY_PRICE = {
    "ticker": "string",
    "trade_date": "date",
    "close_price": "double",
    "volume": "bigint",
}

# One line of a JSON Lines archive; ``line_id`` increases in read order.
ARCHIVE_LINE = {"line_id": "bigint", "file_name": "string", "line": "string"}

# The post table, keyed by ``tweet_id``.
POST = {
    "tweet_id": "bigint",
    "tweet_id_str": "string",
    "tweet_text_short": "string",
    "created_at": "timestamp",
    "derived_url": "string",
    "source": "string",
    "truncated": "boolean",
    "in_reply_to_screen_name": "string",
    "in_reply_to_status_id": "bigint",
    "in_reply_to_user_id": "bigint",
    "is_quote_status": "boolean",
    "retweet_count": "bigint",
    "tweet_language": "string",
    "user_id": "bigint",
    "user_id_str": "string",
    "name": "string",
    "screen_name": "string",
    "location": "string",
    "derived_account_url": "string",
    "profile_link": "string",
    "user_description": "string",
    "protected": "boolean",
    "verified": "boolean",
    "followers_count": "bigint",
    "friends_count": "bigint",
    "listed_count": "bigint",
    "favourites_count": "bigint",
    "statuses_count": "bigint",
    "date_user_created": "timestamp",
    "user_utc_offset": "int",
    "user_time_zone": "string",
    "geo_enabled": "boolean",
    "user_lang": "string",
    "contributors_enabled": "boolean",
    "is_translator": "boolean",
    "default_profile": "boolean",
    "default_profile_image": "boolean",
    "favorite_count": "bigint",
    "parsed_user_mentions_id": "bigint",
    "parsed_user_mentions_screen_name": "string",
    "possibly_sensitive": "boolean",
    "url_in_tweet": "string",
    "hashtags": "array<string>",
    "cashtags": "array<string>",
    "search_term": "string",
}

# Score categories and models, mapping the name used in account columns to the field name in the API response.
SCORE_CATEGORIES = {
    "astroturf": "astroturf",
    "fakefollower": "fake_follower",
    "financial": "financial",
    "other": "other",
    "overall": "overall",
    "selfdeclared": "self_declared",
    "spammer": "spammer",
}
SCORE_MODELS = {"eng": "english", "universal": "universal"}
SCORE_SCALES = ("display", "raw")

SCORE_COLUMNS = (
    "cap_english",
    "cap_universal",
    *(
        f"{scale}_{model}_{category}"
        for scale in SCORE_SCALES
        for model in SCORE_MODELS
        for category in SCORE_CATEGORIES
    ),
)

_CATEGORY_SCORES = to_struct_ddl(dict.fromkeys(SCORE_CATEGORIES.values(), "double"))
_MODEL_SCORES = to_struct_ddl(dict.fromkeys(SCORE_MODELS.values(), _CATEGORY_SCORES))

# The scoring API's result for one account.
SCORE_RESULT = {
    "user": "struct<majority_lang: string, user_data: struct<id_str: string, screen_name: string>>",
    "cap": "struct<english: double, universal: double>",
    "display_scores": _MODEL_SCORES,
    "raw_scores": _MODEL_SCORES,
}

# One delivery of a scoring response. Rows with the same ``response_id`` are duplicates.
SCORE_RESPONSE = {
    "response_id": "bigint",
    "user_id": "bigint",
    "requested_at": "timestamp",
    "error": "string",
    "result": to_struct_ddl(SCORE_RESULT),
}

# Account columns populated by a successful scoring response. They are always updated together.
ACCOUNT_SCAN = {
    "id_str": "string",
    "screen_name": "string",
    "majority_lang": "string",
    "date_updated_iso": "timestamp",
    "date_updated_unix": "bigint",
    **dict.fromkeys(SCORE_COLUMNS, "double"),
}

# The account table, keyed by ``user_id``. ``id_str`` doubles as the scan status.
ACCOUNT = {"user_id": "bigint", **ACCOUNT_SCAN, "botolite_bs": "double"}

# The legacy format stores these post columns as integers and all others as strings.
_LEGACY_INTEGERS = (
    "tweet_id",
    "user_id",
    "followers_count",
    "friends_count",
    "listed_count",
    "favourites_count",
    "statuses_count",
    "favorite_count",
)
LEGACY_POST = {
    name: "bigint" if name in _LEGACY_INTEGERS else "string" for name in POST
}
LEGACY_ACCOUNT = {
    name: {"double": "float", "timestamp": "string"}.get(data_type, data_type)
    for name, data_type in ACCOUNT.items()
}
