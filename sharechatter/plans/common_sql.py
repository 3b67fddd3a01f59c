"""Shared DuckDB SQL fragments. Timestamps are returned in UTC, without a time zone."""

from __future__ import annotations

from sharechatter.schemas import SCORE_COLUMNS


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def parse_api_time(text: str) -> str:
    """Return SQL that parses a timestamp in the search API's format, yielding null if it is invalid."""
    pattern = r"[A-Za-z]{3} [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}"
    parsed = f"try_strptime(substr({text}, 5), '%b %d %H:%M:%S %z %Y')"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {to_utc(parsed)} END"


def is_retweet_sql(text: str) -> str:
    """Return a SQL predicate that checks whether the text starts with the retweet prefix."""
    return f"coalesce(lower(strip_accents(left({text}, 4))) = 'rt @', false)"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the number of seconds between two timestamps, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 1000000)::BIGINT"


def format_legacy_tags(tags: str) -> str:
    """Return SQL that serialises a list of tags in the legacy storage format."""
    quoted_tags = f"['''' || t || '''' FOR t IN {tags} IF t IS NOT NULL]"
    return f"CASE WHEN {tags} IS NOT NULL THEN '[' || coalesce(array_to_string({quoted_tags}, ', '), '') || ']' END"


def in_range(score: str, low: float, high: float) -> str:
    """Return an inclusive range predicate. Parquet statistics omit NaN, so it must be excluded explicitly."""
    return f"({score} BETWEEN {low} AND {high} AND NOT isnan({score}))"


def classify_author(cap: str) -> str:
    """Return SQL that classifies an author as bot, human or unscored from the automation probability ``cap``."""
    return f"CASE WHEN {in_range(cap, 0.8, 1)} THEN 'bot' WHEN {in_range(cap, 0, 1)} THEN 'human' ELSE 'unscored' END"


def json_integer(path: str) -> str:
    """Return SQL that extracts the 64-bit integer at ``path`` in the JSON column ``j``, or null if there is none."""
    return f"CASE WHEN json_type(j, '{path}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '{path}' AS BIGINT) END"


def json_lines(table: str) -> str:
    """Return a query for an archive's non-blank lines, with valid JSON objects parsed into column ``j``."""
    return f"""
        SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\\s*[{{]') THEN line::JSON END AS j
        FROM {table} WHERE regexp_matches(line, '\\S')"""


IS_ORDINARY_SHARE = "security_type = 'ORDINARY FULLY PAID' AND " + " AND ".join(
    f"{column} NOT IN ('', 'NA', 'N/A', 'NULL')"
    for column in ("asx_code", "company_name", "isin_code")
)

SHARES_CTE = f"shares AS (SELECT row_number() OVER (ORDER BY row_pos) - 1 AS term_pos, * FROM listing WHERE {IS_ORDINARY_SHARE})"

TICKERS_CTE = f"tickers AS (SELECT DISTINCT upper(asx_code) AS ticker FROM listing WHERE {IS_ORDINARY_SHARE})"

DELIVERIES_CTE = f"""
    deliveries AS (
        SELECT *, "user".id AS user_id, {parse_api_time("created_at")} AS written_at, {is_retweet_sql("text")} AS is_retweet,
            list_distinct([upper(s.text) FOR s IN entities.symbols]) AS symbols
        FROM raw_posts QUALIFY row_number() OVER (PARTITION BY arrival_id) = 1)"""

MATCHES_CTE = f"""{SHARES_CTE}, {DELIVERIES_CTE},
    matches AS (
        SELECT d.*, term_pos, '$' || asx_code AS search_term
        FROM (SELECT *, unnest(symbols) AS symbol FROM deliveries) d JOIN shares ON symbol = upper(asx_code)
        WHERE lang = 'en' AND id IS NOT NULL AND user_id IS NOT NULL)"""

POSTS_CTE = f"""
    posts AS (
        SELECT p.* REPLACE ({to_utc("created_at")} AS created_at), a.id_str, a.cap_english,
            {classify_author("a.cap_english")} AS author_class, list_distinct([upper(s) FOR s IN cashtags]) AS symbols
        FROM stored_posts p LEFT JOIN accounts a ON p.user_id = a.user_id)"""

MENTIONS_CTE = (
    f"{POSTS_CTE}, mentions AS (SELECT *, unnest(symbols) AS symbol FROM posts)"
)

TICKER_MENTIONS_CTE = f"{TICKERS_CTE}, {MENTIONS_CTE}, talk AS (SELECT * FROM mentions JOIN tickers ON symbol = ticker)"

FLAT_POST_COLUMNS = f"""
    id AS tweet_id, id_str AS tweet_id_str, text AS tweet_text_short, written_at AS created_at,
    'https://www.twitter.com/' || "user".screen_name || '/status/' || id_str AS derived_url,
    CASE WHEN contains(source, '<') THEN regexp_extract(source, '(?s)>(.*)<', 1) ELSE source END AS source,
    truncated, in_reply_to_screen_name, in_reply_to_status_id, in_reply_to_user_id, is_quote_status,
    retweet_count, lang AS tweet_language, user_id, "user".id_str AS user_id_str, "user".name AS name,
    "user".screen_name AS screen_name, "user".location AS location,
    'https://www.twitter.com/' || "user".screen_name AS derived_account_url, "user".url AS profile_link,
    "user".description AS user_description, "user".protected AS protected, "user".verified AS verified,
    "user".followers_count AS followers_count, "user".friends_count AS friends_count,
    "user".listed_count AS listed_count, "user".favourites_count AS favourites_count,
    "user".statuses_count AS statuses_count, {parse_api_time('"user".created_at')} AS date_user_created,
    "user".utc_offset AS user_utc_offset, "user".time_zone AS user_time_zone, "user".geo_enabled AS geo_enabled,
    "user".lang AS user_lang, "user".contributors_enabled AS contributors_enabled,
    "user".is_translator AS is_translator, "user".default_profile AS default_profile,
    "user".default_profile_image AS default_profile_image, favorite_count,
    entities.user_mentions[1].id AS parsed_user_mentions_id,
    entities.user_mentions[1].screen_name AS parsed_user_mentions_screen_name, possibly_sensitive,
    entities.urls[1].expanded_url AS url_in_tweet,
    [h.text FOR h IN entities.hashtags] AS hashtags, [s.text FOR s IN entities.symbols] AS cashtags"""


def score_field_path(column: str) -> str:
    """Map a score column to its nested field path in the scoring result."""
    if column.startswith("cap_"):
        return column.replace("_", ".")
    scale, model, category = column.split("_")
    api_names = {
        "eng": "english",
        "fakefollower": "fake_follower",
        "selfdeclared": "self_declared",
    }
    return f"{scale}_scores.{api_names.get(model, model)}.{api_names.get(category, category)}"


RESPONSES_CTE = f"""
    answers AS (
        SELECT DISTINCT response_id, user_id, error, result.user.user_data.id_str AS id_str,
            result.user.user_data.screen_name AS screen_name, result.user.majority_lang AS majority_lang,
            {to_utc("requested_at")} AS date_updated_iso, floor(epoch(requested_at))::BIGINT AS date_updated_unix,
            {", ".join(f"result.{score_field_path(name)} AS {name}" for name in SCORE_COLUMNS)}
        FROM score_responses)"""

EARLIEST_RESPONSES_CTE = f"""{RESPONSES_CTE},
    earliest AS (
        SELECT * FROM answers WHERE error IS NOT NULL OR id_str IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY date_updated_iso, response_id) = 1)"""

REGISTRY_CTE = f"registry AS (SELECT * REPLACE ({to_utc('date_updated_iso')} AS date_updated_iso) FROM accounts)"

HAS_MISSING_SCORE = "(" + " OR ".join(f"{name} IS NULL" for name in SCORE_COLUMNS) + ")"


def settled(*columns: str) -> str:
    """Return a SELECT list of the columns of account ``a`` updated from the usable response ``r``, if any."""
    suspended_clause = "WHEN r.error IS NOT NULL THEN 'suspended'"
    return ", ".join(
        f"""CASE {suspended_clause if name == "id_str" else ""}
            WHEN r.response_id IS NOT NULL AND r.error IS NULL THEN r.{name} ELSE a.{name} END AS {name}"""
        for name in columns
    )
