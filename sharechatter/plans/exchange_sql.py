"""DuckDB SQL equivalents of the import and export queries, run against the input tables."""

from sharechatter.plans.common_sql import (
    EARLIEST_RESPONSES_CTE,
    REGISTRY_CTE,
    is_retweet_sql,
    settled,
    format_legacy_tags,
    to_utc,
)
from sharechatter.schemas import ACCOUNT_SCAN, LEGACY_POST, POST, SCORE_COLUMNS

_OPTIONAL = (
    "parsed_user_mentions_id",
    "parsed_user_mentions_screen_name",
    "possibly_sensitive",
    "url_in_tweet",
)
_TEXT_COLUMNS = [
    name for name, data_type in LEGACY_POST.items() if data_type == "string"
]


def _cast_to_text(name: str) -> str:
    text_expr = {
        "boolean": f"{name}::INT::TEXT",
        "timestamp": f"strftime({to_utc(name)}, '%Y-%m-%d %H:%M:%S')",
        "array<string>": format_legacy_tags(name),
    }.get(POST[name], f"{name}::TEXT")
    return f"coalesce({text_expr}, '')" if name in _OPTIONAL else text_expr


def cast_legacy_column(name: str) -> str:
    """Return SQL that casts a legacy text column to its type in the post schema."""
    data_type = POST[name]
    if data_type == "string":
        return f"nullif({name}, '')" if name in _OPTIONAL else name
    pattern, cast_expr = {
        "boolean": ("[01]", f"{name} = '1'"),
        "timestamp": (
            r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
            f"try_strptime({name}, '%Y-%m-%d %H:%M:%S')",
        ),
        "array<string>": (
            r"\[(''[^'']*''(, ''[^'']*'')*)?\]",
            f"regexp_extract_all({name}, '''([^'']*)''', 1)",
        ),
    }.get(data_type, (r"[+-]?\d+", f"TRY_CAST({name} AS {data_type})"))
    return f"CASE WHEN regexp_full_match({name}, '{pattern}') THEN {cast_expr} END"


EXPORT_LEGACY_POSTS = f"""
    SELECT * REPLACE ({", ".join(f"{_cast_to_text(name)} AS {name}" for name in _TEXT_COLUMNS)}) FROM stored_posts"""

EXPORT_LEGACY_ACCOUNTS = f"""
    SELECT * REPLACE (
        strftime({to_utc("date_updated_iso")}, '%Y-%m-%d %H:%M:%S.%f') AS date_updated_iso,
        {", ".join(f"{name}::FLOAT AS {name}" for name in (*SCORE_COLUMNS, "botolite_bs"))})
    FROM accounts"""

IMPORT_LEGACY_POSTS = f"""
    SELECT * REPLACE ({", ".join(f"{cast_legacy_column(name)} AS {name}" for name in _TEXT_COLUMNS)})
    FROM legacy_posts
    WHERE tweet_id NOT IN (SELECT tweet_id FROM stored_posts) AND NOT {is_retweet_sql("tweet_text_short")}"""

_CLOCK_FORM = r"[1-9]\d{3}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"

IMPORT_LEGACY_ACCOUNTS = f"""
    WITH {REGISTRY_CTE},
    clocks AS (
        SELECT user_id, TRY_CAST(date_updated_iso AS TIMESTAMP) AS shown FROM legacy_accounts
        WHERE regexp_full_match(date_updated_iso, '{_CLOCK_FORM}')),
    readings AS (
        SELECT user_id, min(shown - to_hours(ahead)) AS instant FROM clocks, (VALUES (10), (11)) offsets(ahead)
        WHERE timezone('Australia/Sydney', timezone('UTC', shown - to_hours(ahead))) = shown
        GROUP BY user_id HAVING count(*) = 1),
    dump AS (
        SELECT d.* REPLACE (
            coalesce(instant, CASE WHEN date_updated_unix BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp(date_updated_unix * 1000000) END) AS date_updated_iso,
            {", ".join(f"{name}::TEXT::DOUBLE AS {name}" for name in (*SCORE_COLUMNS, "botolite_bs"))})
        FROM legacy_accounts d LEFT JOIN readings USING (user_id)),
    changed AS (
        SELECT *, 'inserted' AS action FROM dump ANTI JOIN registry USING (user_id)
        UNION ALL
        SELECT d.* REPLACE (a.botolite_bs AS botolite_bs), 'settled' FROM dump d JOIN registry a USING (user_id)
        WHERE a.id_str IS NULL AND d.id_str IS NOT NULL)
    SELECT * FROM changed UNION ALL SELECT *, 'kept' FROM registry ANTI JOIN changed USING (user_id)"""

RELATIONAL_SETTLE_ACCOUNTS = f"""
    WITH {REGISTRY_CTE}, {EARLIEST_RESPONSES_CTE}
    SELECT a.user_id, {settled(*ACCOUNT_SCAN)}, a.botolite_bs
    FROM registry a LEFT JOIN earliest r ON r.user_id = a.user_id AND a.id_str IS NULL"""

RELATIONAL_STORE_ROUNDTRIP = f"""
    SELECT 'posts' AS table_name, tweet_id AS row_key, tweet_text_short AS text_value,
        {to_utc("created_at")} AS time_value, verified AS flag_value, cashtags AS tags, NULL::DOUBLE AS score
    FROM stored_posts
    UNION ALL
    SELECT 'accounts', user_id, id_str, {to_utc("date_updated_iso")}, NULL, NULL, cap_english FROM accounts"""

POSTS_WITH_BOT_SCORES = f"""
    SELECT tweet_id, {to_utc("created_at")}::DATE AS post_date, p.user_id, tweet_text_short, cashtags,
        CASE WHEN a.user_id IS NULL THEN 'unregistered' WHEN id_str IS NULL THEN 'pending'
            WHEN id_str = 'suspended' THEN 'suspended' ELSE 'scored' END AS account_status,
        cap_english, cap_universal, raw_eng_overall, raw_eng_financial
    FROM stored_posts p LEFT JOIN accounts a ON a.user_id = p.user_id"""
