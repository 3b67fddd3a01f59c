"""DuckDB SQL equivalents of the streaming jobs' final outputs, run against the complete recorded feeds."""

from sharechatter.plans.common_sql import (
    RESPONSES_CTE,
    DELIVERIES_CTE,
    FLAT_POST_COLUMNS,
    MATCHES_CTE,
    REGISTRY_CTE,
    settled,
    to_utc,
    seconds_between,
    in_range,
)

STREAM_INGEST_POSTS = f"""
    WITH {MATCHES_CTE}
    SELECT {FLAT_POST_COLUMNS}, search_term FROM matches
    WHERE NOT is_retweet AND id NOT IN (SELECT tweet_id FROM stored_posts)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_id, term_pos) = 1"""

STREAM_STORE_ONCE = f"""
    WITH {DELIVERIES_CTE}
    SELECT id AS tweet_id, arrival_id, round_no, retweet_count, favorite_count,
        {seconds_between("written_at", "fetched_at")} AS lag_seconds
    FROM deliveries WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_id) = 1"""

STREAM_REGISTER_AUTHORS = f"""
    WITH {DELIVERIES_CTE}
    SELECT user_id, id_str, NULL::BIGINT AS registered_by FROM accounts
    UNION ALL
    SELECT user_id, NULL, min(arrival_id) FROM deliveries ANTI JOIN accounts USING (user_id)
    WHERE lang = 'en' AND id IS NOT NULL AND user_id IS NOT NULL AND NOT is_retweet GROUP BY user_id"""

STREAM_APPLY_SCORES = f"""
    WITH {REGISTRY_CTE}, {RESPONSES_CTE},
    first_come AS (
        SELECT * FROM answers WHERE error IS NOT NULL OR id_str IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY response_id) = 1)
    SELECT a.user_id,
        {settled("id_str", "screen_name", "date_updated_iso", "cap_english", "cap_universal", "raw_eng_overall")},
        r.response_id AS applied_response_id
    FROM registry a LEFT JOIN first_come r ON r.user_id = a.user_id AND a.id_str IS NULL"""

STREAM_TICKER_WINDOWS = f"""
    WITH {DELIVERIES_CTE},
    mentions AS (
        SELECT *, unnest(symbols) AS symbol, time_bucket(INTERVAL 30 MINUTES, written_at) AS half_hour
        FROM deliveries WHERE id IS NOT NULL AND written_at IS NOT NULL),
    windowed AS (SELECT *, unnest([half_hour, half_hour - INTERVAL 30 MINUTES]) AS window_start FROM mentions)
    SELECT symbol, window_start, count(DISTINCT id) AS posts, count(DISTINCT user_id) AS authors,
        count(DISTINCT id) FILTER (is_retweet) AS retweets
    FROM windowed GROUP BY ALL"""

STREAM_AUTHOR_SESSIONS = f"""
    WITH {DELIVERIES_CTE},
    posts AS (
        SELECT DISTINCT user_id, id, written_at FROM deliveries
        WHERE user_id IS NOT NULL AND id IS NOT NULL AND written_at IS NOT NULL),
    paused AS (
        SELECT *,
            epoch(written_at) - epoch(lag(written_at) OVER (PARTITION BY user_id ORDER BY written_at, id)) AS pause
        FROM posts),
    numbered AS (
        SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY written_at, id) AS session
        FROM paused)
    SELECT user_id, min(written_at) AS session_start, max(written_at) AS session_end, count(*) AS posts
    FROM numbered GROUP BY user_id, session"""

STREAM_BOT_SURGE_ALERTS = f"""
    WITH {DELIVERIES_CTE},
    pushes AS (
        SELECT symbol, date_trunc('hour', written_at) AS hour_start, user_id, min(arrival_id) AS first_arrival,
            arg_min({to_utc("fetched_at")}, arrival_id) AS first_fetch
        FROM (SELECT *, unnest(symbols) AS symbol FROM deliveries) JOIN accounts USING (user_id)
        WHERE id IS NOT NULL AND written_at IS NOT NULL AND {in_range("cap_english", 0.8, 1)} GROUP BY ALL)
    SELECT symbol, hour_start, list(user_id ORDER BY first_arrival)[:3] AS first_bots,
        list(first_arrival ORDER BY first_arrival)[3] AS alert_arrival_id,
        list(first_fetch ORDER BY first_arrival)[3] AS alerted_at
    FROM pushes GROUP BY symbol, hour_start HAVING count(*) >= 3"""

STREAM_POSTS_MEET_SCORES = f"""
    WITH {DELIVERIES_CTE}, {RESPONSES_CTE}
    SELECT arrival_id, id AS tweet_id, d.user_id, response_id, cap_english,
        {seconds_between("fetched_at", "date_updated_iso")} AS wait_seconds
    FROM deliveries d
    LEFT JOIN answers r ON r.user_id = d.user_id AND error IS NULL AND cap_english IS NOT NULL
        AND epoch_us(date_updated_iso) - epoch_us(fetched_at) BETWEEN 0 AND 86400000000
    WHERE id IS NOT NULL AND d.user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY arrival_id ORDER BY date_updated_iso, response_id) = 1"""
