"""DuckDB SQL for the collection queries, run against the input tables."""

from sharechatter.plans.common_sql import (
    DELIVERIES_CTE,
    EARLIEST_RESPONSES_CTE,
    FLAT_POST_COLUMNS,
    HAS_MISSING_SCORE,
    MATCHES_CTE,
    SHARES_CTE,
    TICKERS_CTE,
    json_integer,
    json_lines,
    is_retweet_sql,
    format_legacy_tags,
    to_utc,
    seconds_between,
    parse_api_time,
)


def ranked_hits_sql(scope: str) -> str:
    """Build CTEs ending in ``ranked``: deduplicated hits with their recency rank (``place``) per ``scope`` partition."""
    return f"""{MATCHES_CTE},
        hits AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY {scope}, id ORDER BY arrival_id) = 1),
        ranked AS (
            SELECT *, row_number() OVER (PARTITION BY {scope} ORDER BY written_at DESC NULLS LAST, id DESC) AS place
            FROM hits)"""


_POST_LINES = f"""
    decoded AS (
        SELECT line_id, file_name, line, j, {json_integer("$.id")} AS tweet_id, {json_integer("$.user.id")} AS user_id,
            j ->> '$.text' AS text, j ->> '$.lang' AS lang, j ->> '$.created_at' AS wire_time,
            {json_integer("$.retweet_count")} AS retweet_count,
            CASE WHEN json_type(j, '$.possibly_sensitive') = 'BOOLEAN'
                THEN (j ->> '$.possibly_sensitive')::BOOLEAN END AS possibly_sensitive,
            CASE WHEN json_type(j, '$.entities.symbols') = 'ARRAY'
                THEN [s ->> '$.text' FOR s IN (j -> '$.entities.symbols')::JSON[]] END AS cashtags
        FROM ({json_lines("post_lines")}))"""

PREPARE_TICKERS = f"""
    WITH {SHARES_CTE}
    SELECT term_pos, asx_code, company_name, security_type, isin_code,
        '#' || asx_code AS hashtags, '$' || asx_code AS cashtags
    FROM shares"""

COLLECT_POSTS_ROUND = f"""
    WITH {ranked_hits_sql("term_pos")}
    SELECT {FLAT_POST_COLUMNS}, search_term FROM ranked
    WHERE place <= 300 AND NOT is_retweet AND id NOT IN (SELECT tweet_id FROM stored_posts)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY term_pos) = 1"""

COLLECT_POSTS_POLLING = f"""
    WITH {ranked_hits_sql("round_no, term_pos")},
    kept AS (SELECT * FROM stored_posts WHERE NOT {is_retweet_sql("tweet_text_short")})
    SELECT id AS tweet_id, round_no, search_term, user_id, written_at AS created_at, retweet_count, favorite_count
    FROM ranked WHERE place <= 300 AND NOT is_retweet AND id NOT IN (SELECT tweet_id FROM kept)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY round_no, term_pos) = 1
    UNION ALL
    SELECT tweet_id, NULL, search_term, user_id, {to_utc("created_at")}, retweet_count, favorite_count FROM kept"""

LISTING_TO_SCORED_ACCOUNTS = f"""
    WITH {MATCHES_CTE}, {EARLIEST_RESPONSES_CTE},
    kept AS (
        SELECT * FROM matches WHERE NOT is_retweet
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_id) = 1),
    authors AS (SELECT user_id, count(*) AS posts, min(id) AS first_tweet_id FROM kept GROUP BY ALL)
    SELECT a.*,
        CASE WHEN e.user_id IS NULL THEN 'pending' WHEN e.error IS NULL THEN 'scored' ELSE 'suspended' END AS status,
        s.screen_name, s.cap_english, s.cap_universal, s.raw_eng_overall
    FROM authors a
    LEFT JOIN earliest e ON e.user_id = a.user_id
    LEFT JOIN earliest s ON s.user_id = a.user_id AND s.error IS NULL"""

BACKFILL_POST_ARCHIVE = f"""
    WITH {SHARES_CTE}, {_POST_LINES}
    SELECT tweet_id, user_id, text AS tweet_text_short, {parse_api_time("wire_time")} AS created_at, retweet_count,
        cashtags, '$' || asx_code AS search_term, file_name
    FROM (SELECT *, unnest(cashtags) AS symbol FROM decoded) JOIN shares ON upper(symbol) = upper(asx_code)
    WHERE tweet_id IS NOT NULL AND user_id IS NOT NULL AND lang = 'en' AND NOT {is_retweet_sql("text")}
        AND tweet_id NOT IN (SELECT tweet_id FROM stored_posts)
    QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY line_id, term_pos) = 1"""

READ_POST_LINES = f"""
    WITH {_POST_LINES}
    SELECT 'ok' AS status, tweet_id, user_id, text, lang, retweet_count, possibly_sensitive, cashtags
    FROM decoded WHERE tweet_id IS NOT NULL AND user_id IS NOT NULL
    UNION ALL BY NAME
    SELECT if(j IS NULL, 'malformed', 'incomplete') AS status, line AS bad_line
    FROM decoded WHERE tweet_id IS NULL OR user_id IS NULL"""

FLATTEN_POSTS = (
    f"WITH {DELIVERIES_CTE} SELECT arrival_id, {FLAT_POST_COLUMNS} FROM deliveries"
)

VALIDATE_POST_LIMITS = f"""
    WITH {DELIVERIES_CTE},
    flat AS (SELECT arrival_id, {FLAT_POST_COLUMNS} FROM deliveries),
    measured AS (
        SELECT arrival_id, tweet_id, user_id, list_sort(list_distinct([
            if(length(name) > 255, 'name', NULL),
            if(length(screen_name) > 255, 'screen_name', NULL),
            if(length(location) > 255, 'location', NULL),
            if(length(profile_link) > 255, 'profile_link', NULL),
            if(length(user_description) > 255, 'user_description', NULL),
            if(length(url_in_tweet) > 255, 'url_in_tweet', NULL),
            if(length({format_legacy_tags("hashtags")}) > 255, 'hashtags', NULL),
            if(length({format_legacy_tags("cashtags")}) > 255, 'cashtags', NULL)])) AS long_columns
        FROM flat)
    SELECT arrival_id, tweet_id,
        CASE WHEN tweet_id IS NULL THEN 'no_tweet_id' WHEN user_id IS NULL THEN 'no_user_id'
            WHEN len(long_columns) > 0 THEN 'too_long' END AS reject_reason,
        long_columns
    FROM measured"""

PURGE_STORED_RETWEETS = f"""
    SELECT tweet_id, user_id, tweet_text_short, search_term FROM stored_posts WHERE NOT {is_retweet_sql("tweet_text_short")}"""

ROUND_START_MAINTENANCE = f"""
    WITH kept AS ({PURGE_STORED_RETWEETS}),
    sizes AS (
        SELECT (SELECT count(*) FROM stored_posts) AS posts_before, (SELECT count(*) FROM kept) AS posts_after,
            (SELECT count(*) FROM accounts) AS accounts_before,
            (SELECT count(user_id) FROM (SELECT user_id FROM accounts UNION SELECT user_id FROM kept))
                AS accounts_after)
    SELECT posts_before, posts_before - posts_after AS retweets_purged, posts_after,
        accounts_before, accounts_after - accounts_before AS accounts_added, accounts_after
    FROM sizes"""

REGISTER_NEW_ACCOUNTS = """
    SELECT user_id, id_str, screen_name, cap_english, false AS is_new FROM accounts
    UNION ALL BY NAME
    SELECT DISTINCT user_id, true AS is_new FROM stored_posts
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM accounts)"""

REFRESH_POST_COUNTERS = f"""
    WITH latest AS (
        SELECT id, retweet_count, favorite_count, fetched_at FROM raw_posts
        WHERE id IS NOT NULL AND retweet_count IS NOT NULL AND favorite_count IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, arrival_id DESC) = 1)
    SELECT coalesce(u.id, p.tweet_id) AS tweet_id, coalesce(u.retweet_count, p.retweet_count) AS retweet_count,
        coalesce(u.favorite_count, p.favorite_count) AS favorite_count, {to_utc("u.fetched_at")} AS refreshed_at,
        CASE WHEN p.tweet_id IS NULL THEN 'inserted'
            WHEN u.id IS NULL OR u.retweet_count = p.retweet_count AND u.favorite_count = p.favorite_count
            THEN 'unchanged' ELSE 'updated' END AS action,
        coalesce(u.favorite_count, p.favorite_count) - p.favorite_count AS favorite_gain
    FROM stored_posts p FULL JOIN latest u ON u.id = p.tweet_id"""

MATCH_SEARCH_TERMS = f"""
    WITH {TICKERS_CTE}, {DELIVERIES_CTE},
    tags AS (
        SELECT id, lang, arrival_id, '$' AS sign, unnest(symbols) AS tag FROM deliveries
        UNION ALL
        SELECT id, lang, arrival_id, '#', unnest([upper(h.text) FOR h IN entities.hashtags]) FROM deliveries)
    SELECT sign || ticker AS term, id AS tweet_id, count(DISTINCT arrival_id) AS deliveries,
        min(arrival_id) AS first_arrival_id
    FROM tags JOIN tickers ON tag = ticker WHERE lang = 'en' AND id IS NOT NULL GROUP BY ALL"""

NEWEST_POSTS_PER_TERM = f"""
    WITH {ranked_hits_sql("symbol")}
    SELECT '$' || symbol AS term, id AS tweet_id, place::INT AS recency_rank, written_at AS created_at, is_retweet
    FROM ranked WHERE place <= 300"""

FOUND_PER_TERM = f"""
    WITH {ranked_hits_sql("round_no, term_pos")}
    SELECT term_pos, '$' || asx_code AS term, count(*) FILTER (place <= 300) AS found,
        count(DISTINCT id) FILTER (place <= 300) AS distinct_found, count(DISTINCT round_no) AS rounds_with_hits,
        count(DISTINCT round_no) FILTER (place > 300) AS rounds_over_cap,
        count(DISTINCT id) - count(DISTINCT id) FILTER (place <= 300) AS lost_posts
    FROM shares LEFT JOIN ranked USING (term_pos) GROUP BY ALL"""

COLLECTION_FUNNEL = f"""
    WITH {TICKERS_CTE}, {DELIVERIES_CTE},
    screened AS (
        SELECT round_no, id, arrival_id,
            CASE WHEN id IS NULL OR user_id IS NULL THEN 'invalid'
                WHEN lang IS DISTINCT FROM 'en' THEN 'other_language'
                WHEN arrival_id NOT IN (
                    SELECT arrival_id FROM (SELECT arrival_id, unnest(symbols) AS ticker FROM deliveries)
                    JOIN tickers USING (ticker)) THEN 'no_ticker'
                WHEN is_retweet THEN 'retweet'
                WHEN id IN (SELECT tweet_id FROM stored_posts) THEN 'already_stored' END AS dropped
        FROM deliveries),
    judged AS (
        SELECT round_no,
            coalesce(dropped, if(arrival_id = min(arrival_id) OVER (PARTITION BY id, dropped), 'new', 'repeat'))
                AS outcome
        FROM screened)
    SELECT round_no, outcome, count(*) AS arrivals, count(*) / sum(count(*)) OVER (PARTITION BY round_no) AS round_share
    FROM judged GROUP BY round_no, outcome"""

SEARCH_HEALTH_PER_TERM = f"""
    WITH calls AS (
        SELECT *, lag(requested_at) OVER (PARTITION BY term, error IS NULL ORDER BY requested_at) AS previous
        FROM (SELECT DISTINCT * FROM search_attempts))
    SELECT term, count(DISTINCT search_id) AS searches, count(*) AS attempts, count(error) AS failed_attempts,
        count(DISTINCT round_no) AS rounds_searched,
        count(DISTINCT round_no) - count(DISTINCT round_no) FILTER (error IS NULL) AS rounds_missed,
        max({to_utc("requested_at")}) FILTER (error IS NULL) AS last_success_at,
        max({seconds_between("previous", "requested_at")}) FILTER (error IS NULL) AS longest_gap_seconds
    FROM calls GROUP BY term"""

STORE_INTEGRITY_AUDIT = f"""
    SELECT 'no_author' AS issue, tweet_id AS record_id FROM stored_posts WHERE user_id IS NULL
    UNION SELECT 'no_time', tweet_id FROM stored_posts WHERE created_at IS NULL
    UNION SELECT 'retweet', tweet_id FROM stored_posts WHERE {is_retweet_sql("tweet_text_short")}
    UNION SELECT 'post_id_mismatch', tweet_id FROM stored_posts WHERE tweet_id_str IS DISTINCT FROM tweet_id::TEXT
    UNION SELECT 'unregistered_author', user_id FROM stored_posts ANTI JOIN accounts USING (user_id)
        WHERE user_id IS NOT NULL
    UNION SELECT 'account_without_posts', user_id FROM accounts ANTI JOIN stored_posts USING (user_id)
    UNION SELECT 'account_id_mismatch', user_id FROM accounts WHERE id_str NOT IN ('suspended', user_id::TEXT)
    UNION SELECT 'incomplete_scores', user_id FROM accounts WHERE id_str <> 'suspended' AND {HAS_MISSING_SCORE}"""

FETCH_WITH_RETRIES = """
    WITH tries AS (
        SELECT *, row_number() OVER (PARTITION BY search_id, term ORDER BY attempt_id)::INT AS tries,
            count(*) OVER (PARTITION BY search_id, term) AS logged
        FROM (SELECT DISTINCT * FROM search_attempts)),
    ends AS (
        SELECT *, CASE WHEN error IS NULL THEN 'ok' WHEN NOT starts_with(error, 'api:') THEN 'failed'
            WHEN tries = 10 THEN 'gave_up' WHEN tries = logged THEN 'unfinished' END AS outcome
        FROM tries WHERE outcome IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY search_id, term ORDER BY attempt_id) = 1)
    SELECT search_id, term,
        unnest(if(outcome = 'ok' AND len(list_distinct(post_ids)) > 0, list_distinct(post_ids), [NULL])) AS tweet_id,
        outcome, tries, error
    FROM ends"""

POLL_LIVE_SERVICE = f"""
    WITH {SHARES_CTE},
    terms AS (SELECT '$' || asx_code AS term, min(term_pos) AS term_pos FROM shares GROUP BY ALL),
    tries AS (
        SELECT * FROM (SELECT DISTINCT * FROM search_attempts) JOIN terms USING (term)
        QUALIFY row_number() OVER (PARTITION BY round_no, term, search_id ORDER BY attempt_id) <= 10),
    ends AS (
        SELECT * FROM tries WHERE error IS NULL OR NOT starts_with(error, 'api:')
        QUALIFY row_number() OVER (PARTITION BY round_no, term, search_id ORDER BY attempt_id) = 1),
    found AS (
        SELECT * FROM ends JOIN search_results USING (attempt_id)
        WHERE error IS NULL AND id IS NOT NULL AND "user".id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY attempt_id, id ORDER BY result_id) = 1)
    SELECT id AS tweet_id, round_no, search_id, term AS search_term, "user".id AS user_id, text AS tweet_text_short,
        {parse_api_time("created_at")} AS created_at, favorite_count
    FROM found WHERE NOT {is_retweet_sql("text")} AND id NOT IN (SELECT tweet_id FROM stored_posts)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY round_no, term_pos, search_id) = 1"""
