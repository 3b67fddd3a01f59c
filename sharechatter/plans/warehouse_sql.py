"""DuckDB reference queries that compute the expected results of the catalog table jobs from the input tables."""

from sharechatter.plans.collection_sql import BACKFILL_POST_ARCHIVE, ranked_hits_sql
from sharechatter.plans.common_sql import (
    EARLIEST_RESPONSES_CTE,
    MATCHES_CTE,
    POSTS_CTE,
    REGISTRY_CTE,
    is_retweet_sql,
    settled,
    to_utc,
)
from sharechatter.plans.exchange_sql import IMPORT_LEGACY_ACCOUNTS, IMPORT_LEGACY_POSTS
from sharechatter.plans.scoring_sql import SAMPLE_PENDING_ACCOUNTS, SCORE_ACCOUNTS_RUN
from sharechatter.plans.streams_sql import STREAM_INGEST_POSTS
from sharechatter.schemas import ACCOUNT_SCAN

CATALOG_STORE_LOOKUP = f"""
    WITH {POSTS_CTE}
    SELECT 'posts' AS table_name, id AS row_key, tweet_id IS NOT NULL AS found, user_id, created_at, tweet_text_short,
        id_str, cap_english
    FROM (SELECT DISTINCT id FROM raw_posts WHERE id IS NOT NULL) LEFT JOIN posts ON tweet_id = id
    UNION ALL BY NAME
    SELECT 'accounts' AS table_name, id AS row_key, user_id IS NOT NULL AS found, user_id, id_str, cap_english
    FROM (SELECT DISTINCT "user".id AS id FROM raw_posts WHERE "user".id IS NOT NULL)
        LEFT JOIN accounts ON user_id = id"""

CATALOG_COLLECT_AND_SCORE = f"""
    WITH {MATCHES_CTE}, {EARLIEST_RESPONSES_CTE}, {REGISTRY_CTE},
    added AS (
        SELECT id AS tweet_id, arg_min(user_id, arrival_id) AS user_id FROM matches
        WHERE NOT is_retweet AND id NOT IN (SELECT tweet_id FROM stored_posts) GROUP BY id),
    written AS (
        SELECT user_id, count(*) AS posts, max(tweet_id) AS last_tweet_id
        FROM (SELECT tweet_id, user_id FROM stored_posts UNION ALL FROM added) GROUP BY user_id),
    registered AS (FROM registry FULL JOIN (SELECT DISTINCT user_id FROM added) USING (user_id))
    SELECT a.user_id, {settled("id_str", "cap_english", "date_updated_iso")}, coalesce(posts, 0) AS posts, last_tweet_id
    FROM registered a LEFT JOIN earliest r ON r.user_id = a.user_id AND a.id_str IS NULL
        LEFT JOIN written w ON w.user_id = a.user_id"""

_STORED_POSTS = f"""
    SELECT * REPLACE ({to_utc("created_at")} AS created_at, {to_utc("date_user_created")} AS date_user_created)
    FROM stored_posts"""

CATALOG_STREAM_INGEST = f"{_STORED_POSTS} UNION ALL BY NAME ({STREAM_INGEST_POSTS})"

CATALOG_CAPPED_ROUNDS = f"""
    WITH {ranked_hits_sql("round_no, term_pos")},
    kept AS (SELECT tweet_id FROM stored_posts WHERE NOT {is_retweet_sql("tweet_text_short")}),
    returned AS (
        SELECT *, row_number() OVER (PARTITION BY id, is_retweet ORDER BY round_no, term_pos) = 1 AS is_first
        FROM ranked WHERE place <= 300 QUALIFY term_pos = min(term_pos) OVER (PARTITION BY upper(search_term)))
    SELECT round_no, search_term AS term, count(*) AS found, count(*) FILTER (is_retweet) AS retweets,
        count(*) FILTER (is_first AND NOT is_retweet AND id NOT IN (FROM kept)) AS inserted,
        found - retweets - inserted AS known
    FROM returned GROUP BY round_no, search_term"""

CATALOG_BACKFILL_ARCHIVE = f"""
    SELECT tweet_id, user_id, tweet_text_short, created_at, retweet_count, cashtags, search_term
    FROM ({_STORED_POSTS} UNION ALL BY NAME ({BACKFILL_POST_ARCHIVE}))"""

CATALOG_IMPORT_LEGACY = f"""
    WITH imported AS ({IMPORT_LEGACY_POSTS}), merged AS ({IMPORT_LEGACY_ACCOUNTS}),
    known AS (SELECT user_id FROM merged UNION SELECT user_id FROM imported)
    SELECT p.*, k.user_id IS NOT NULL AS registered, a.id_str, a.date_updated_iso, a.cap_english
    FROM ({_STORED_POSTS} UNION ALL BY NAME FROM imported) p
        LEFT JOIN known k ON k.user_id = p.user_id LEFT JOIN merged a ON a.user_id = p.user_id"""

CATALOG_SCORE_AND_REFRESH = f"""
    WITH after_run AS ({SCORE_ACCOUNTS_RUN}), drawn AS ({SAMPLE_PENDING_ACCOUNTS}), {EARLIEST_RESPONSES_CTE},
    latest AS (
        FROM answers WHERE error IS NULL AND id_str IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY date_updated_iso DESC, response_id DESC) = 1)
    SELECT a.user_id, {settled(*ACCOUNT_SCAN)}, a.botolite_bs, e.error AS scan_error
    FROM after_run a
        LEFT JOIN latest r ON r.user_id = a.user_id AND coalesce(a.date_updated_iso < r.date_updated_iso, true)
        LEFT JOIN (FROM earliest SEMI JOIN drawn USING (user_id)) e ON e.user_id = a.user_id"""

PURGE_RETWEETS_BY_DAY = f"""
    SELECT {to_utc("created_at")}::DATE AS post_date, count(*) AS posts_before,
        count(*) FILTER (NOT {is_retweet_sql("tweet_text_short")}) AS posts_after, posts_after < posts_before AS rewritten
    FROM stored_posts GROUP BY post_date"""

ERASE_DELETED_ACCOUNTS = f"""
    WITH latest AS (
        FROM score_responses
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY requested_at DESC, response_id DESC) = 1),
    gone AS (SELECT user_id FROM latest WHERE error = 'user not found'),
    kept AS (
        SELECT *, in_reply_to_user_id IN (FROM gone) AS answers_gone,
            parsed_user_mentions_id IN (FROM gone) AS mentions_gone
        FROM stored_posts ANTI JOIN gone USING (user_id))
    SELECT tweet_id, user_id, {to_utc("created_at")}::DATE AS post_date,
        if(answers_gone, NULL, in_reply_to_user_id) AS in_reply_to_user_id,
        if(answers_gone, NULL, in_reply_to_screen_name) AS in_reply_to_screen_name,
        if(answers_gone, NULL, in_reply_to_status_id) AS in_reply_to_status_id,
        if(mentions_gone, NULL, parsed_user_mentions_id) AS parsed_user_mentions_id,
        if(mentions_gone, NULL, parsed_user_mentions_screen_name) AS parsed_user_mentions_screen_name
    FROM kept"""
