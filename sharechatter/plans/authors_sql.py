"""DuckDB SQL for the author queries, run against the input tables."""

from sharechatter.plans.common_sql import (
    DELIVERIES_CTE,
    MENTIONS_CTE,
    POSTS_CTE,
    classify_author,
    to_utc,
    seconds_between,
    in_range,
)

_MENTION_LINKS = """
    links AS MATERIALIZED (
        SELECT user_id AS source, parsed_user_mentions_id AS target,
            count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share
        FROM stored_posts WHERE user_id <> parsed_user_mentions_id GROUP BY user_id, parsed_user_mentions_id)"""


def _page_rank_step_sql(step: int) -> str:
    return f"""
        rank_{step} AS MATERIALIZED (
            SELECT n.node, 0.15 / (SELECT count(*) FROM nodes) + 0.85 * (
                coalesce(sum(r.influence * l.share), 0)
                + (SELECT coalesce(sum(influence), 0) FROM rank_{step - 1} WHERE node NOT IN (SELECT source FROM links))
                    / (SELECT count(*) FROM nodes)) AS influence
            FROM nodes n LEFT JOIN links l ON l.target = n.node LEFT JOIN rank_{step - 1} r ON r.node = l.source
            GROUP BY n.node)"""


def _propagation_step_sql(step: int) -> str:
    return f"""
        spread_{step} AS MATERIALIZED (
            SELECT me.node, me.known, if(me.known, me.cap, avg(other.cap)) AS cap,
                coalesce(me.hops, if(count(other.cap) > 0, {step}, NULL)) AS hops, count(*) AS neighbours
            FROM spread_{step - 1} me JOIN edges ON source = me.node JOIN spread_{step - 1} other ON other.node = target
            GROUP BY me.node, me.known, me.cap, me.hops)"""


AUTHOR_ACTIVITY_PROFILE = f"""
    WITH {POSTS_CTE},
    timed AS (
        SELECT *, epoch_us(created_at) - lag(epoch_us(created_at)) OVER in_order AS gap,
            created_at IS NOT NULL AND lead(created_at) OVER in_order IS NULL AS is_last
        FROM posts WHERE user_id IS NOT NULL
        WINDOW in_order AS (PARTITION BY user_id ORDER BY created_at NULLS LAST, tweet_id))
    SELECT user_id, count(*) AS posts, len(list_distinct(flatten(list(coalesce(symbols, []))))) AS symbols,
        max(coalesce(len(symbols), 0))::INT AS max_symbols_per_post, count(url_in_tweet) / count(*) AS link_share,
        count(in_reply_to_status_id) / count(*) AS reply_share, count(DISTINCT created_at::DATE) AS active_days,
        median(gap::DOUBLE) / 1000000 AS median_gap_seconds, max(followers_count) FILTER (is_last) AS latest_followers
    FROM timed GROUP BY user_id"""

AUTHOR_PROFILE_HISTORY = f"""
    WITH {DELIVERIES_CTE},
    seen AS (
        SELECT user_id, {to_utc("fetched_at")} AS seen_at, arrival_id,
            ["user".screen_name, "user".name, "user".location, "user".description] AS profile
        FROM deliveries WHERE user_id IS NOT NULL),
    compared AS (
        SELECT *,
            profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY user_id ORDER BY seen_at, arrival_id) AS changed
        FROM seen),
    numbered AS (
        SELECT *,
            (count(*) FILTER (changed) OVER (PARTITION BY user_id ORDER BY seen_at, arrival_id))::INT AS version_no
        FROM compared)
    SELECT user_id, version_no, profile[1] AS screen_name, profile[2] AS name, profile[3] AS location,
        profile[4] AS description, min(seen_at) AS valid_from,
        lead(min(seen_at)) OVER (PARTITION BY user_id ORDER BY version_no) AS valid_to, count(*) AS sightings
    FROM numbered GROUP BY user_id, version_no, profile"""

ACCOUNT_CREATION_COHORTS = f"""
    WITH {POSTS_CTE},
    people AS (
        SELECT author_class, min({to_utc("date_user_created")}) AS registered, min(created_at) AS first_post, count(*) AS n
        FROM posts WHERE user_id IS NOT NULL GROUP BY user_id, author_class)
    SELECT date_trunc('month', registered)::DATE AS cohort, count(*) AS authors, sum(n)::BIGINT AS posts,
        count(*) FILTER (author_class = 'bot') AS bot_authors,
        count(*) FILTER (author_class = 'human') AS human_authors,
        avg({seconds_between("registered", "first_post")}) / 86400 AS mean_days_to_first_post,
        bot_authors / nullif(bot_authors + human_authors, 0) AS bot_share
    FROM people GROUP BY cohort"""

MARKET_HOURS_ACTIVITY = f"""
    WITH {POSTS_CTE},
    shifted AS (
        SELECT author_class, timezone('Australia/Sydney', timezone('UTC', created_at)) AS clock
        FROM posts WHERE created_at IS NOT NULL)
    SELECT author_class, isodow(clock)::INT AS local_weekday, hour(clock)::INT AS local_hour,
        local_weekday <= 5 AND local_hour BETWEEN 10 AND 15 AS in_session, count(*) AS posts,
        count(*) / sum(count(*)) OVER (PARTITION BY author_class) AS class_share
    FROM shifted GROUP BY author_class, local_weekday, local_hour"""

ACTIVITY_CUBE = f"""
    WITH {POSTS_CTE}
    SELECT grouping(post_month, source, author_class)::INT AS rolled_up, post_month, source, author_class,
        count(*) AS posts, count(DISTINCT user_id) AS authors, count(url_in_tweet) AS link_posts,
        coalesce(sum(favorite_count), 0)::BIGINT AS likes, coalesce(sum(retweet_count), 0)::BIGINT AS retweets
    FROM (SELECT *, date_trunc('month', created_at)::DATE AS post_month FROM posts)
    GROUP BY CUBE (post_month, source, author_class) HAVING count(*) > 0"""

LINK_HOST_BOT_MIX = f"""
    WITH {POSTS_CTE}
    SELECT regexp_replace(regexp_extract(lower(url_in_tweet), '^https?://([^/?#:]*)', 1), '^www[.]', '') AS host,
        count(*) AS posts, count(DISTINCT url_in_tweet) AS links, count(DISTINCT user_id) AS authors,
        count(*) FILTER (author_class = 'bot') AS bot_posts, count(*) FILTER (author_class = 'human') AS human_posts,
        bot_posts / nullif(bot_posts + human_posts, 0) AS bot_share
    FROM posts WHERE host <> '' GROUP BY host"""

HUMAN_RESPONSE_TO_BOT_POSTS = f"""
    WITH {MENTIONS_CTE},
    timed AS (
        SELECT symbol, tweet_id, author_class, epoch_us(created_at) AS t FROM mentions WHERE created_at IS NOT NULL),
    around AS (
        SELECT b.symbol, count(*) FILTER (h.t < b.t) AS earlier, count(*) FILTER (h.t > b.t) AS later
        FROM timed b
        LEFT JOIN (FROM timed WHERE author_class = 'human') h ON h.symbol = b.symbol AND abs(h.t - b.t) <= 3600000000
        WHERE b.author_class = 'bot' GROUP BY b.symbol, b.tweet_id)
    SELECT symbol, count(*) AS bot_posts, sum(earlier)::BIGINT AS humans_before, sum(later)::BIGINT AS humans_after,
        count(*) FILTER (later > earlier) AS followed_by_rise
    FROM around GROUP BY symbol"""

COPIED_TEXT_CAMPAIGNS = f"""
    WITH {POSTS_CTE},
    said AS (
        SELECT *, array_to_string([
            w FOR w IN regexp_split_to_array(lower(tweet_text_short), '[[:space:]]')
            IF w <> '' AND NOT regexp_matches(w, '^(https?://|@)')], ' ') AS message
        FROM posts WHERE user_id IS NOT NULL AND created_at IS NOT NULL)
    SELECT message, created_at::DATE AS post_date, count(*) AS posts, count(DISTINCT user_id) AS authors,
        count(DISTINCT user_id) FILTER (author_class = 'bot') AS bot_authors,
        first(tweet_id ORDER BY created_at, tweet_id) AS first_tweet_id,
        {seconds_between("min(created_at)", "max(created_at)")} AS span_seconds
    FROM said WHERE message <> '' GROUP BY message, post_date HAVING authors >= 3"""

COORDINATED_LINK_PAIRS = f"""
    WITH {POSTS_CTE}
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(DISTINCT a.url_in_tweet) AS shared_links,
        count(*) AS post_pairs, min(abs(epoch_us(a.created_at) - epoch_us(b.created_at))) // 1000000 AS min_gap_seconds,
        (a.author_class = 'bot')::INT + (b.author_class = 'bot')::INT AS bots
    FROM posts a JOIN posts b ON a.url_in_tweet = b.url_in_tweet AND a.user_id < b.user_id
    WHERE a.url_in_tweet <> '' AND abs(epoch_us(a.created_at) - epoch_us(b.created_at)) <= 60000000
    GROUP BY ALL HAVING shared_links >= 2"""

LINK_SHARING_RINGS = f"""
    WITH RECURSIVE pairs AS MATERIALIZED ({COORDINATED_LINK_PAIRS}),
    ties AS (SELECT user_a AS source, user_b AS target FROM pairs UNION SELECT user_b, user_a FROM pairs),
    reach(node, reached) AS (
        SELECT source, source FROM ties UNION SELECT node, target FROM reach JOIN ties ON source = reached)
    SELECT node AS user_id, min(reached) AS ring_id, count(*) AS ring_size,
        (SELECT count(*) FROM ties WHERE source = node) AS ties,
        count(*) FILTER ({in_range("cap_english", 0.8, 1)}) AS ring_bots,
        count(*) FILTER (id_str = 'suspended') AS ring_suspended
    FROM reach LEFT JOIN accounts ON accounts.user_id = reached GROUP BY node"""

# Exact Jaccard similarity join, used as the ground truth for the approximate similarity search.
EXACT_LOCKSTEP_ACCOUNTS = f"""
    WITH {MENTIONS_CTE},
    steps AS (
        SELECT DISTINCT user_id, symbol, created_at::DATE AS day FROM mentions
        WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
    footprints AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM steps QUALIFY size >= 5)
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS common,
        count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM footprints a JOIN footprints b ON a.symbol = b.symbol AND a.day = b.day AND a.user_id < b.user_id
    GROUP BY a.user_id, b.user_id, a.size, b.size HAVING jaccard >= 0.5"""

MENTION_FLOWS = f"""
    WITH {POSTS_CTE},
    links AS (
        SELECT 'reply' AS link_kind, user_id, author_class, in_reply_to_user_id AS target FROM posts
        UNION ALL
        SELECT 'mention', user_id, author_class, parsed_user_mentions_id FROM posts
        WHERE parsed_user_mentions_id IS DISTINCT FROM in_reply_to_user_id)
    SELECT link_kind, author_class AS from_class, {classify_author("a.cap_english")} AS to_class, count(*) AS links,
        count(DISTINCT (l.user_id, target)) AS account_pairs, count(DISTINCT target) AS targets,
        count(*) / sum(count(*)) OVER (PARTITION BY link_kind, author_class) AS from_share
    FROM links l LEFT JOIN accounts a ON a.user_id = target
    WHERE l.user_id <> target GROUP BY link_kind, author_class, to_class"""

MENTION_INFLUENCE_RANK = f"""
    WITH {_MENTION_LINKS},
    nodes AS MATERIALIZED (SELECT source AS node FROM links UNION SELECT target FROM links),
    rank_0 AS MATERIALIZED (SELECT node, 1 / count(*) OVER () AS influence FROM nodes),
    {",".join(_page_rank_step_sql(step) for step in range(1, 21))}
    SELECT node AS user_id, influence, (SELECT count(*) FROM links WHERE target = node) AS mentioned_by, cap_english
    FROM rank_20 LEFT JOIN accounts ON accounts.user_id = node"""

PROPAGATE_BOT_SCORES = f"""
    WITH {_MENTION_LINKS},
    edges AS MATERIALIZED (SELECT source, target FROM links UNION SELECT target, source FROM links),
    spread_0 AS MATERIALIZED (
        SELECT DISTINCT source AS node, cap_english IS NOT NULL AS known, cap_english AS cap, NULL::INT AS hops
        FROM edges LEFT JOIN accounts ON user_id = source AND {in_range("cap_english", 0, 1)}),
    {",".join(_propagation_step_sql(step) for step in range(1, 11))}
    SELECT node AS user_id, cap AS estimated_cap, hops, neighbours FROM spread_10 WHERE NOT known"""

REPLY_THREAD_ROOTS = """
    WITH RECURSIVE threads(tweet_id, root_id, depth, root_is_reply) AS (
        SELECT tweet_id, tweet_id, 0, in_reply_to_status_id IS NOT NULL FROM stored_posts p
        WHERE NOT EXISTS (SELECT 1 FROM stored_posts parent WHERE parent.tweet_id = p.in_reply_to_status_id)
        UNION ALL
        SELECT p.tweet_id, root_id, depth + 1, root_is_reply
        FROM threads t JOIN stored_posts p ON p.in_reply_to_status_id = t.tweet_id),
    sized AS (SELECT *, count(*) OVER (PARTITION BY root_id) AS thread_posts FROM threads)
    SELECT tweet_id, root_id, depth, thread_posts, root_is_reply FROM stored_posts LEFT JOIN sized USING (tweet_id)"""

RETWEET_CASCADES = f"""
    WITH {DELIVERIES_CTE},
    sound AS (
        FROM (FROM deliveries WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_id) = 1)
        WHERE user_id IS NOT NULL AND text IS NOT NULL AND written_at IS NOT NULL),
    retweets AS (
        SELECT id AS tweet_id, user_id, coalesce({in_range("cap_english", 0.8, 1)}, false) AS is_bot, written_at,
            entities.user_mentions[1].id AS quoted_author,
            regexp_replace(regexp_extract(text, '(?s): (.*)', 1), '…$', '') AS quote
        FROM sound LEFT JOIN accounts USING (user_id) WHERE is_retweet),
    traced AS (
        SELECT r.*, o.id AS original_id, {seconds_between("o.written_at", "r.written_at")} AS delay_seconds
        FROM retweets r LEFT JOIN (FROM sound WHERE NOT is_retweet) o
            ON o.user_id = quoted_author AND o.written_at <= r.written_at AND quote <> '' AND starts_with(o.text, quote)
        QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY o.written_at DESC, o.id DESC) = 1)
    SELECT tweet_id, user_id, is_bot, original_id, delay_seconds,
        count(*) OVER (PARTITION BY original_id) AS cascade_size, row_number() OVER spread AS spread_rank,
        count(*) FILTER (is_bot) OVER spread - is_bot::INT AS bots_before
    FROM traced WHERE original_id IS NOT NULL
    WINDOW spread AS (PARTITION BY original_id ORDER BY written_at, tweet_id)
    UNION ALL BY NAME
    SELECT tweet_id, user_id, is_bot FROM traced WHERE original_id IS NULL"""
