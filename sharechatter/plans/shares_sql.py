"""DuckDB SQL equivalents of the share queries, run against the input tables."""

from sharechatter.plans.common_sql import (
    IS_ORDINARY_SHARE,
    MENTIONS_CTE,
    SHARES_CTE,
    TICKER_MENTIONS_CTE,
    TICKERS_CTE,
)

_EDITIONS = f"""
    editions AS (SELECT DISTINCT edition FROM listing_history),
    listed AS (
        SELECT edition, upper(asx_code) AS ticker, arg_min(company_name, row_pos) AS company_name,
            arg_min(isin_code, row_pos) AS isin_code
        FROM listing_history WHERE {IS_ORDINARY_SHARE} GROUP BY ALL)"""

_DAYS = f"""{TICKER_MENTIONS_CTE},
    days AS (
        SELECT ticker, created_at::DATE AS post_date, count(*) AS posts, count(DISTINCT user_id) AS authors,
            count(*) FILTER (author_class = 'bot') AS bot_posts, coalesce(sum(favorite_count), 0)::BIGINT AS likes
        FROM talk WHERE created_at IS NOT NULL GROUP BY ALL)"""

DEDUP_LISTING_BY_COMPANY = f"""
    WITH {SHARES_CTE}
    SELECT row_number() OVER (ORDER BY min(row_pos)) - 1 AS term_pos, arg_min(asx_code, row_pos) AS asx_code,
        company_name, '$' || arg_min(asx_code, row_pos) AS cashtags, count(*) - 1 AS dropped_rows
    FROM shares GROUP BY company_name"""

LISTING_CHANGES = f"""
    WITH {_EDITIONS},
    steps AS (
        SELECT edition, lag(edition) OVER (ORDER BY edition) AS previous FROM editions QUALIFY previous IS NOT NULL),
    touched AS (SELECT DISTINCT s.*, ticker FROM steps s JOIN listed l ON l.edition IN (s.edition, s.previous))
    SELECT t.edition, t.ticker,
        CASE WHEN o.ticker IS NULL THEN 'added' WHEN n.ticker IS NULL THEN 'removed' ELSE 'changed' END AS change,
        o.company_name AS old_name, n.company_name AS new_name, o.isin_code AS old_isin, n.isin_code AS new_isin
    FROM touched t
    LEFT JOIN listed o ON o.edition = t.previous AND o.ticker = t.ticker
    LEFT JOIN listed n ON n.edition = t.edition AND n.ticker = t.ticker
    WHERE old_name IS DISTINCT FROM new_name OR old_isin IS DISTINCT FROM new_isin"""

MENTIONS_BY_LISTING_EDITION = f"""
    WITH {_EDITIONS}, {MENTIONS_CTE}
    SELECT e.edition, symbol, l.ticker IS NOT NULL AS was_listed, company_name, count(*) AS posts,
        count(DISTINCT user_id) AS authors
    FROM mentions m ASOF JOIN editions e ON m.created_at::DATE >= e.edition
    LEFT JOIN listed l ON l.edition = e.edition AND l.ticker = symbol
    WHERE symbol IN (SELECT ticker FROM listed) GROUP BY ALL"""

TICKER_BOT_SHARE = f"""
    WITH {TICKERS_CTE}, {MENTIONS_CTE}
    SELECT ticker, count(tweet_id) AS posts, count(DISTINCT user_id) AS authors,
        count(*) FILTER (author_class <> 'unscored') AS scored_posts,
        count(*) FILTER (author_class = 'bot') AS bot_posts,
        count(DISTINCT user_id) FILTER (author_class = 'bot') AS bot_authors,
        count(*) FILTER (id_str = 'suspended') AS suspended_posts, bot_posts / nullif(scored_posts, 0) AS bot_share,
        avg(cap_english) FILTER (author_class <> 'unscored') AS mean_cap
    FROM tickers LEFT JOIN mentions ON symbol = ticker GROUP BY ticker"""

TICKER_BOT_SHARE_UNCERTAINTY = f"""
    WITH {TICKER_MENTIONS_CTE},
    labelled AS (SELECT ticker, user_id, CASE author_class WHEN 'bot' THEN 1 WHEN 'human' THEN 0 END AS y FROM talk),
    per_author AS (
        SELECT ticker, y, share, count(*) AS n, count(y) AS scored
        FROM (SELECT *, avg(y) OVER (PARTITION BY ticker) AS share FROM labelled) GROUP BY ticker, user_id, y, share)
    SELECT ticker, sum(n)::BIGINT AS posts, count(y) AS scored_authors, share AS bot_share,
        sum(n * coalesce(y, 0)) / sum(n) AS lowest_share, sum(n * coalesce(y, 1)) / sum(n) AS highest_share,
        sqrt(count(y) * var_samp(n * (y - share))) / sum(scored) AS standard_error,
        sum(scored) ** 2 / nullif(sum(scored * scored), 0) AS effective_authors
    FROM per_author GROUP BY ticker, share"""

SEARCH_TERM_UNDERCOUNT = f"""
    WITH {TICKER_MENTIONS_CTE}
    SELECT ticker, count(*) AS posts, count(*) FILTER (upper(search_term) = '$' || ticker) AS credited_posts,
        1 - credited_posts / count(*) AS missed_share
    FROM talk GROUP BY ticker"""

TICKER_DAILY_ACTIVITY = f"""
    WITH {_DAYS},
    calendar AS (
        SELECT ticker, unnest(generate_series(min(post_date), max(post_date), INTERVAL 1 DAY))::DATE AS post_date
        FROM days GROUP BY ticker)
    SELECT ticker, post_date, coalesce(d.posts, 0) AS posts, coalesce(authors, 0) AS authors,
        coalesce(bot_posts, 0) AS bot_posts, coalesce(likes, 0) AS likes,
        coalesce(sum(d.posts) OVER (PARTITION BY ticker ORDER BY post_date ROWS 6 PRECEDING), 0)::BIGINT AS posts_7d
    FROM calendar LEFT JOIN days d USING (ticker, post_date)"""

TICKER_VOLUME_SPIKES = f"""
    WITH {_DAYS}
    SELECT d.ticker, d.post_date, d.posts, coalesce(sum(p.posts), 0)::BIGINT AS prior_posts,
        7 * d.posts / sum(p.posts) AS lift, d.bot_posts, coalesce(sum(p.bot_posts), 0)::BIGINT AS prior_bot_posts
    FROM days d LEFT JOIN days p ON p.ticker = d.ticker AND d.post_date - p.post_date BETWEEN 1 AND 7
    GROUP BY d.ticker, d.post_date, d.posts, d.bot_posts HAVING d.posts >= 5 AND 7 * d.posts >= 3 * prior_posts"""

TOP_AUTHORS_PER_TICKER = f"""
    WITH {TICKER_MENTIONS_CTE}
    SELECT ticker, user_id, row_number() OVER (PARTITION BY ticker ORDER BY count(*) DESC, user_id)::INT AS author_rank,
        count(*) AS posts, count(*) / sum(count(*)) OVER (PARTITION BY ticker) AS post_share, cap_english
    FROM talk WHERE user_id IS NOT NULL GROUP BY ticker, user_id, cap_english QUALIFY author_rank <= 10"""

TOP_HASHTAGS_PER_TICKER = f"""
    WITH {TICKER_MENTIONS_CTE},
    tagged AS (SELECT ticker, user_id, unnest(list_distinct([lower(h) FOR h IN hashtags])) AS hashtag FROM talk)
    SELECT ticker, hashtag, row_number() OVER (PARTITION BY ticker ORDER BY count(*) DESC, hashtag)::INT AS tag_rank,
        count(*) AS posts, count(DISTINCT user_id) AS authors
    FROM tagged WHERE hashtag <> lower(ticker) GROUP BY ticker, hashtag QUALIFY tag_rank <= 5"""

CASHTAG_COOCCURRENCE = f"""
    WITH {TICKER_MENTIONS_CTE},
    named AS (SELECT tweet_id, ticker, author_class, count(*) OVER (PARTITION BY ticker) AS total FROM talk)
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS posts,
        count(*) FILTER (a.author_class = 'bot') AS bot_posts, a.total AS posts_a, b.total AS posts_b,
        count(*) / (a.total + b.total - count(*)) AS jaccard
    FROM named a JOIN named b ON a.tweet_id = b.tweet_id AND a.ticker < b.ticker
    GROUP BY a.ticker, b.ticker, a.total, b.total"""

UNLISTED_SYMBOLS = f"""
    WITH {TICKERS_CTE}, {MENTIONS_CTE}
    SELECT symbol, EXISTS (SELECT 1 FROM listing WHERE upper(asx_code) = symbol) AS in_listing, count(*) AS posts,
        count(DISTINCT user_id) AS authors, min(created_at) AS first_seen, max(created_at) AS last_seen
    FROM mentions WHERE symbol NOT IN (SELECT ticker FROM tickers) GROUP BY symbol"""

# Exact baselines used to validate the three approximate queries.
EXACT_TICKER_REACH = f"""
    WITH {MENTIONS_CTE},
    periods AS (
        SELECT symbol, user_id, unnest([date_trunc('week', created_at)::DATE::TEXT, 'all']) AS period
        FROM mentions WHERE user_id IS NOT NULL AND created_at IS NOT NULL)
    SELECT symbol, period, count(*) AS posts, count(DISTINCT user_id) AS authors FROM periods GROUP BY ALL"""

SORTED_FOLLOWER_COUNTS = f"""
    WITH {MENTIONS_CTE}
    SELECT symbol, author_class, list(followers_count ORDER BY followers_count) AS followers
    FROM mentions WHERE followers_count IS NOT NULL GROUP BY ALL"""

EXACT_HASHTAG_USES = """
    SELECT hashtag, count(*) AS uses
    FROM (SELECT unnest(list_distinct([lower(h.text) FOR h IN entities.hashtags])) AS hashtag FROM raw_posts)
    GROUP BY hashtag"""


def _prices_sql(condition: str = "true") -> str:
    return f"""{MENTIONS_CTE},
    valid AS (
        SELECT DISTINCT *, timezone('UTC', timezone('Australia/Sydney', trade_date + TIME '16:00')) AS closes
        FROM daily_prices WHERE close_price > 0 AND isfinite(close_price) AND {condition}),
    quotes AS (
        SELECT *, row_number() OVER days AS place, lag(closes) OVER days AS opens,
            close_price / lag(close_price) OVER days - 1 AS change,
            ln(1 + greatest(volume, 0)) - ln(1 + lag(greatest(volume, 0)) OVER days) AS swing,
            lead(close_price, 5) OVER days / close_price - 1 AS gain
        FROM valid WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)),
    sessions AS (
        SELECT ticker, trade_date, place, closes, change, swing, count(tweet_id) AS posts,
            count(*) FILTER (author_class = 'bot') AS bot_posts, count(*) FILTER (author_class = 'human') AS human_posts
        FROM quotes LEFT JOIN mentions ON symbol = ticker AND created_at > opens AND created_at <= closes
        WHERE place > 1 GROUP BY ALL)"""


def _pearson(metric: str) -> str:
    return f"CASE WHEN count(*) >= 3 AND min(n) < max(n) AND min({metric}) < max({metric}) THEN corr(n, {metric}) END"


def _abnormal_return(first: int, last: int) -> str:
    window_filter = f"FILTER (s.place - e.place BETWEEN {first} AND {last})"
    return f"CASE WHEN count(*) {window_filter} = {last - first + 1} THEN sum(s.change - alpha - beta * s.market) {window_filter} END"


TICKER_RETURNS_VS_BOT_TALK = f"""
    WITH {_prices_sql("volume >= 0")},
    talk AS (
        SELECT ticker, place, unnest(['bot', 'human']) AS author_class, unnest([bot_posts, human_posts]) AS n
        FROM sessions WHERE closes BETWEEN (SELECT min(created_at) FROM posts) AND (SELECT max(created_at) FROM posts))
    SELECT t.ticker, author_class, (s.place - t.place)::INT AS lag, count(*) AS sessions, sum(n)::BIGINT AS posts,
        {_pearson("change")} AS return_corr, {_pearson("swing")} AS volume_corr
    FROM talk t JOIN sessions s ON s.ticker = t.ticker AND abs(s.place - t.place) <= 1 GROUP BY ALL"""

SURGE_ABNORMAL_RETURNS = f"""
    WITH {_prices_sql()},
    rated AS (
        SELECT *, avg(change) OVER (PARTITION BY trade_date) AS market,
            sum(posts) OVER (PARTITION BY ticker ORDER BY place ROWS 5 PRECEDING) - posts AS earlier
        FROM sessions),
    fits AS (
        SELECT e.ticker, e.trade_date, e.posts, e.bot_posts, e.place,
            count(s.market) >= 30 AND min(s.market) < max(s.market) AS usable,
            regr_intercept(s.change, s.market) AS intercept, regr_slope(s.change, s.market) AS slope
        FROM rated e LEFT JOIN rated s ON s.ticker = e.ticker AND s.place - e.place BETWEEN -65 AND -6
        WHERE e.posts >= 5 AND e.posts > e.earlier GROUP BY ALL),
    events AS (SELECT *, if(usable, intercept, NULL) AS alpha, if(usable, slope, NULL) AS beta FROM fits)
    SELECT ticker, e.trade_date, e.posts, e.bot_posts, alpha, beta,
        {_abnormal_return(-5, -1)} AS car_before, {_abnormal_return(0, 0)} AS car_event, {_abnormal_return(1, 5)} AS car_after
    FROM events e JOIN rated s USING (ticker) GROUP BY ALL"""

AUTHOR_TIP_TRACK_RECORD = f"""
    WITH {_prices_sql()},
    rated AS (SELECT *, gain - avg(gain) OVER (PARTITION BY trade_date) AS excess FROM quotes),
    tips AS (
        SELECT DISTINCT user_id, cap_english, ticker, trade_date, gain, excess
        FROM rated JOIN mentions ON symbol = ticker AND created_at BETWEEN closes - INTERVAL 168 HOURS AND closes
        WHERE user_id IS NOT NULL AND (opens IS NULL OR created_at > opens))
    SELECT user_id, count(*) AS tips, count(DISTINCT ticker) AS tickers, count(gain) AS rated_tips,
        count(*) FILTER (gain > 0) AS rising_tips, avg(gain) AS mean_gain, avg(excess) AS mean_excess, cap_english
    FROM tips GROUP BY ALL"""

CASHTAG_DAILY_SENTIMENT = rf"""
    WITH {MENTIONS_CTE},
    worded AS (
        SELECT symbol, created_at::DATE AS post_date, author_class,
            flatten([
                regexp_extract_all(piece, '\pL+') FOR piece IN regexp_split_to_array(
                    lower(coalesce(tweet_text_short, '')), '[\x20\x09-\x0D]')
                IF NOT regexp_matches(piece, '^(\$|@|http)')]) AS words
        FROM mentions WHERE created_at IS NOT NULL),
    toned AS (
        SELECT *, sign(
            len([w FOR w IN words IF w IN ('buy', 'strong', 'solid', 'promising', 'better', 'breakout')])
            - len([w FOR w IN words IF w IN ('sell', 'sold', 'weak', 'shaky', 'worse', 'overdone')])) AS tone
        FROM worded)
    SELECT symbol, post_date, author_class, count(*) AS posts, count(*) FILTER (tone = 1) AS bullish,
        count(*) FILTER (tone = -1) AS bearish, ln((1 + bullish) / (1 + bearish)) AS bullishness,
        stddev_pop(nullif(tone, 0)) AS disagreement
    FROM toned GROUP BY symbol, post_date, author_class"""
