"""DuckDB SQL equivalents of the scoring queries, run against the input tables."""

from sharechatter.plans.common_sql import (
    RESPONSES_CTE,
    EARLIEST_RESPONSES_CTE,
    HAS_MISSING_SCORE,
    REGISTRY_CTE,
    json_integer,
    json_lines,
    score_field_path,
    settled,
    to_utc,
    in_range,
)
from sharechatter.schemas import ACCOUNT_SCAN, SCORE_CATEGORIES, SCORE_COLUMNS


def _json_number(path: str) -> str:
    return f"CASE WHEN json_type(j, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> '{path}')::DOUBLE END"


def _sample_run_sql(run_no: int) -> str:
    return f"""
        draw_{run_no} AS (
            SELECT user_id, {run_no} AS run_no FROM pending_{run_no}
            QUALIFY row_number() OVER (ORDER BY md5('{run_no}:' || user_id)) <= (SELECT budget FROM budget)),
        pending_{run_no + 1} AS (
            SELECT user_id FROM pending_{run_no}
            EXCEPT SELECT user_id FROM draw_{run_no} JOIN earliest USING (user_id))"""


SAMPLE_PENDING_ACCOUNTS = """
    SELECT user_id, row_number() OVER (ORDER BY md5('42:' || user_id), user_id)::INT AS draw_rank
    FROM accounts WHERE id_str IS NULL QUALIFY draw_rank <= 50000"""

SCORE_ACCOUNTS_RUN = f"""
    WITH {REGISTRY_CTE}, {EARLIEST_RESPONSES_CTE}, drawn AS ({SAMPLE_PENDING_ACCOUNTS})
    SELECT a.user_id, {settled(*ACCOUNT_SCAN)}, a.botolite_bs
    FROM registry a LEFT JOIN (FROM earliest SEMI JOIN drawn USING (user_id)) r ON r.user_id = a.user_id"""

SCORE_ACCOUNTS_RESUME = f"""
    WITH {REGISTRY_CTE}, {EARLIEST_RESPONSES_CTE},
    pending_1 AS (SELECT user_id FROM accounts WHERE id_str IS NULL),
    budget AS (SELECT least(ceil(count(*) / 4), 50000) AS budget FROM pending_1),
    {_sample_run_sql(1)}, {_sample_run_sql(2)}, {_sample_run_sql(3)},
    draws AS (
        SELECT user_id, count(*) AS times, min(run_no) AS first_run
        FROM (FROM draw_1 UNION ALL FROM draw_2 UNION ALL FROM draw_3) GROUP BY ALL)
    SELECT a.user_id, {settled("id_str", "cap_english", "cap_universal", "date_updated_iso")},
        coalesce(d.times, 0)::INT AS times_drawn, if(r.response_id IS NULL, NULL, d.first_run) AS finished_in_run
    FROM registry a LEFT JOIN draws d ON d.user_id = a.user_id LEFT JOIN earliest r ON r.user_id = d.user_id"""

# Responses from the replay scorer. The call timestamp is omitted because it varies between runs.
RECORDED_ANSWERS = f"""
    WITH {RESPONSES_CTE},
    recorded AS (
        SELECT * FROM answers
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY date_updated_iso, response_id) = 1)
    SELECT a.user_id, if(r.response_id IS NULL, 'no answer', r.error) AS error,
        s.id_str, s.cap_english, s.cap_universal, s.raw_eng_overall
    FROM accounts a
    LEFT JOIN recorded r ON r.user_id = a.user_id
    LEFT JOIN recorded s ON s.user_id = a.user_id AND s.error IS NULL
    WHERE a.id_str IS NULL"""

REFRESH_ACCOUNT_SCORES = f"""
    WITH {REGISTRY_CTE}, {RESPONSES_CTE},
    latest AS (
        SELECT * FROM answers WHERE error IS NULL AND id_str IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY date_updated_iso DESC, response_id DESC) = 1)
    SELECT a.user_id,
        CASE WHEN r.response_id IS NULL THEN 'kept' WHEN a.id_str IS NULL THEN 'scored'
            WHEN a.id_str = 'suspended' THEN 'restored' ELSE 'rescored' END AS action,
        {settled("id_str", "date_updated_iso", "cap_english", "cap_universal")}, a.cap_english AS previous_cap_english
    FROM registry a
    LEFT JOIN latest r ON r.user_id = a.user_id AND coalesce(a.date_updated_iso < r.date_updated_iso, true)"""

_SCORE_LINES = f"""
    decoded AS (
        SELECT line_id, line, j, {json_integer("$.user_id")} AS user_id,
            CASE WHEN regexp_matches(j ->> '$.requested_at', 'T.*(Z|[+-]\\d\\d(:?\\d\\d)?)$')
                THEN {to_utc("TRY_CAST(j ->> '$.requested_at' AS TIMESTAMPTZ)")} END AS requested_at,
            j ->> '$.error' AS error, j ->> '$.result.user.user_data.id_str' AS id_str,
            j ->> '$.result.user.user_data.screen_name' AS screen_name,
            j ->> '$.result.user.majority_lang' AS majority_lang,
            {", ".join(f"{_json_number(f'$.result.{score_field_path(name)}')} AS {name}" for name in SCORE_COLUMNS)}
        FROM ({json_lines("score_lines")}))"""

READ_SCORE_LINES = f"""
    WITH {_SCORE_LINES}
    SELECT CASE WHEN error IS NOT NULL THEN 'error' WHEN id_str IS NOT NULL THEN 'scored' ELSE 'empty' END AS status,
        user_id, requested_at, error, id_str, cap_english, raw_universal_overall
    FROM decoded WHERE user_id IS NOT NULL AND requested_at IS NOT NULL
    UNION ALL BY NAME
    SELECT if(j IS NULL, 'malformed', 'incomplete') AS status, line AS bad_line
    FROM decoded WHERE user_id IS NULL OR requested_at IS NULL"""

BACKFILL_SCORE_ARCHIVE = f"""
    WITH {REGISTRY_CTE}, {_SCORE_LINES},
    earliest AS (
        SELECT *, line_id AS response_id, requested_at AS date_updated_iso,
            floor(epoch(requested_at))::BIGINT AS date_updated_unix
        FROM decoded WHERE requested_at IS NOT NULL AND (error IS NOT NULL OR id_str IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY requested_at, line_id) = 1)
    SELECT a.user_id, {settled(*ACCOUNT_SCAN)}, a.botolite_bs
    FROM registry a LEFT JOIN earliest r ON r.user_id = a.user_id AND a.id_str IS NULL"""

FLATTEN_SCORE_RESPONSES = f"WITH {RESPONSES_CTE} SELECT * FROM answers"

PENDING_SCAN_PRIORITIES = """
    WITH pending AS (
        SELECT user_id, count(tweet_id) AS posts FROM accounts LEFT JOIN stored_posts USING (user_id)
        WHERE id_str IS NULL GROUP BY user_id)
    SELECT user_id, posts, rank() OVER from_top AS priority, count(*) OVER from_top AS scans_needed,
        sum(posts) OVER from_top / nullif(sum(posts) OVER (), 0) AS posts_covered
    FROM pending WINDOW from_top AS (ORDER BY posts DESC)"""

GUARD_SCORE_REQUESTS = """
    SELECT r.user_id, count(DISTINCT response_id) AS requests, a.id_str,
        CASE WHEN a.user_id IS NULL THEN 'unknown' WHEN a.id_str IS NULL THEN 'pending'
            WHEN a.id_str = 'suspended' THEN 'suspended' ELSE 'scored' END AS status,
        a.user_id IS NOT NULL AND a.id_str IS NULL AS should_score
    FROM score_responses r LEFT JOIN accounts a ON a.user_id = r.user_id GROUP BY ALL"""

SCAN_COVERAGE = f"""
    SELECT count(*) AS total, count(id_str) AS scanned, count(*) - count(id_str) AS pending,
        count(*) FILTER (id_str = 'suspended') AS suspended, count(*) FILTER (id_str <> 'suspended') AS scored,
        count(*) FILTER (id_str <> 'suspended' AND {HAS_MISSING_SCORE}) AS incomplete,
        count(id_str) / nullif(count(*), 0) AS scanned_share,
        ceil((count(*) - count(id_str)) / 50000)::BIGINT AS runs_left
    FROM accounts"""

SCORE_HISTOGRAMS = f"""
    WITH scores AS (UNPIVOT accounts ON {", ".join(SCORE_COLUMNS)} INTO NAME score_name VALUE score),
    scaled AS (SELECT score_name, score * if(starts_with(score_name, 'display'), 2, 10) AS tenths FROM scores),
    placed AS (
        SELECT score_name, least(floor(tenths), 9) AS bucket, 1 AS one FROM scaled WHERE {in_range("tenths", 0, 10)}),
    grid AS (SELECT score_name, unnest(range(10))::INT AS bucket FROM unnest({list(SCORE_COLUMNS)}) names(score_name)),
    counted AS (
        SELECT grid.*, count(one) AS account_count FROM grid LEFT JOIN placed USING (score_name, bucket) GROUP BY ALL)
    SELECT *, sum(account_count) OVER (PARTITION BY score_name ORDER BY bucket DESC)
        / nullif(sum(account_count) OVER (PARTITION BY score_name), 0) AS share_at_or_above
    FROM counted"""

_SCORE_PAIRS = " UNION ALL ".join(
    f"SELECT majority_lang, '{category}' AS category, raw_eng_{category} AS e, raw_universal_{category} AS u FROM accounts"
    for category in SCORE_CATEGORIES
)

SCORE_MODEL_AGREEMENT = f"""
    SELECT coalesce(majority_lang, 'und') AS account_lang, category, count(*) AS account_count,
        avg(e) AS mean_english, avg(u) AS mean_universal, avg(abs(e - u)) AS mean_abs_gap,
        if(count(DISTINCT e) > 1 AND count(DISTINCT u) > 1, corr(e, u), NULL) AS correlation,
        count(*) FILTER ((e >= 0.5) <> (u >= 0.5)) AS disagreements
    FROM ({_SCORE_PAIRS}) WHERE {in_range("e", 0, 1)} AND {in_range("u", 0, 1)} GROUP BY ALL"""

SUSPENSION_CAUSES = f"""
    WITH {RESPONSES_CTE},
    failures AS (
        SELECT lower(trim(error, ' ')) AS cause, user_id, EXISTS (
            SELECT 1 FROM answers s
            WHERE s.user_id = f.user_id AND s.error IS NULL AND s.id_str IS NOT NULL
                AND s.date_updated_iso > f.date_updated_iso) AS recovered
        FROM answers f WHERE error IS NOT NULL)
    SELECT cause, count(*) AS failures, count(DISTINCT user_id) AS failed_accounts,
        count(DISTINCT user_id) FILTER (recovered) AS recovered_accounts,
        recovered_accounts / failed_accounts AS recovered_share
    FROM failures GROUP BY cause"""
