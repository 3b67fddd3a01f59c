"""DuckDB SQL equivalents of the live jobs, run against the recorded logs that their clients replay."""

from sharechatter.plans.common_sql import (
    RESPONSES_CTE,
    REGISTRY_CTE,
    SHARES_CTE,
    json_integer,
    json_lines,
    is_retweet_sql,
    settled,
)
from sharechatter.schemas import PAYLOAD, PROFILE

# Element schema of each entity array.
_ENTITY_FIELDS = {
    "hashtags": {"text": "string"},
    "symbols": {"text": "string"},
    "user_mentions": {"id": "bigint", "screen_name": "string"},
    "urls": {"expanded_url": "string"},
}
_JSON_KINDS = {
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "struct": "OBJECT",
    "array": "ARRAY",
}


def _has_type_mismatch(json_expr: str, path: str, kind: str) -> str:
    actual_type = f"coalesce(json_type({json_expr}, '{path}'), 'NULL')"
    if expected_type := _JSON_KINDS.get(kind.partition("<")[0]):
        return f"{actual_type} NOT IN ('NULL', '{expected_type}')"
    overflows = f"TRY_CAST({json_expr} ->> '{path}' AS {kind}) IS NULL"
    return f"({actual_type} <> 'NULL' AND ({actual_type} NOT IN ('BIGINT', 'UBIGINT') OR {overflows}))"


def _has_invalid_element(name: str) -> str:
    types_by_path = {
        "$": "struct",
        **{f"$.{field}": kind for field, kind in _ENTITY_FIELDS[name].items()},
    }
    has_mismatch = " OR ".join(
        _has_type_mismatch("e", path, kind) for path, kind in types_by_path.items()
    )
    return f"len([1 FOR e IN json_extract(j, '$.entities.{name}[*]') IF {has_mismatch}]) > 0"


_IS_MISTYPED = " OR ".join(
    [
        *(_has_type_mismatch("j", f"$.{name}", kind) for name, kind in PAYLOAD.items()),
        *(
            _has_type_mismatch("j", f"$.user.{name}", kind)
            for name, kind in PROFILE.items()
        ),
        *(
            _has_type_mismatch("j", f"$.entities.{name}", "array")
            for name in _ENTITY_FIELDS
        ),
        *map(_has_invalid_element, _ENTITY_FIELDS),
    ]
)

SALVAGE_SEARCH_ANSWERS = f"""
    WITH checked AS (
        SELECT line_id, j, {json_integer("$.id")} AS tweet_id, {json_integer("$.user.id")} AS user_id,
            CASE WHEN {_IS_MISTYPED} THEN 'mistyped' WHEN tweet_id IS NULL OR user_id IS NULL THEN 'incomplete'
            END AS fault
        FROM ({json_lines("post_lines")}) WHERE j IS NOT NULL),
    sound AS (
        SELECT line_id, tweet_id, user_id, {json_integer("$.retweet_count")} AS retweet_count,
            {is_retweet_sql("(j ->> '$.text')")} AS is_retweet
        FROM checked WHERE fault IS NULL),
    inserted AS (
        SELECT min(line_id) AS line_id FROM sound ANTI JOIN stored_posts USING (tweet_id)
        WHERE NOT is_retweet GROUP BY tweet_id)
    SELECT line_id, file_name AS search_term,
        CASE WHEN j IS NULL THEN 'malformed' WHEN fault IS NOT NULL THEN fault WHEN is_retweet THEN 'retweet'
            WHEN line_id IN (FROM inserted) THEN 'inserted' ELSE 'known' END AS outcome,
        sound.tweet_id, sound.user_id, retweet_count
    FROM post_lines LEFT JOIN checked USING (line_id) LEFT JOIN sound USING (line_id)"""

_SCORING_CALLS = f"""{RESPONSES_CTE}, {REGISTRY_CTE},
    played AS (
        SELECT *, error IS NOT DISTINCT FROM 'rate limit exceeded' AS is_refusal,
            count(*) FILTER (NOT is_refusal) OVER (PARTITION BY user_id ORDER BY date_updated_iso, response_id)
                AS answers_so_far
        FROM answers),
    calls AS (
        SELECT user_id, count(*) FILTER (answers_so_far = 0) AS refusals,
            min(response_id) FILTER (answers_so_far = 1 AND NOT is_refusal) AS response_id
        FROM played GROUP BY user_id)"""

SCORE_WITHIN_QUOTA = f"""
    WITH {_SCORING_CALLS}
    SELECT a.user_id,
        CASE WHEN r.error IS NOT NULL THEN 'suspended' WHEN r.id_str IS NOT NULL THEN 'scored' ELSE 'pending'
        END AS outcome,
        coalesce(refusals, 0)::INT AS refusals, c.response_id,
        {settled("id_str", "cap_english", "cap_universal", "date_updated_iso")}
    FROM registry a LEFT JOIN calls c ON c.user_id = a.user_id
        LEFT JOIN (FROM answers WHERE error IS NOT NULL OR id_str IS NOT NULL) r ON r.response_id = c.response_id
    WHERE a.id_str IS NULL"""

CATALOG_LIVE_SCORES = f"""
    WITH {_SCORING_CALLS}
    SELECT a.user_id, {settled("id_str", "cap_english", "cap_universal", "date_updated_iso")},
        if(a.id_str IS NULL, coalesce(refusals, 0), NULL)::INT AS refusals
    FROM registry a LEFT JOIN calls c ON c.user_id = a.user_id AND a.id_str IS NULL
        LEFT JOIN (FROM answers WHERE error IS NOT NULL OR id_str IS NOT NULL) r ON r.response_id = c.response_id"""

_SEARCH_CALLS = f"""{SHARES_CTE},
    logged AS (
        SELECT *, error IS NOT DISTINCT FROM 'api: rate limited' AS is_wait,
            count(*) FILTER (NOT is_wait) OVER (PARTITION BY round_no, term, search_id ORDER BY attempt_id) AS tries
        FROM (SELECT DISTINCT * FROM search_attempts) WHERE term IN (SELECT '$' || asx_code FROM shares)),
    played AS (
        SELECT * FROM logged
        QUALIFY attempt_id <= coalesce(
            min(attempt_id) FILTER (error IS NULL OR NOT starts_with(error, 'api:') OR tries = 10)
                OVER (PARTITION BY round_no, term, search_id),
            attempt_id)),
    posts AS (
        SELECT * FROM played JOIN search_results USING (attempt_id)
        WHERE error IS NULL AND id IS NOT NULL AND "user".id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY attempt_id, id ORDER BY result_id) = 1)"""

CATALOG_LIVE_ROUNDS = f"""
    WITH {_SEARCH_CALLS}
    SELECT id AS tweet_id, round_no, term AS search_term, "user".id AS user_id, text AS tweet_text_short, favorite_count
    FROM posts JOIN shares ON term = '$' || asx_code
    WHERE NOT {is_retweet_sql("text")} AND id NOT IN (SELECT tweet_id FROM stored_posts)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY round_no, term_pos, search_id) = 1"""

STREAM_LIVE_ROUNDS = f"""
    WITH {_SEARCH_CALLS},
    insertions AS (
        SELECT min(round_no) AS round_no FROM posts
        WHERE NOT {is_retweet_sql("text")} AND id NOT IN (SELECT tweet_id FROM stored_posts) GROUP BY id),
    rounds AS (
        SELECT round_no, count(DISTINCT (term, search_id)) AS searches,
            searches - count(*) FILTER (error IS NULL) AS failed_searches, count(*) FILTER (is_wait) AS waits,
            (SELECT count(*) FROM posts WHERE posts.round_no = played.round_no) AS found,
            (SELECT count(*) FROM insertions WHERE insertions.round_no = played.round_no) AS inserted
        FROM played GROUP BY round_no)
    SELECT *, ((SELECT count(*) FROM stored_posts) + sum(inserted) OVER (ORDER BY round_no))::BIGINT AS total_posts
    FROM rounds"""
