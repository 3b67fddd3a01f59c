"""Brute-force DuckDB reference implementations of selected predefined queries, used to verify results in tests."""

from sharechatter.llm.license_texts import NOTICES, PHRASES

SUBSTRING_DEDUP = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead AS width
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
judged AS (
    SELECT *, width = 20 AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeats FROM windows
),
marked AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

JACCARD_JOIN = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5 OR place = 1
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.size + b.size - shared)
),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, size AS n_shingles, min(target) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

EXACT_DEDUP = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY bare ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size, doc_id = keep_id AS kept, sha256(bare) AS text_sha256
FROM texts
"""

_LICENSE_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

_TEMPLATES = ", ".join(
    [f"('{label}', '{phrase}', true)" for phrase, label in PHRASES.items()]
    + [
        f"('{label}', '{notice}', false)"
        for label, notices in NOTICES.items()
        for notice in notices
    ]
)

LICENSE_LABELS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_LICENSE_WORDS} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts),
templates AS (SELECT *, {_LICENSE_WORDS} AS wording FROM (VALUES {_TEMPLATES}) listed(label, text, is_phrase)),
wanted AS (SELECT *, unnest(wording) AS word, generate_subscripts(wording, 1) - 1 AS step FROM templates),
base AS (
    SELECT doc_id, label, place - step AS start FROM words JOIN wanted USING (word) WHERE is_phrase
    GROUP BY doc_id, label, wording, start HAVING count(*) = len(wording)
),
links AS (
    SELECT *, unnest(range(greatest(place // 32 - 1, 0), place // 32 + 1)) AS block
    FROM words JOIN wanted USING (word) WHERE NOT is_phrase
),
matches AS (
    SELECT doc_id, block, text, label, wording, count(DISTINCT word) / len(list_distinct(wording)) AS containment
    FROM links GROUP BY doc_id, block, text, label, wording
    HAVING 10 * count(DISTINCT word) >= 9 * len(list_distinct(wording))
),
matched AS (FROM links SEMI JOIN matches USING (doc_id, block, text)),
chains(doc_id, block, text, place, step, chained) AS (
    SELECT doc_id, block, text, place, step, 1 FROM matched
    UNION
    SELECT doc_id, block, text, b.place, b.step, chained + 1 FROM chains a JOIN matched b USING (doc_id, block, text)
    WHERE b.place > a.place AND b.step > a.step AND (b.place - a.place) - (b.step - a.step) <= 3
),
found AS (
    SELECT doc_id, label, start, 1.0::DOUBLE AS containment FROM base
    UNION ALL
    SELECT doc_id, label, NULL, containment FROM matches JOIN chains USING (doc_id, block, text)
    WHERE 10 * chained >= 9 * len(wording)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(start) AS n_base, min(start) AS first_word,
       max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label) FILTER (start IS NOT NULL), '') AS base_labels,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS labels, coalesce(max(containment), 0) AS score
FROM texts LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""
