"""Search delivered payloads for all terms at once by joining on each post's tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    desc_nulls_last,
    explode_outer,
    min_by,
    transform,
    upper,
)

from sharechatter.functions import tags
from sharechatter.functions.text import is_retweet
from sharechatter.functions.times import parse_created_at
from sharechatter.operators.joins import is_under_broadcast_row_limit, join_dimension
from sharechatter.operators.posts import (
    drop_retweets,
    filter_language,
    flatten_posts,
    drop_missing_ids,
)
from sharechatter.operators.ranking import (
    deduplicate_by_key,
    first_per_key,
    top_per_key,
)

# The maximum number of posts returned by one search request.
SEARCH_CAP = 300

# Maps each kind of term to two functions: one extracts tags from the entities, the other formats a tag as a term.
_TERM_KINDS = {
    "cashtags": (tags.cashtag_texts, tags.cashtag_term),
    "hashtags": (tags.hashtag_texts, tags.hashtag_term),
}


def filter_searchable(deliveries: DataFrame, lang: str | None) -> DataFrame:
    """Keep payloads that have a post id and an author id and, if ``lang`` is set, are in that language."""
    return drop_missing_ids(filter_language(deliveries, lang))


def match_terms(
    payloads: DataFrame,
    terms: DataFrame,
    kinds: Sequence[str] = ("cashtags",),
    keep_unmatched: bool = False,
) -> DataFrame:
    """Return one row per payload and term that matches one of its tags, ignoring case.

    Adds ``term``, ``term_pos`` and ``term_key``, the uppercase term. Duplicate terms would match the same
    posts, so only the first occurrence is used. With ``keep_unmatched``, each unmatched tag and each payload
    without tags also produces one row with a null ``term``.
    """
    unique_terms = terms.groupBy(upper("term").alias("term_key")).agg(
        F.min("term_pos").alias("term_pos"), min_by("term", "term_pos").alias("term")
    )
    term_keys = concat(*(_term_keys(kind) for kind in kinds))
    explode, how = (explode_outer, "left") if keep_unmatched else (F.explode, "inner")
    exploded = payloads.withColumn("term_key", explode(term_keys))
    return join_dimension(exploded, unique_terms, ["term_key"], how, spread_by=["id"])


def deduplicate_hits(matches: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Deduplicate matches by ``group_cols``, term and post, keeping the first matching delivery.

    Only the columns needed to rank and filter posts are selected, so full payloads are not shuffled.
    """
    projected = matches.select(
        *group_cols,
        "term_pos",
        "term",
        "arrival_id",
        col("id").alias("tweet_id"),
        parse_created_at(col("created_at")).alias("created_at"),
        is_retweet("text").alias("is_retweet"),
    )
    return projected.groupBy(*group_cols, "term_pos", "term", "tweet_id").agg(
        F.min("arrival_id").alias("arrival_id"),
        min_by("created_at", "arrival_id").alias("created_at"),
        min_by("is_retweet", "arrival_id").alias("is_retweet"),
    )


def latest_hits_per_term(
    hits: DataFrame, cap: int = SEARCH_CAP, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Emulate one request per term: return its latest ``cap`` hits, including retweets, with a ``recency_rank``."""
    newest_first = [desc_nulls_last("created_at"), desc("tweet_id")]
    return top_per_key(
        hits, [*group_cols, "term_pos"], newest_first, cap, "recency_rank"
    )


def get_capped_hits(
    payloads: DataFrame,
    terms: DataFrame,
    cap: int | None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the latest ``cap`` hits per term and ``group_cols``, or all hits if ``cap`` is ``None``."""
    hits = deduplicate_hits(match_terms(payloads, terms), group_cols)
    return hits if cap is None else latest_hits_per_term(hits, cap, group_cols)


def first_hit_per_post(hits: DataFrame, order_cols: Sequence[str] = ()) -> DataFrame:
    """Return the first hit for each original post, ordered by ``order_cols`` and then term position."""
    return first_per_key(
        hits.filter("NOT is_retweet"), ["tweet_id"], [*order_cols, "term_pos"]
    )


def tag_search_term(hits: DataFrame) -> DataFrame:
    """Rename ``term`` to ``search_term``, the term that the post is attributed to."""
    return hits.withColumnRenamed("term", "search_term")


def build_posts_from_hits(
    payloads: DataFrame, terms: DataFrame, hits: DataFrame, max_hits: int
) -> DataFrame:
    """Build full post rows by joining hits to their source deliveries. ``max_hits`` is an upper bound on the hit count.

    A small set of hits is broadcast, so only their payloads are shuffled. Otherwise, original posts that match a term
    are shuffled once, which both deduplicates them and partitions them for the join.
    """
    hit_keys = tag_search_term(hits).select("arrival_id", "search_term")
    if is_under_broadcast_row_limit(max_hits):
        hit_payloads = deduplicate_by_key(
            payloads.join(broadcast(hit_keys), "arrival_id"), "arrival_id"
        )
    else:
        matches = match_terms(drop_retweets(payloads, "text"), terms)
        hit_payloads = deduplicate_by_key(matches, "arrival_id").join(
            hit_keys, "arrival_id"
        )
    return flatten_posts(hit_payloads, keep=["search_term"])


def first_originals(
    matches: DataFrame, order: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Build one row per original post from its first match by ``order`` and term position, without a cap."""
    originals = tag_search_term(drop_retweets(matches, "text"))
    first_matches = first_per_key(originals, ["id"], [*order, "term_pos"])
    return flatten_posts(first_matches, keep=[*keep, "search_term"])


def _term_keys(kind: str) -> Column:
    extract_tags, to_term = _TERM_KINDS[kind]
    keys = transform(extract_tags(col("entities")), lambda tag: to_term(upper(tag)))
    return coalesce(array_distinct(keys), array())
