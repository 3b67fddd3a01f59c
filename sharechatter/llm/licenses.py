"""Detect license notices with an exact set-similarity join of text blocks and templates (Xiao et al., 2008).

A block matches a notice when it contains a given fraction of the notice's distinct words. Words are ordered by corpus
frequency, rarest first. A matching block must then share a word between its prefix and the notice's prefix (prefix
filter), contain enough words (length filter), and have enough words remaining after the first shared one (positional
filter). Containment is computed only for pairs that pass all three filters, and the filters never drop a true match.

Set similarity ignores word order, so false positives are possible: an Apache notice plus the German word "mit" contains
every word of "Licensed under the MIT License". A label therefore also requires the words to appear close together and
in the notice's order.

The texts are read once and never shuffled: only the positions of template words are retained. Everything runs in the
JVM.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    expr,
    from_json,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from sharechatter.llm.documents import drop_rows
from sharechatter.llm.license_texts import NOTICES, PHRASES
from sharechatter.scratch import stage

# The templates are broadcast, so their combined length is capped.
MAX_TEMPLATE_CHARS = 2_000_000

# Maximum number of words inserted at any one position in a notice, such as "4.0 International" before "License".
MAX_INSERTED_WORDS = 3

# Matches a run of ASCII letters, ASCII digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class LicenseScan:
    """Scan results: per-document summaries (``texts``), block ``matches``, and order-verified matches (``sightings``).

    All three join on ``key``. A match has the ``doc_id``, ``label`` and ``notice``, the block's ``first_word``, and the
    ``containment``: the fraction of the notice's words found in the block. ``sightings`` holds the matches that also
    reach the threshold in the notice's word order, each with its own ``first_word`` and ``last_word``. A block yields
    its most complete occurrence of a notice (the earliest on ties), and occurrences are deduplicated across blocks.
    """

    texts: DataFrame
    matches: DataFrame
    sightings: DataFrame

    def verdicts(self) -> DataFrame:
        """Return ``n_words``, phrase positions, labels and a ``score`` for every input row.

        ``n_base`` counts phrase occurrences; ``first_word`` and ``last_word`` are the start positions of the first and
        last one, or null. ``base_labels`` come from phrases, and ``labels`` also includes those from ``sightings``;
        both are sorted and comma-separated. The score is the highest containment, 1 if a phrase matches, and 0 if the
        row has no label.
        """
        agg_exprs = collect_set("label").alias("met"), F.max("containment").alias(
            "best"
        )
        notice_summary_df = self.sightings.groupBy("key").agg(*agg_exprs)
        return (
            self.texts.drop("hits")
            .join(notice_summary_df, "key", "left")
            .selectExpr(
                "key.doc_id",
                "n_words",
                "bigint(size(base)) AS n_base",
                "bigint(array_min(base.place)) AS first_word",
                "bigint(array_max(base.place)) AS last_word",
                "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
                "array_join(sort_array(array_union(base.label, coalesce(met, array()))), ',') AS labels",
                "if(size(base) > 0, 1D, coalesce(best, 0D)) AS score",
            )
        )

    def drop_labelled(self, docs: DataFrame, labels: Collection[str]) -> DataFrame:
        """Filter out rows of the scanned ``docs`` that have any of the ``labels``, preserving all columns.

        A text with several licenses is dropped if any of them is listed. Null and empty texts are kept.
        """
        phrase_labels_df = self.texts.select(
            "key", explode("base.label").alias("label")
        )
        excluded_df = phrase_labels_df.union(
            self.sightings.select("key", "label")
        ).filter(col("label").isin(*labels))
        return drop_rows(
            docs,
            _document_key(),
            excluded_df.select("key", lit(False).alias("kept")).distinct(),
        )


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, Iterable[str]] = NOTICES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
    block_words: int = 64,
) -> LicenseScan:
    """Search each full ``text`` for ``phrases`` and for blocks containing at least ``threshold`` of a notice's words.

    ``notices`` maps a label to its templates, and ``phrases`` maps a phrase to its label. Only A-Z are lowercased, and
    word positions are zero-based. Blocks are sliding windows of ``block_words`` words with a half-block stride, so line
    breaks are ignored and any half-block passage falls entirely within one block. The threshold is inclusive.

    Null text is treated as empty, and empty input produces an empty scan. Rows with null ids and duplicate rows each
    get a result; rows with the same id and text share their matches.
    """
    templates = [
        (label, notice) for label, texts in notices.items() for notice in texts
    ]
    search_texts = [*phrases, *(notice for _, notice in templates)]
    stride = block_words // 2
    if not 0 < threshold <= 1 or stride < 1 or block_words % 2:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a block an even number of words."
        )
    if not all(map(_words, search_texts)) or any(
        len(_words(notice)) > stride + 1 for _, notice in templates
    ):
        raise ValueError(
            "Every phrase and notice needs a word, and a notice must fit in half a block."
        )
    if sum(map(len, search_texts)) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates may hold {MAX_TEMPLATE_CHARS} characters together; scan for them in turns."
        )

    vocabulary = {word for search_text in search_texts for word in _words(search_text)}
    texts = stage(_summarise_texts(docs, vocabulary, phrases)).rows
    word_counts_df = (
        texts.select(explode("hits.word").alias("word")).groupBy("word").count()
    )
    word_counts = dict(word_counts_df.orderBy("word").take(len(vocabulary)))
    ranked_words = sorted(vocabulary, key=lambda word: (word_counts.get(word, 0), word))
    threshold_ratio = Fraction(threshold).limit_denominator(1_000_000)
    matches_df = stage(
        _join_blocks_to_notices(texts, templates, ranked_words, threshold_ratio, stride)
    ).rows
    return LicenseScan(
        texts,
        matches_df.drop("spots", "wording"),
        _find_longest_chains(matches_df, threshold_ratio),
    )


def find_license_texts(
    docs: DataFrame,
    licenses: Mapping[str, str],
    threshold: float = 0.9,
    block_words: int = 64,
) -> DataFrame:
    """Measure each document's coverage of full license texts of any length. ``licenses`` maps a label to its text.

    Each license is split into half-block passages that :func:`scan_licenses` matches independently, so shortened,
    reordered or interrupted copies are still detected. ``coverage``, the fraction of the license's distinct passages
    found, distinguishes a copy from a quotation or from a related license with the same disclaimer.

    Returns each ``doc_id`` and ``label`` with a matching passage. The matching blocks span ``first_word`` (inclusive)
    to ``end_word`` (exclusive). Null and empty texts never match; null ids and duplicate rows each get output rows.
    """
    passages = {
        label: _split_into_passages(text, max(block_words // 2, 1))
        for label, text in licenses.items()
    }
    scan = scan_licenses(docs, passages, {}, threshold, block_words)
    passage_counts = [
        {"label": label, "passages": len(label_passages)}
        for label, label_passages in passages.items()
    ]
    totals_df = _build_literal_table(
        docs.sparkSession, passage_counts, "label: string, passages: int"
    )
    matched_df = scan.matches.groupBy("key", "label").agg(
        count_distinct("notice").alias("found"),
        F.min("first_word").alias("first"),
        F.max("first_word").alias("last"),
    )
    return (
        matched_df.join(broadcast(totals_df), "label")
        .join(scan.texts.select("key", "n_words"), "key")
        .selectExpr(
            "key.doc_id",
            "label",
            "found / passages AS coverage",
            "first AS first_word",
            f"least(last + {block_words}, n_words) AS end_word",
        )
    )


def _split_into_passages(text: str, length: int) -> list[str]:
    """Split text into distinct passages of ``length`` words.

    The last passage overlaps the previous one, because a short remainder would match almost anywhere.
    """
    words = _words(text)
    starts = [*range(0, len(words) - length, length), max(len(words) - length, 0)]
    return list(
        dict.fromkeys(" ".join(words[start : start + length]) for start in starts)
    )


def _words(text: str) -> list[str]:
    return re.findall(
        _WORD_PATTERN, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _build_in_predicate(column: str, words: Collection[str]) -> str:
    """Build a SQL ``IN`` predicate, which Spark optimises to a hash set lookup for long lists.

    Words never contain quotes or backslashes, so no escaping is needed.
    """
    return (
        f"{column} IN ({', '.join(f"'{word}'" for word in sorted(words))})"
        if words
        else "false"
    )


def _document_key() -> Column:
    return struct("doc_id", xxhash64(coalesce("text", lit(""))).alias("text_hash"))


def _summarise_texts(
    docs: DataFrame, vocabulary: set[str], phrases: Mapping[str, str]
) -> DataFrame:
    """Compute each text's word count (``n_words``), vocabulary matches (``hits``) and phrase positions (``base``)."""
    key = _document_key().alias("key")
    text = coalesce("text", lit(""))
    # ``lower`` is much faster but also changes non-ASCII letters, so non-ASCII words fall back to ``translate``.
    translate_sql = f"translate(word, '{ascii_uppercase}', '{ascii_lowercase}')"
    lowercase_sql = f"transform(words, word -> if(octet_length(word) = length(word), lower(word), {translate_sql}))"
    hit_sql = f"(word, place) -> if({_build_in_predicate('word', vocabulary)}, struct(place, word), NULL)"
    scanned_df = docs.select(
        key, regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words")
    ).selectExpr(
        "key",
        "bigint(size(words)) AS n_words",
        f"array_compact(transform({lowercase_sql}, {hit_sql})) AS hits",
    )
    empty_array = array().cast("array<struct<place: int, label: string>>")
    return scanned_df.withColumn(
        "base",
        concat(empty_array, *map(_find_phrase_positions, phrases, phrases.values())),
    )


def _find_phrase_positions(phrase: str, label: str) -> Column:
    words = _words(phrase)
    conditions = [
        f"get(hits, at + {offset}).word = '{word}'" for offset, word in enumerate(words)
    ]
    conditions.append(
        f"get(hits, at + {len(words) - 1}).place = hit.place + {len(words) - 1}"
    )
    starts = expr(f"filter(hits, (hit, at) -> {' AND '.join(conditions)})")
    return transform(
        starts,
        lambda hit: struct(hit["place"].alias("place"), lit(label).alias("label")),
    )


def _join_blocks_to_notices(
    texts: DataFrame,
    templates: list[tuple[str, str]],
    ranked_words: list[str],
    threshold: Fraction,
    stride: int,
) -> DataFrame:
    """Run the set-similarity join. Sets are sorted arrays of word ranks, and only each notice's prefix is indexed."""
    spark = texts.sparkSession
    ranks = {word: rank for rank, word in enumerate(ranked_words)}
    rows, prefix_words = [], set()
    for label, notice in templates:
        tokens = [ranks[word] for word in _words(notice)]
        token_set = sorted(set(tokens))
        min_overlap = max(math.ceil(threshold * len(token_set)), 1)
        rows.append(
            {
                "label": label,
                "notice": notice,
                "wording": tokens,
                "wanted": token_set,
                "needed": min_overlap,
            }
        )
        prefix_words.update(
            ranked_words[rank] for rank in token_set[: len(token_set) - min_overlap + 1]
        )
    schema = "label: string, notice: string, wording: array<int>, wanted: array<int>, needed: int"
    notices = _build_literal_table(spark, rows, schema)
    prefix_sql = "posexplode(slice(wanted, 1, size(wanted) - needed + 1)) AS (at, rank)"
    index_df = notices.selectExpr(
        "number", "needed", "size(wanted) AS size", prefix_sql
    )
    ranks_df = _build_literal_table(
        spark, [{"word": word} for word in ranked_words], "word: string"
    ).toDF("rank", "word")

    prefiltered_df = texts.filter(
        f"exists(hits, hit -> {_build_in_predicate('hit.word', prefix_words)})"
    )
    hits_df = prefiltered_df.select("key", inline("hits")).join(
        broadcast(ranks_df), "word"
    )
    block_hits_df = hits_df.withColumn(
        "block", expr(f"explode(array(place div {stride} - 1, place div {stride}))")
    )
    positions = expr("sort_array(collect_set(struct(place, rank))) AS spots")
    block_ranks = sort_array(array_distinct("spots.rank"))
    blocks_df = (
        block_hits_df.filter("block >= 0")
        .groupBy("key", "block")
        .agg(positions)
        .withColumn("held", block_ranks)
    )

    probes_df = blocks_df.select("*", posexplode("held").alias("place", "rank")).join(
        broadcast(index_df), "rank"
    )
    candidates_df = probes_df.filter(
        "size(held) >= needed AND least(size(held) - place, size - at) >= needed"
    )
    pairs_df = candidates_df.join(broadcast(notices.drop("needed")), "number")
    overlap_df = pairs_df.withColumn("common", array_intersect("wanted", "held"))
    # A pair joins once per shared prefix word, so deduplicate by keeping the row for the rarest one.
    return overlap_df.filter(
        "size(common) >= needed AND array_min(common) = rank"
    ).selectExpr(
        "key",
        "key.doc_id",
        "label",
        "notice",
        f"block * {stride} AS first_word",
        "size(common) / size AS containment",
        "spots",
        "wording",
    )


def _find_longest_chains(matches_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Find each match's longest chain of words in the notice's order, keeping chains that reach ``threshold``.

    A link pairs a text position (``place``) with a notice position (``at``) that has the same word. Links are processed
    in text order; each extends the best preceding chain within ``MAX_INSERTED_WORDS``, or starts a new one.
    """
    to_link_sql = "(rank, at) -> if(rank = spot.rank, struct(spot.place AS place, at AS at), NULL)"
    links_sql = f"flatten(transform(spots, spot -> array_compact(transform(wording, {to_link_sql}))))"
    gap_sql = "(link.place - chain.place) - (link.at - chain.at)"
    can_extend_sql = f"chain -> chain.place < link.place AND chain.at < link.at AND {gap_sql} <= {MAX_INSERTED_WORDS}"
    format_chain = "named_struct('words', {}, 'start', {}, 'place', link.place, 'at', link.at)".format
    extended_sql = f"transform(filter(chains, {can_extend_sql}), chain -> {format_chain('chain.words + 1', 'chain.start')})"
    merge_sql = f"(chains, link) -> array_append(chains, array_max(array_append({extended_sql}, {format_chain(1, 'link.place')})))"
    chains_sql = f"aggregate({links_sql}, CAST(array() AS array<struct<words: int, start: int, place: int, at: int>>), {merge_sql})"
    sort_key_sql = "chain -> struct(size(wording) - chain.words AS lacks, chain.place AS last, chain.start AS first)"
    # Predicate pushdown would copy this expression into every filter on its result; the generator blocks that.
    best_df = matches_df.selectExpr(
        "*", f"inline(array(array_min(transform({chains_sql}, {sort_key_sql}))))"
    )
    verified_df = best_df.filter(
        f"(size(wording) - lacks) * {threshold.denominator}L >= size(wording) * {threshold.numerator}L"
    )
    span_cols = (
        col(bound).cast("long").alias(f"{bound}_word") for bound in ("first", "last")
    )
    return verified_df.groupBy("key", "doc_id", "label", "notice", *span_cols).agg(
        F.max("containment").alias("containment")
    )


def _build_literal_table(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    """Build a DataFrame from a single JSON literal in the query plan, with the row index in a leading ``number`` column."""
    parsed = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return (
        spark.range(1, numPartitions=1)
        .select(posexplode(parsed).alias("number", "row"))
        .select("number", "row.*")
    )
