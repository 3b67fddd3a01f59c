"""Allow or block URLs using a curated list first, then association rules mined from labelled URLs.

Each URL is a basket of the words in its host, path and query. Spark's FP-growth finds the frequent itemsets, and
those that predict "block" with high confidence become rules. An inverted index keys each rule by its rarest item, so
a URL is compared with only a few candidate rules.

FP-growth enumerates all 2^n subsets of an n-word URL template, so baskets are first reduced losslessly: words that
always co-occur are merged into one item, and items that cannot be part of a longer rule are dropped. If wide baskets
are still frequent, the same rules are mined level-wise instead, which allows patterns to be pruned early.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    least,
    left,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
)

from sharechatter.operators.joins import is_small, lookup_join, tiled_join
from sharechatter.scratch import StagedResult, stage

# Captures the host, path and query of a URL.
_PARTS = "://([^/?#]*)([^?#]*)([^#]*)"

# Maximum basket size for FP-growth. Wider baskets are accepted as long as they are too few to be frequent.
WIDEST_BASKET = 16

# Class label item added to the basket of each blocked URL.
_BLOCKED = "verdict:block"

_REPEATS_PER_ROW = 1_000


@dataclass(frozen=True)
class MinedRules:
    """Blocking ``rules``, each with its ``items``, its ``rarest`` item, its ``support`` and its ``confidence``.

    An item is an equivalence class of tokens that occur in exactly the same labelled URLs, represented by its
    smallest token. ``twins`` maps each ``token`` to its ``item``; any token in the class matches the item.
    """

    rules: DataFrame
    twins: StagedResult

    def fitting(self, urls: DataFrame) -> DataFrame:
        """Join rows, which must be distinct, to every rule matching their ``url``, adding the matched ``tokens``."""
        tokens_df = urls.withColumn("token", explode(url_tokens("url")))
        items_df = lookup_join(
            tokens_df, self.twins.rows, ["token"], table_rows=self.twins.count
        )
        baskets_df = items_df.groupBy(*urls.columns).agg(
            collect_list(struct("item", "token")).alias("known")
        )
        matches_df = _join_matching_rules(
            baskets_df.withColumn("held", array_distinct("known.item")), self.rules
        )
        matched_tokens_expr = "sort_array(transform(items, item -> array_min(filter(known, one -> one.item = item)).token)) AS tokens"
        return matches_df.selectExpr(
            *urls.columns, *self.rules.columns, matched_tokens_expr
        )

    def confirmed(
        self, holdout_df: DataFrame, min_confidence: float = 0.9, min_count: int = 5
    ) -> MinedRules:
        """Return the rules that also meet the thresholds on a labelled holdout set, filtering out spurious ones."""
        rule_counts_df = (
            self.fitting(_count_verdicts_per_url(holdout_df))
            .groupBy(*self.rules.columns)
            .agg(*_count_aggregates())
        )
        validated_df = rule_counts_df.filter(
            (col("blocked") >= min_count) & (_confidence() >= min_confidence)
        )
        return replace(self, rules=stage(validated_df.select(*self.rules.columns)).rows)


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if absent."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if absent."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column | str) -> Column:
    """Return a URL's distinct lower-case words, as ``host:word`` or, for the path and query, ``path:word``."""

    def tokenize(text: Column, prefix: str) -> Column:
        words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    path_and_query = concat(_extract_url_part(url, 2), _extract_url_part(url, 3))
    return array_distinct(
        concat(
            tokenize(_extract_url_part(url, 1), "host"),
            tokenize(path_and_query, "path"),
        )
    )


def filter_urls(
    pages_df: DataFrame, listed_df: DataFrame, mined_rules: MinedRules
) -> DataFrame:
    """Return each row's ``page_id``, the ``host`` and ``path`` of its ``url``, the listed ``rule`` and the ``verdict``.

    Verdicts from :func:`apply_listed_rules` take precedence. Any other URL is blocked if it matches a rule from
    :func:`mine_rules`, and allowed otherwise; ``mined_rule`` and ``confidence`` show the highest-confidence match. A
    null or malformed URL has an empty host and path and is allowed. Null ids and duplicate rows are preserved.
    """
    urls_df = pages_df.select("page_id", coalesce("url", lit("")).alias("url"))
    unlisted_df = urls_df.select("url").distinct().join(listed_df, "url", "left_anti")
    best_match_df = (
        mined_rules.fitting(unlisted_df)
        .groupBy("url")
        .agg(expr("max(struct(confidence, support, tokens)) AS best"))
    )
    blocked_df = best_match_df.selectExpr(
        "url",
        "'block' AS verdict",
        "array_join(best.tokens, ' ') AS mined_rule",
        "best.confidence",
    )
    verdicts_df = listed_df.select("url", "rule", "verdict").unionByName(
        blocked_df, allowMissingColumns=True
    )
    return lookup_join(urls_df, verdicts_df, ["url"], "left").select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        "rule",
        coalesce("verdict", lit("allow")).alias("verdict"),
        "mined_rule",
        "confidence",
    )


def apply_listed_rules(pages_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``url``, ``rule`` and ``verdict`` for each distinct URL that matches one of the ``rules``.

    A rule has a ``host``, a ``path`` and a ``verdict`` (``allow`` or ``block``); rules with a null field are ignored.
    It matches URLs on its host or any subdomain whose path starts with the rule's path. The longest rule takes
    precedence, then the longer host, then ``block``. The join key is the full host and path, so this scales to
    millions of rules, even for a single host.
    """
    normalized_df = rules.select(
        translate("host", ascii_uppercase, ascii_lowercase).alias("host"),
        "path",
        "verdict",
    )
    deduplicated_df = (
        normalized_df.dropna()
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
    )
    staged_rules = stage(deduplicated_df, depth=F.max(size(split("host", r"\."))))
    path_lengths_df = staged_rules.rows.groupBy("host").agg(
        collect_set(F.length("path")).alias("lengths")
    )

    urls = (
        pages_df.select("url")
        .dropna()
        .distinct()
        .withColumn("labels", split(url_host("url"), r"\."))
    )
    depths = sequence(
        lit(1), least(size("labels"), lit(staged_rules.metrics["depth"] or 1))
    )
    host_suffixes = transform(
        depths, lambda depth: array_join(F.slice("labels", -depth, depth), ".")
    )
    host_matches_df = lookup_join(
        urls.select("url", explode(host_suffixes).alias("host")),
        path_lengths_df,
        ["host"],
        table_rows=staged_rules.count,
    )
    path_prefixes = transform("lengths", lambda length: left(url_path("url"), length))
    candidates_df = host_matches_df.select(
        "url", "host", explode(path_prefixes).alias("path")
    )
    matches_df = lookup_join(
        candidates_df,
        staged_rules.rows,
        ["host", "path"],
        table_rows=staged_rules.count,
    )
    precedence = expr(
        "struct(length(host || path), length(host), host || path AS rule, verdict)"
    )
    return (
        matches_df.groupBy("url")
        .agg(F.max(precedence).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def mine_rules(
    labelled_df: DataFrame,
    min_support: float = 0.001,
    min_confidence: float = 0.9,
    min_count: int = 5,
) -> MinedRules:
    """Mine blocking rules from rows of ``url`` and ``verdict``.

    The blocked rows that a rule matches must number at least ``min_count``, and make up at least ``min_support`` of
    all labelled rows and ``min_confidence`` of the rows it matches. Supersets of other rules are dropped; all
    remaining rules are returned, with no limit on rule or URL length.

    Rows with a null verdict are ignored, and duplicate rows each count. If no URL is blocked, there are no rules.
    """
    urls = stage(
        _count_verdicts_per_url(labelled_df),
        seen=F.sum("seen"),
        allowed=expr("sum(seen - blocked)"),
    )
    total_count = urls.metrics["seen"] or 0
    allowed_count = urls.metrics["allowed"] or 0
    needed = max(min_count, math.ceil(min_support * total_count), 1)

    # Merge tokens that occur in exactly the same URLs into one item, comparing URL sets by a 128-bit fingerprint.
    occurrences_df = urls.rows.withColumn("token", explode(url_tokens("url")))
    fingerprint = expr(
        "array(bit_xor(xxhash64(0, url)), bit_xor(xxhash64(1, url))) AS fingerprint"
    )
    token_counts_df = occurrences_df.groupBy("token").agg(
        *_count_aggregates(), fingerprint
    )
    frequent_tokens = stage(
        token_counts_df.filter(col("blocked") >= needed), urls.count
    )
    equivalence_keys = ["fingerprint", "blocked", "seen"]
    frequent_items = stage(
        frequent_tokens.rows.groupBy(*equivalence_keys).agg(
            F.min("token").alias("token")
        ),
        frequent_tokens.count,
    )

    # Items that are already rules, or that occur in every allowed URL, cannot be part of a longer minimal rule.
    is_rule = _confidence() >= min_confidence
    candidate_items_df = frequent_items.rows.filter(
        ~is_rule & (col("seen") - col("blocked") < allowed_count)
    )
    url_items_df = lookup_join(
        occurrences_df,
        candidate_items_df.selectExpr("token", "seen AS holders"),
        ["token"],
        table_rows=frequent_items.count,
    )
    items_rarest_first = sort_array(collect_list(struct("holders", "token")))[
        "token"
    ].alias("rest")
    url_baskets_df = (
        url_items_df.groupBy("url", "blocked", "seen")
        .agg(items_rarest_first)
        .filter("size(rest) > 1")
    )
    wide_basket_count = expr(
        f"coalesce(sum(if(size(rest) > {WIDEST_BASKET}, seen, 0)), 0)"
    )
    baskets = stage(
        url_baskets_df.groupBy("rest").agg(*_count_aggregates()),
        urls.count,
        seen=F.sum("seen"),
        in_wide=wide_basket_count,
    )

    rule_dfs = [
        frequent_items.rows.filter(is_rule).selectExpr(
            "array(token) AS items", "blocked", "seen"
        )
    ]
    if baskets.metrics["in_wide"] >= needed:
        rule_dfs += _rules_by_length(
            baskets.rows, frequent_items, needed, min_confidence
        )
    elif (baskets.metrics["seen"] or 0) >= needed:
        rule_dfs += _minimal_patterns(
            _mine_frequent_patterns(baskets.rows, needed).filter(
                is_rule & (col("blocked") >= needed)
            )
        )

    rule_items_df = reduce(DataFrame.unionByName, rule_dfs).withColumn(
        "token", explode("items")
    )
    item_counts_df = frequent_items.rows.selectExpr("token", "seen AS holders")
    rule_item_counts_df = lookup_join(
        rule_items_df, item_counts_df, ["token"], table_rows=frequent_items.count
    )
    indexed_rules_df = rule_item_counts_df.groupBy("items", "blocked", "seen").agg(
        expr("min(struct(holders, token)).token AS rarest")
    )
    metric_cols = (col("blocked") / total_count).alias("support"), _confidence().alias(
        "confidence"
    )
    rules = stage(
        indexed_rules_df.select(
            sort_array("items").alias("items"), "rarest", *metric_cols
        )
    ).rows
    used_items_df = frequent_items.rows.join(
        rules.selectExpr("explode(items) AS token"), "token", "left_semi"
    )
    token_to_item_df = frequent_tokens.rows.join(
        used_items_df.withColumnRenamed("token", "item"), equivalence_keys
    ).select("token", "item")
    return MinedRules(rules, stage(token_to_item_df, frequent_tokens.count))


def _count_verdicts_per_url(labelled_df: DataFrame) -> DataFrame:
    grouped = labelled_df.filter("verdict IS NOT NULL").groupBy("url")
    return grouped.agg(
        count_if(col("verdict") == "block").alias("blocked"), count("*").alias("seen")
    )


def _mine_frequent_patterns(baskets_df: DataFrame, needed: int) -> DataFrame:
    """Run FP-growth and return the patterns with two or more ``items``.

    The verdict is added as an item, so a single run counts both ``blocked`` and ``seen``. FP-growth does not support
    weights, so each basket is replicated, in batches that spread very common baskets across tasks to avoid skew.
    """
    num_partitions = baskets_df.sparkSession.sparkContext.defaultParallelism
    stack_expr = f"stack(2, array_append(rest, '{_BLOCKED}'), blocked, rest, seen - blocked) AS (items, times)"
    batches_df = (
        baskets_df.selectExpr(stack_expr)
        .filter("times > 0")
        .selectExpr(
            "items", f"explode(sequence(times, 1, -{_REPEATS_PER_ROW})) AS left"
        )
    )
    replicate_expr = (
        f"explode(array_repeat(items, int(least(left, {_REPEATS_PER_ROW})))) AS items"
    )
    transactions = stage(
        batches_df.repartition(num_partitions).selectExpr(replicate_expr)
    )
    model = FPGrowth(
        minSupport=(needed - 0.5) / transactions.count, numPartitions=num_partitions
    ).fit(transactions.rows)
    itemsets_df = model.freqItemsets.selectExpr(
        f"sort_array(array_remove(items, '{_BLOCKED}')) AS items",
        f"if(array_contains(items, '{_BLOCKED}'), freq, 0) AS blocked",
        "freq AS seen",
    )
    count_aggs = (F.max(name).alias(name) for name in ("blocked", "seen"))
    return itemsets_df.filter("size(items) > 1").groupBy("items").agg(*count_aggs)


def _minimal_patterns(patterns_df: DataFrame) -> Iterator[DataFrame]:
    """Yield the patterns that are not supersets of another pattern, one DataFrame per length."""
    while (remaining := stage(patterns_df, length=F.min(size("items")))).count:
        rules = remaining.rows.filter(size("items") == remaining.metrics["length"])
        yield rules
        supersets_df = _join_matching_rules(
            remaining.rows.selectExpr("items AS held"),
            rules.selectExpr("items", "items[0] AS rarest"),
        )
        patterns_df = remaining.rows.join(
            supersets_df.selectExpr("held AS items"), "items", "left_anti"
        )


def _rules_by_length(
    baskets_df: DataFrame,
    frequent_items: StagedResult,
    needed: int,
    min_confidence: float,
) -> Iterator[DataFrame]:
    """Yield rules level-wise from length two, as ``items``, ``blocked`` and ``seen``, until no pattern can be extended.

    A pattern is pruned in four cases, none of which loses a rule:

    - It is below the minimum support.
    - It is a rule or contains one.
    - One of its tokens excludes no allowed row, so any superset has at least the same confidence without that token.
    - Its highest-confidence basket (``purest``) is below ``min_confidence``, so any combination of its baskets is too.
    """
    is_rule = _confidence() >= min_confidence
    bases = stage(
        _expand_pattern_bases(
            baskets_df.withColumns(
                {"items": array().cast("array<string>"), "purest": _confidence()}
            )
        )
    )
    frontier_df = frequent_items.rows.withColumn("items", array("token"))
    item_count = frequent_items.count
    while bases.count:
        grouped_candidates = bases.rows.withColumn("token", explode("rest")).groupBy(
            expr("items || array(token) AS items")
        )
        frequent_df = grouped_candidates.agg(
            *_count_aggregates(), F.max("purest").alias("purest")
        ).filter(col("blocked") >= needed)
        subsets_df = frequent_df.withColumn(
            "subset",
            expr("explode(transform(items, item -> array_remove(items, item)))"),
        )
        parents_df = frontier_df.selectExpr(
            "items AS subset", "seen - blocked AS allowed"
        )
        more_selective_df = lookup_join(
            subsets_df, parents_df, ["subset"], table_rows=item_count
        ).filter("seen - blocked < allowed")
        patterns = stage(
            more_selective_df.groupBy(*frequent_df.columns)
            .count()
            .filter("count = size(items)"),
            held=F.sum(size("items")),
        )
        yield patterns.rows.filter(is_rule).select("items", "blocked", "seen")

        frontier_df = patterns.rows.filter(~is_rule & (col("purest") >= min_confidence))
        item_count = patterns.metrics["held"] or 0
        prefixes_df = frontier_df.selectExpr(
            "slice(items, 1, size(items) - 1) AS items",
            "element_at(items, -1) AS token",
        )
        extensions_df = lookup_join(
            bases.rows.withColumn("token", explode("rest")),
            prefixes_df,
            ["items", "token"],
            table_rows=item_count,
        )
        extendable_bases_df = extensions_df.groupBy(*bases.rows.columns).agg(
            collect_list("token").alias("buds")
        )
        previous_bases = bases
        bases = stage(
            _expand_pattern_bases(
                extendable_bases_df.withColumn("rest", array_intersect("rest", "buds"))
            )
        )
        previous_bases.discard()


def _expand_pattern_bases(bases_df: DataFrame) -> DataFrame:
    """Build the next level of conditional pattern bases, merging identical paths.

    Each token in ``rest`` is appended to ``items``, and the tokens after it become the new ``rest``.
    """
    exploded_df = bases_df.selectExpr("*", "posexplode(rest) AS (place, token)").filter(
        "place + 1 < size(rest)"
    )
    group_keys = expr("items || array(token) AS items"), expr(
        "slice(rest, place + 2, size(rest)) AS rest"
    )
    return exploded_df.groupBy(*group_keys).agg(
        *_count_aggregates(), F.max("purest").alias("purest")
    )


def _count_aggregates() -> tuple[Column, Column]:
    return F.sum("blocked").alias("blocked"), F.sum("seen").alias("seen")


def _confidence() -> Column:
    return col("blocked") / col("seen")


def _join_matching_rules(baskets_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each basket to every rule whose ``items`` are a subset of ``held``. The index has one row per rule."""
    probes_df = baskets_df.withColumn("rarest", explode("held"))
    candidates_df = (
        probes_df.join(rules, "rarest")
        if is_small(rules)
        else tiled_join(probes_df, rules, ["rarest"])
    )
    return candidates_df.filter("size(array_except(items, held)) = 0")


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _PARTS, group_index)
