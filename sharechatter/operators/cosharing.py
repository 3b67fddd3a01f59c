"""Detect accounts that repeatedly post the same link at nearly the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    sequence,
    struct,
    unix_micros,
)

from sharechatter.functions.times import MICROS_PER_SECOND, time_bucket
from sharechatter.operators.joins import lookup_join, tiled_join
from sharechatter.scratch import stage

CO_SHARE_SECONDS = 60

_PAIR = ["user_a", "user_b"]

_TWO_SPOTS = ["url", "slot", "other_url", "other_slot"]

# A slot with at least this many neighbours is treated as hot.
_CROWD = 32


def repeated_co_shares(
    posts: DataFrame, within_seconds: int = CO_SHARE_SECONDS
) -> DataFrame:
    """Find all account pairs that posted at least two different links within ``within_seconds`` of each other.

    Returns ``user_a`` < ``user_b``, ``shared_links``, ``post_pairs`` and ``min_gap_micros``, all exact.

    A slot is an account's use of a link in one time bucket; its neighbours are the slots of that link in the same
    or an adjacent bucket. To limit join fan-out, each account defers the link on which it has the most neighbours,
    and its other hot slots where that is cheaper. The remaining slots are joined directly to their neighbours.
    Accounts whose shared slots are all deferred are joined on slot pairs instead, which matches only those that
    are neighbours in both slots. The candidate pairs are then verified by counting their posts per link.
    """
    shares = _aggregate_shares(posts, within_seconds)
    slots, slot_pairs = _release_costly_deferrals(
        stage(_flag_deferred_slots(_find_candidate_slots(shares))).rows
    )
    slot_matches = tiled_join(
        _with_side_suffix(slots.filter("NOT is_held"), "a"),
        _explode_adjacent_slots(_with_side_suffix(slots, "b"), "slot"),
        ["url", "slot"],
    )
    direct_candidates = stage(_to_candidate_pairs(slot_matches, "url")).rows
    slot_pair_matches = tiled_join(
        _with_side_suffix(slot_pairs, "a"),
        _explode_adjacent_slot_pairs(_with_side_suffix(slot_pairs, "b")),
        _TWO_SPOTS,
    )
    slot_pair_candidates = _to_candidate_pairs(
        slot_pair_matches, "explode(array(url, other_url))"
    )

    deferred_links = (
        slots.filter("is_held")
        .groupBy("user_id")
        .agg(collect_set("url").alias("held_links"))
    )
    pairs = direct_candidates.select(*_PAIR).distinct()
    for side in "ab":
        pairs = lookup_join(
            pairs,
            _with_side_suffix(deferred_links, side),
            [f"user_{side}"],
            census=direct_candidates,
        )
    deferred_candidates = _to_candidate_pairs(
        pairs, "explode(array_intersect(held_links_a, held_links_b))"
    )
    candidates = stage(
        direct_candidates.union(slot_pair_candidates)
        .union(deferred_candidates)
        .distinct()
    ).rows
    return stage(
        _verify_candidate_pairs(candidates, shares, within_seconds).filter(
            "shared_links >= 2"
        )
    ).rows


def _aggregate_shares(posts: DataFrame, within_seconds: int) -> DataFrame:
    link_posts = posts.filter(
        "user_id IS NOT NULL AND url_in_tweet <> '' AND created_at IS NOT NULL"
    )
    grouped = link_posts.groupBy(
        col("url_in_tweet").alias("url"),
        "user_id",
        unix_micros("created_at").alias("at"),
        time_bucket(col("created_at"), within_seconds).alias("slot"),
    )
    return stage(grouped.agg(count("*").alias("posts"))).rows


def _find_candidate_slots(shares: DataFrame) -> DataFrame:
    """Return the slots that have a neighbour from another account, with the neighbourhood size as ``crowd``."""
    slots = shares.select("url", "slot", "user_id").distinct()
    neighbour_counts = (
        _explode_adjacent_slots(slots, "slot")
        .groupBy("url", "slot")
        .agg(count("*").alias("crowd"), expr("min(user_id) < max(user_id) AS is_mixed"))
    )
    return stage(
        lookup_join(
            slots,
            neighbour_counts.filter("is_mixed").drop("is_mixed"),
            ["url", "slot"],
            census=shares,
        )
    ).rows


def _flag_deferred_slots(slots: DataFrame) -> DataFrame:
    """Add ``is_held`` (deferred) and ``is_main``. Accounts with a single link cannot match and are dropped.

    Deferring a slot costs one row per other deferred slot of the account, while joining it directly costs one row
    per neighbour. A hot slot is therefore deferred if its neighbour count exceeds the account's number of hot slots.
    This also bounds any account's deferred slots at about the square root of the total slot count.
    """
    link_totals = slots.groupBy("user_id", "url").agg(F.sum("crowd").alias("crowd"))
    accounts = link_totals.groupBy("user_id").agg(
        expr("max(struct(crowd, url)).url AS main"), count("*").alias("links")
    )
    eligible_slots = stage(
        lookup_join(slots, accounts.filter("links >= 2").drop("links"), ["user_id"])
    ).rows
    is_hot = (col("url") != col("main")) & (col("crowd") >= _CROWD)
    hot_slot_counts = (
        eligible_slots.filter(is_hot)
        .groupBy("user_id")
        .agg(count("*").alias("crowded_spots"))
    )
    is_main = col("url") == col("main")
    is_deferred = is_main | is_hot & (col("crowd") > col("crowded_spots"))
    joined = lookup_join(eligible_slots, hot_slot_counts, ["user_id"], "left")
    return joined.select(
        "user_id",
        "url",
        "slot",
        "crowd",
        is_main.alias("is_main"),
        is_deferred.alias("is_held"),
    )


def _release_costly_deferrals(slots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the slots and deferred slot pairs, deferring only the main link where pairing yields more join rows.

    That happens in a real coordinated group, whose members are neighbours in all the same slots.
    """
    slot_pairs = _pair_deferred_slots(slots)
    pair_costs = (
        _explode_adjacent_slot_pairs(slot_pairs)
        .groupBy(*_TWO_SPOTS)
        .agg(expr("count(*) - 1 AS cost"))
        .filter("cost > 0")
    )
    costs = lookup_join(slot_pairs, pair_costs, _TWO_SPOTS).select("user_id", "cost")
    savings = slots.filter("is_held AND NOT is_main").select("user_id", -col("crowd"))
    costly_accounts = stage(
        costs.union(savings)
        .groupBy("user_id")
        .agg(F.sum("cost").alias("loss"))
        .filter("loss > 0")
    )
    joined = lookup_join(
        slots,
        costly_accounts.rows,
        ["user_id"],
        "left",
        table_rows=costly_accounts.count,
    )
    updated_slots = joined.selectExpr(
        "user_id", "url", "slot", "is_main OR is_held AND loss IS NULL AS is_held"
    )
    return updated_slots, lookup_join(
        slot_pairs,
        costly_accounts.rows,
        ["user_id"],
        "left_anti",
        table_rows=costly_accounts.count,
    )


def _pair_deferred_slots(slots: DataFrame) -> DataFrame:
    """Return all pairs of an account's deferred slots on different links. At most one is on its main link."""
    deferred = slots.filter("is_held").withColumn("spot", struct("url", "slot"))
    non_main_slots = (
        deferred.filter("NOT is_main")
        .groupBy("user_id")
        .agg(collect_list("spot").alias("others"))
    )
    slot_pairs = (
        lookup_join(deferred, non_main_slots, ["user_id"])
        .withColumn("other", explode("others"))
        .filter("is_main OR url < other.url")
    )
    low = least("spot", "other")
    high = greatest("spot", "other")
    ordered_pairs = slot_pairs.select(
        "user_id", low["url"], low["slot"], high["url"], high["slot"]
    )
    return stage(ordered_pairs.toDF("user_id", *_TWO_SPOTS)).rows


def _to_candidate_pairs(matches: DataFrame, url: str) -> DataFrame:
    pair_exprs = (
        "least(user_a, user_b) AS user_a",
        "greatest(user_a, user_b) AS user_b",
        f"{url} AS url",
    )
    return matches.filter("user_a <> user_b").selectExpr(*pair_exprs).distinct()


def _verify_candidate_pairs(
    candidates: DataFrame, shares: DataFrame, within_seconds: int
) -> DataFrame:
    """Count each candidate pair's co-shares of its link, probing from the account with fewer shares of it."""
    share_counts = shares.groupBy("user_id", "url").count()
    with_counts = candidates
    for side in "ab":
        side_counts = share_counts.toDF(f"user_{side}", "url", f"uses_{side}")
        with_counts = lookup_join(
            with_counts, side_counts, [f"user_{side}", "url"], census=candidates
        )
    smaller_side_first = (
        "if(uses_a <= uses_b, user_a, user_b) AS user_a",
        "if(uses_a <= uses_b, user_b, user_a) AS user_b",
    )
    probes = _explode_adjacent_slots(
        tiled_join(
            _with_side_suffix(shares, "a"),
            with_counts.selectExpr(*smaller_side_first, "url"),
            ["user_a", "url"],
        ),
        "slot",
    )
    matches = probes.join(
        _with_side_suffix(shares, "b"), ["user_b", "url", "slot"]
    ).filter(_close(within_seconds))
    return _summarize_pairs(
        matches.withColumns({"user_a": least(*_PAIR), "user_b": greatest(*_PAIR)})
    )


def _with_side_suffix(shares: DataFrame, side: str) -> DataFrame:
    base_names = {
        "user_id": "user",
        "at": "at",
        "posts": "posts",
        "held_links": "held_links",
    }
    return shares.withColumnsRenamed(
        {column: f"{base_name}_{side}" for column, base_name in base_names.items()}
    )


def _explode_adjacent_slots(rows: DataFrame, slot: str) -> DataFrame:
    return rows.withColumn(slot, explode(sequence(col(slot) - 1, col(slot) + 1)))


def _explode_adjacent_slot_pairs(slot_pairs: DataFrame) -> DataFrame:
    return _explode_adjacent_slots(
        _explode_adjacent_slots(slot_pairs, "slot"), "other_slot"
    )


def _close(within_seconds: int) -> Column:
    return F.abs(col("at_a") - col("at_b")) <= within_seconds * MICROS_PER_SECOND


def _summarize_pairs(matches: DataFrame) -> DataFrame:
    return matches.groupBy(*_PAIR).agg(
        count_distinct("url").alias("shared_links"),
        expr("sum(posts_a * posts_b) AS post_pairs"),
        expr("min(abs(at_a - at_b)) AS min_gap_micros"),
    )
