"""Jaccard set similarity join that avoids comparing every pair of sets that share a token."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
    xxhash64,
)

from sharechatter.operators.joins import lookup_join, tiled_join
from sharechatter.scratch import stage

_HASHES_PER_BAND = 3

# Per-set columns carried through the joins: id, token count, and a bitmap signature with one bit flipped per token.
_SET_COLUMNS = ["set_id", "size", "bits"]


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1, miss_rate: float = 0.005
) -> DataFrame:
    """Find pairs of similar sets, given distinct rows of ``set_id`` and ``token``.

    Returns ``set_a``, ``set_b``, ``common`` and ``jaccard``, with ``set_a < set_b``. Sets with fewer than
    ``min_size`` tokens are ignored. Every returned similarity is exact and at least ``threshold``, and
    identical sets are always returned.

    1. Deduplication: identical sets share one representative, so duplicates cost no more than their output.
    2. Prefix filtering: similar sets share one of their rarest tokens (Chaudhuri, Ganti and Kaushik, 2006),
       so only those are used as join keys, and a token present in every set generates no candidates.
    3. MinHash LSH: candidates must also match in a band, which splits each token's sets into buckets. Only
       this step can miss a pair, regardless of set size: at ``miss_rate`` at the threshold, and far less above it.
    4. Size and bitmap filters prune most pairs inside the join, before they are shuffled or verified.
    """
    members = stage(members).rows
    set_mapping = stage(_with_representative(members, min_size)).rows
    tokens = stage(
        lookup_join(
            members,
            set_mapping.filter("set_id = representative").select(*_SET_COLUMNS),
            ["set_id"],
        )
    ).rows
    similar_pairs = _measured(
        _generate_candidate_pairs(tokens, threshold, miss_rate), tokens
    ).filter(col("jaccard") >= threshold)
    identical_pairs = set_mapping.filter("set_id <> representative").selectExpr(
        "representative AS set_a",
        "representative AS set_b",
        "size AS common",
        "1D AS jaccard",
    )
    return _expand_to_duplicate_sets(
        stage(similar_pairs.unionByName(identical_pairs.distinct())).rows, set_mapping
    )


def _with_representative(members: DataFrame, min_size: int) -> DataFrame:
    """Map each set to its ``representative``, the lowest set id with the same 128-bit fingerprint."""
    sets = members.groupBy("set_id").agg(
        count("*").alias("size"),
        expr("bit_xor(shiftleft(1L, pmod(hash(token), 64))) AS bits"),
        *(expr(f"bit_xor(xxhash64({seed}, token)) AS hash_{seed}") for seed in (1, 2)),
    )
    eligible_sets = sets.filter(col("size") >= min_size)
    fingerprint_cols = ["size", "bits", "hash_1", "hash_2"]
    representatives = eligible_sets.groupBy(*fingerprint_cols).agg(
        F.min("set_id").alias("representative")
    )
    return lookup_join(eligible_sets, representatives, fingerprint_cols).select(
        *_SET_COLUMNS, "representative"
    )


def _generate_candidate_pairs(
    tokens: DataFrame, threshold: float, miss_rate: float
) -> DataFrame:
    prefix_tokens = stage(_prefix_filter_tokens(tokens, threshold)).rows
    candidate_tokens = lookup_join(
        tokens, prefix_tokens.select("set_id").distinct(), ["set_id"], "left_semi"
    )
    with_bands = lookup_join(
        prefix_tokens,
        _minhash_bands(candidate_tokens, threshold, miss_rate),
        ["set_id"],
    )
    buckets = stage(
        with_bands.selectExpr(
            *_SET_COLUMNS,
            "explode(transform(bands, band -> xxhash64(token, band))) AS bucket",
        )
    ).rows
    pairs = tiled_join(
        _with_side_suffix(buckets, "a"), _with_side_suffix(buckets, "b"), ["bucket"]
    ).drop("bucket")
    smaller_first = expr("size_a < size_b OR size_a = size_b AND set_a < set_b")
    return (
        pairs.filter(smaller_first & (_jaccard_upper_bound() >= threshold))
        .drop("bits_a", "bits_b")
        .distinct()
    )


def _jaccard_upper_bound() -> Column:
    """Return an upper bound on the similarity. Each differing bit implies a token in the symmetric difference."""
    min_symmetric_diff = expr(
        "greatest(bit_count(bits_a ^ bits_b), abs(size_a - size_b))"
    )
    total_size = col("size_a") + col("size_b")
    return (total_size - min_symmetric_diff) / (total_size + min_symmetric_diff)


def _prefix_filter_tokens(tokens: DataFrame, threshold: float) -> DataFrame:
    """Select enough of each set's rarest tokens that the remaining tokens alone cannot reach the threshold."""
    with_frequency = lookup_join(
        tokens, tokens.groupBy("token").agg(count("*").alias("frequency")), ["token"]
    )
    histogram = with_frequency.groupBy("set_id", "size", "frequency").count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("set_id").orderBy(desc("frequency"))
    )
    prefix_frequencies = histogram.withColumn(
        "reach", cumulative_count / col("size")
    ).filter(col("reach") >= threshold)
    cutoffs = prefix_frequencies.groupBy("set_id").agg(
        F.max("frequency").alias("cutoff")
    )
    prefix_tokens = lookup_join(
        with_frequency, cutoffs, ["set_id"], census=tokens
    ).filter("frequency BETWEEN 2 AND cutoff")
    return prefix_tokens.select(*_SET_COLUMNS, "token")


def _minhash_bands(tokens: DataFrame, threshold: float, miss_rate: float) -> DataFrame:
    num_bands = math.ceil(-math.log(miss_rate) / threshold**_HASHES_PER_BAND)
    banded = tokens.withColumn("band", explode(sequence(lit(1), lit(num_bands))))
    minhashes = (
        expr(f"min(xxhash64(band, {index}, token))")
        for index in range(_HASHES_PER_BAND)
    )
    band_hashes = banded.groupBy("set_id", "band").agg(
        xxhash64(*minhashes).alias("hash")
    )
    return band_hashes.groupBy("set_id").agg(collect_list("hash").alias("bands"))


def _with_side_suffix(sets: DataFrame, side: str) -> DataFrame:
    return sets.withColumnsRenamed(
        {"set_id": f"set_{side}", "size": f"size_{side}", "bits": f"bits_{side}"}
    )


def _measured(candidates: DataFrame, tokens: DataFrame) -> DataFrame:
    """Compute the exact Jaccard similarity by looking up each token of the smaller set in the larger set."""
    members = tokens.select("set_id", "token")
    probes = tiled_join(_with_side_suffix(members, "a"), candidates, ["set_a"])
    shared_tokens = probes.join(
        _with_side_suffix(members, "b"), ["set_b", "token"], "left_semi"
    )
    overlap_counts = shared_tokens.groupBy("set_a", "set_b", "size_a", "size_b").agg(
        count("*").alias("common")
    )
    return overlap_counts.selectExpr(
        "set_a", "set_b", "common", "common / (size_a + size_b - common) AS jaccard"
    )


def _expand_to_duplicate_sets(pairs: DataFrame, set_mapping: DataFrame) -> DataFrame:
    left, right = (
        set_mapping.selectExpr(f"representative AS set_{side}", f"set_id AS {side}")
        for side in "ab"
    )
    expanded = tiled_join(pairs.join(left, "set_a"), right, ["set_b"]).filter(
        "set_a <> set_b OR a < b"
    )
    return expanded.selectExpr(
        "least(a, b) AS set_a", "greatest(a, b) AS set_b", "common", "jaccard"
    )
