"""Approximate aggregations using bounded-size sketches that are built per task and then merged."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
)

from sharechatter.functions.tags import distinct_lower, hashtag_texts
from sharechatter.functions.times import utc_date
from sharechatter.operators.mentions import classify_posts, explode_symbol_mentions

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_PRECISION = 14

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 2_000

_NUM_MERGE_GROUPS = 256


def build_daily_reach_sketches(posts: DataFrame) -> DataFrame:
    """Return the exact ``posts`` count and a HyperLogLog sketch of ``authors`` per symbol and day."""
    valid_posts = posts.filter("user_id IS NOT NULL AND created_at IS NOT NULL")
    mentions = explode_symbol_mentions(
        valid_posts, "user_id", utc_date(col("created_at")).alias("post_date")
    )
    return mentions.groupBy("post_date", "symbol").agg(
        count("*").alias("posts"),
        hll_sketch_agg("user_id", _HLL_PRECISION).alias("authors"),
    )


def estimate_reach_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Return post counts and estimated distinct authors per symbol, by week and overall (period ``all``).

    Expects the output of :func:`build_daily_reach_sketches`.
    """
    week_start = trunc("post_date", "week").cast("string")
    periods = daily_sketches.withColumn(
        "period", explode(array(week_start, lit("all")))
    )
    return periods.groupBy("symbol", "period").agg(
        F.sum("posts").alias("posts"),
        hll_sketch_estimate(hll_union_agg("authors")).alias("authors_estimate"),
    )


def follower_quantiles(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile follower count across posts, per symbol and author class."""
    classified = classify_posts(
        posts.filter("followers_count IS NOT NULL"),
        accounts,
        "followers_count",
        "cashtags",
    )
    quantiles = percentile_approx(
        "followers_count", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        explode_symbol_mentions(classified, "author_class", "followers_count")
        .groupBy("symbol", "author_class")
        .agg(
            count("*").alias("posts"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_frequent_hashtags(
    deliveries: DataFrame, support: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return every hashtag whose share of all hashtag uses is at least ``support``, and none below ``support - error``.

    A single pass builds one frequent-items sketch per task. Its count error, as a fraction of all uses, is at
    most 3.5 divided by the number of counters. The sketches are merged in two stages.
    """
    num_counters = math.ceil(8 / error)
    max_candidates = math.ceil(1 / (support - error))
    hashtags = deliveries.select(
        explode(distinct_lower(hashtag_texts(col("entities")))).alias("hashtag")
    )
    partial_sketches = hashtags.groupBy(
        (spark_partition_id() % _NUM_MERGE_GROUPS).alias("group")
    ).agg(
        expr(f"approx_top_k_accumulate(hashtag, {num_counters}) AS sketch"),
        count("*").alias("uses"),
    )
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("uses").alias("total_uses"),
    )
    top_k = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_candidates}))", "total_uses"
    )
    estimates = top_k.toDF("hashtag", "uses_estimate", "total_uses")
    return estimates.filter(
        col("uses_estimate") >= (support - error / 2) * col("total_uses")
    )
