"""Test approximate queries against exact results."""

import math

from sharechatter.analytics import sketches
from sharechatter.jobs.reach import rebuild_daily_reach
from sharechatter.plans import authors, authors_sql, shares, shares_sql
from tests.builders import timestamp_at, posts
from tests.support import collect_sorted_rows, run_reference_sql


def compute_exact_rows(data_dir, statement):
    return [
        tuple(row.values())
        for row in run_reference_sql(data_dir, statement).to_pylist()
    ]


def test_approx_ticker_reach_is_within_tolerance(spark, data_dir):
    estimates = collect_sorted_rows(shares.approx_ticker_reach(spark, data_dir))
    exact = sorted(compute_exact_rows(data_dir, shares_sql.EXACT_TICKER_REACH))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert all(
        abs(actual[3] - expected[3]) <= max(0.05 * expected[3], 2)
        for actual, expected in zip(estimates, exact, strict=True)
    )


def test_reach_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    posts_df = spark.range(300_000).selectExpr(
        "id % 100000 AS user_id",
        "timestamp_seconds(id % 7 * 86400) AS created_at",
        "array('aaa') AS cashtags",
    )
    sketches_df = sketches.build_daily_reach_sketches(posts_df)
    assert sketches_df.selectExpr("max(length(authors))").first()[0] < 17_000
    assert (
        abs(
            sketches.estimate_reach_by_period(sketches_df)
            .filter("period = 'all'")
            .first()
            .authors_estimate
            - 100_000
        )
        < 3_000
    )


def test_rebuild_daily_reach_recomputes_only_requested_days(store):
    def append_post(tweet_id, offset_seconds):
        store.posts.append(
            posts(
                {
                    "tweet_id": tweet_id,
                    "user_id": 5,
                    "created_at": timestamp_at(offset_seconds),
                    "cashtags": ["AAA"],
                }
            )
        )

    append_post(1, -1)
    append_post(2, 0)
    rebuild_daily_reach(store)
    append_post(3, -1)
    append_post(4, 0)
    sketches_df = rebuild_daily_reach(store, since=timestamp_at(0).date())
    assert collect_sorted_rows(sketches_df, "post_date", "posts") == [
        (timestamp_at(-1).date(), 1),
        (timestamp_at(0).date(), 2),
    ]
    assert collect_sorted_rows(
        sketches.estimate_reach_by_period(sketches_df).filter("period = 'all'")
    ) == [("AAA", "all", 3, 1)]


def test_approx_follower_quantiles_are_within_rank_error(spark, data_dir):
    exact = {
        (symbol, author_class): values
        for symbol, author_class, values in compute_exact_rows(
            data_dir, shares_sql.SORTED_FOLLOWER_COUNTS
        )
    }
    estimates = collect_sorted_rows(shares.approx_follower_quantiles(spark, data_dir))
    assert [row[:3] for row in estimates] == sorted(
        (*group, len(values)) for group, values in exact.items()
    )
    for symbol, author_class, group_size, *quantiles in estimates:
        for fraction, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((fraction - 0.01) * group_size)
            max_rank = math.ceil((fraction + 0.01) * group_size)
            assert (
                estimate in exact[symbol, author_class][max(min_rank - 1, 0) : max_rank]
            )


def assert_frequent_items_within_bounds(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {tag for tag, count in exact_counts.items() if count >= 0.005 * total} <= {
        tag for tag, _, _ in estimates
    }
    for tag, estimate, reported_total in estimates:
        assert exact_counts[tag] >= 0.004 * total
        assert abs(estimate - exact_counts[tag]) <= 0.001 * total
        assert reported_total == total


def test_approx_frequent_hashtags_are_within_error_bounds(spark, data_dir):
    exact_counts = dict(compute_exact_rows(data_dir, shares_sql.EXACT_HASHTAG_USES))
    assert_frequent_items_within_bounds(
        collect_sorted_rows(shares.approx_frequent_hashtags(spark, data_dir)),
        exact_counts,
    )


def test_finds_frequent_hashtags_when_cardinality_exceeds_sketch_capacity(spark):
    tag_expr = "CASE WHEN id % 1000 < 500 THEN id % 100 WHEN id % 1000 < 503 THEN -1 ELSE id END"
    hashtags_df = spark.range(400_000, numPartitions=5).selectExpr(
        f"string({tag_expr}) AS text"
    )
    feed_df = hashtags_df.selectExpr(
        "struct(array(struct(text)) AS hashtags) AS entities"
    )
    assert_frequent_items_within_bounds(
        collect_sorted_rows(sketches.find_frequent_hashtags(feed_df)),
        dict(collect_sorted_rows(hashtags_df.groupBy("text").count())),
    )


def test_approx_lockstep_accounts_match_exact_results(spark, data_dir):
    actual = collect_sorted_rows(authors.approx_lockstep_accounts(spark, data_dir))
    exact = set(compute_exact_rows(data_dir, authors_sql.EXACT_LOCKSTEP_ACCOUNTS))
    assert exact
    assert actual == sorted(exact)
