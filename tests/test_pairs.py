"""Test the account pair searches against brute-force all-pairs comparison."""

from collections import defaultdict
from itertools import combinations
from random import Random

import pytest

from sharechatter.operators import cosharing
from sharechatter.operators.cosharing import repeated_co_shares
from sharechatter.operators.similarity import find_similar_sets
from tests.builders import timestamp_at, make_df
from tests.support import collect_sorted_rows

LINK_SHARE_SCHEMA = "user_id bigint, url_in_tweet string, created_at timestamp"


@pytest.mark.parametrize("crowd", [2, 32])
def test_co_shares_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(cosharing, "_CROWD", crowd)
    rng = Random(5)
    urls = ["viral"] * 6 + ["popular"] * 3 + list("abcdefgh")
    user_ids = [0] * 40 + list(range(40))
    offsets = [step * 30 + delay for step in range(8) for delay in (0, 0.5)]
    shares = [
        (rng.choice(user_ids), rng.choice(urls), rng.choice(offsets))
        for _ in range(400)
    ]
    co_shares_by_pair = defaultdict(list)
    for (user_a, url_a, time_a), (user_b, url_b, time_b) in combinations(
        sorted(shares), 2
    ):
        if user_a != user_b and url_a == url_b and abs(time_a - time_b) <= 60:
            co_shares_by_pair[user_a, user_b].append(
                (url_a, round(abs(time_a - time_b) * 1e6))
            )
    pair_stats = [
        (*pair, len(dict(co_shares)), len(co_shares), min(gap for _, gap in co_shares))
        for pair, co_shares in co_shares_by_pair.items()
    ]
    pairs_df = repeated_co_shares(
        make_df(
            LINK_SHARE_SCHEMA,
            [(user_id, url, timestamp_at(offset)) for user_id, url, offset in shares],
        )
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        row for row in pair_stats if row[2] >= 2
    )


def test_viral_link_does_not_cause_pair_explosion(spark):
    # A self-join of these 200,000 simultaneous posts would produce twenty billion pairs.
    url_expr = "explode(array('viral', concat('own', greatest(id, 1)))) AS url_in_tweet"
    shares_df = spark.range(200_000).selectExpr(
        "id AS user_id", url_expr, "now() AS created_at"
    )
    assert collect_sorted_rows(repeated_co_shares(shares_df)) == [(0, 1, 2, 2, 0)]


@pytest.mark.parametrize(
    "shares",
    [
        "stack(3, id, 'B', 0L, id, 'A', 200 * id, 2000 + id, 'A', -1000L)",
        "stack(2, id, 'B', 1000 * (id div 50), id, 'A', 1000 * (id % 50))",
    ],
    ids=["one crowd and a trickle", "two crowds that cross"],
)
def test_hot_buckets_with_only_one_co_shared_link_stage_few_rows(
    spark, staged_counts, shares
):
    row_counts = staged_counts(cosharing)
    shares_df = spark.range(2_000).selectExpr(
        f"{shares} AS (user_id, url_in_tweet, second)"
    )
    assert (
        repeated_co_shares(
            shares_df.selectExpr("*", "timestamp_seconds(second) AS created_at")
        ).count()
        == 0
    )
    assert max(row_counts) <= 6_000


def test_accounts_sharing_at_most_one_of_many_hot_buckets_produce_no_pairs(
    spark, staged_counts
):
    row_counts = staged_counts(cosharing)
    url_expr = "explode(transform(sequence(0, 7), j -> concat(j, '/', (id div 67 + j * (id % 67)) % 67))) AS url_in_tweet"
    assert repeated_co_shares(
        spark.range(67**2).selectExpr("id AS user_id", url_expr, "now() AS created_at")
    ).isEmpty()
    # Each account's eight buckets yield 28 bucket pairs, and no two accounts share a bucket pair.
    assert (max(row_counts), row_counts[-3:]) == (28 * 67**2, [0, 0, 0])


def test_accounts_with_identical_hot_buckets_are_not_joined_on_every_bucket_pair(
    spark, staged_counts
):
    row_counts = staged_counts(cosharing)
    ring_df = spark.range(800).selectExpr(
        "id % 40 AS user_id", "string(id div 40) AS url_in_tweet", "now() AS created_at"
    )
    assert collect_sorted_rows(repeated_co_shares(ring_df)) == [
        (*pair, 20, 20, 0) for pair in combinations(range(40), 2)
    ]
    assert row_counts[-4] == 40


@pytest.fixture
def sets():
    rng = Random(8)
    base_sets = [rng.sample(range(150), rng.randint(2, 16)) for _ in range(25)]
    variants = [
        {token for token in base_set if rng.random() < 0.8} | {-1}
        for base_set in base_sets
        for _ in range(6)
    ]
    return dict(enumerate(variants + variants[:10] * 2))


def search(sets, **options):
    members_df = make_df(
        "set_id bigint, token int",
        [(set_id, token) for set_id, tokens in sets.items() for token in tokens],
    )
    actual = collect_sorted_rows(find_similar_sets(members_df, 0.5, **options))
    overlaps = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    )
    return actual, [
        (a, b, intersection_size, intersection_size / union_size)
        for a, b, intersection_size, union_size in overlaps
        if intersection_size / union_size >= 0.5
    ]


def test_finds_all_similar_sets_at_low_miss_rate(spark, sets):
    actual, expected = search(sets, miss_rate=1e-6)
    assert actual == expected


@pytest.mark.parametrize("is_crowded", [False, True])
def test_minhash_has_high_recall_and_no_false_positives(spark, sets, is_crowded):
    dense_sets = {
        set_id: set(Random(set_id).sample(range(24), 6)) for set_id in range(1_500)
    }
    actual, expected = search(dense_sets if is_crowded else sets)
    assert {pair for pair in expected if pair[3] == 1} <= set(actual) <= set(expected)
    assert len(set(actual)) == len(actual) >= 0.97 * len(expected)


def test_token_shared_by_all_sets_produces_no_pairs(spark):
    members_df = spark.range(100_000).selectExpr(
        "id AS set_id", "explode(array(-1, 2 * id, 2 * id + 1)) AS token"
    )
    assert find_similar_sets(members_df, 0.5).count() == 0
