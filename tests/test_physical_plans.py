"""Test the physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from sharechatter.operators import joins
from sharechatter.operators.mentions import with_account_class
from sharechatter.operators.search import (
    first_originals,
    match_terms,
    build_posts_from_hits,
)
from sharechatter.operators.spans import BatchRange
from sharechatter.plans.catalog import QUERIES
from sharechatter.session import settings
from sharechatter.sources.datasets import read_table, create_temp_store
from sharechatter.streaming import sessions
from tests.builders import accounts, timestamp_at, make_df, make_terms_df

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

SINGLE_PLAN_QUERIES = [
    *(
        "flatten_posts",
        "match_search_terms",
        "newest_posts_per_term",
        "collection_funnel",
        "search_health_per_term",
    ),
    *(
        "store_integrity_audit",
        "flatten_score_responses",
        "guard_score_requests",
        "suspension_causes",
    ),
    *(
        "mentions_by_listing_edition",
        "ticker_bot_share",
        "ticker_daily_activity",
        "top_authors_per_ticker",
    ),
    *(
        "top_hashtags_per_ticker",
        "unlisted_symbols",
        "author_activity_profile",
        "market_hours_activity",
    ),
    *(
        "activity_cube",
        "link_host_bot_mix",
        "human_response_to_bot_posts",
        "copied_text_campaigns",
        "mention_flows",
    ),
]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def large_tables(spark):
    with settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.maxMetadataStringLength": "5000"}
    ):
        yield


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plan_has_no_python_udf_nested_loop_or_unchecked_broadcast(
    spark, sample_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert not re.search(
        "Python|MapInArrow|NestedLoop|Cartesian|Broadcast",
        get_physical_plan(QUERIES[name](spark, sample_dir)),
    )


def test_search_prunes_nested_columns_and_pushes_down_filters(spark, sample_dir):
    plan = get_physical_plan(QUERIES["newest_posts_per_term"](spark, sample_dir))
    assert "EqualTo(lang,en)" in plan
    assert (
        "user:struct<id:bigint>,entities:struct<symbols:array<struct<text:string>>>>"
        in plan
    )
    assert re.search(r"WindowGroupLimit .*, 300, Partial", plan)


def test_payloads_are_shuffled_once_after_partial_deduplication(spark, sample_dir):
    matches_df = match_terms(
        read_table(spark, sample_dir, "raw_posts"), make_terms_df("$AAA")
    )
    plan = get_physical_plan(
        create_temp_store(spark, sample_dir).posts.absent(
            first_originals(matches_df, ["arrival_id"])
        )
    )
    assert re.search(
        r"Exchange hashpartitioning\(id#.*\n.*WindowGroupLimit .*, 1, Partial", plan
    )
    assert re.findall(r"Exchange hashpartitioning\((id|tweet_id)#", plan) == [
        "id",
        "tweet_id",
    ]


def test_existing_post_check_pushes_down_key_range_and_reads_only_key_column(
    spark, sample_dir
):
    batch_df = make_df("tweet_id bigint", [(5,), (9,)])
    plan = get_physical_plan(
        create_temp_store(spark, sample_dir).posts.absent(
            batch_df, BatchRange(batch_df, "tweet_id")
        )
    )
    assert "GreaterThanOrEqual(tweet_id,5), LessThanOrEqual(tweet_id,9)" in plan
    assert "ReadSchema: struct<tweet_id:bigint>" in plan


def assert_semi_join_precedes_shuffles(plan):
    """Assert that a broadcast semi-join sits between each shuffle and the first scan below it, if that is a file scan."""
    shuffle_segments = re.findall(
        r"(?s)Exchange hashpartitioning(?=(.*?)(\w*Scan) )", plan
    )
    file_scan_segments = [
        segment for segment, scan in shuffle_segments if scan == "FileScan"
    ]
    assert file_scan_segments
    assert all(
        re.search("BroadcastHashJoin .*LeftSemi", segment)
        for segment in file_scan_segments
    )


def test_accounts_are_filtered_to_batch_keys_before_merging_upserts(store):
    store.accounts.append(accounts({1: None, 5: None, 9: None}))
    for user_id in (1, 9):
        store.accounts.upsert(accounts({user_id: "scored"}))
    plan = get_physical_plan(
        store.accounts.read_within(
            BatchRange(make_df("user_id bigint", [(5,), (9,)]), "user_id")
        )
    )
    assert plan.count("GreaterThanOrEqual(user_id,5)") == plan.count("FileScan") == 3
    assert_semi_join_precedes_shuffles(plan)


def test_reads_only_recent_sessions_for_batch_authors(store):
    table = store.table(sessions.AUTHOR_SESSIONS)
    for start_seconds in (0, 9_000):
        table.upsert(
            make_df(
                table.columns,
                [(1, timestamp_at(start_seconds), timestamp_at(start_seconds + 60), 2)],
            )
        )
    batch_df = make_df(
        "user_id bigint, created_at timestamp", [(1, timestamp_at(9_060))]
    )
    plan = get_physical_plan(
        sessions.find_extendable_sessions(table, batch_df, 1_800, 60_000_000)
    )
    assert (
        len(re.findall(r"GreaterThanOrEqual\(session_start,", plan))
        == plan.count("FileScan")
        == 1
    )
    assert_semi_join_precedes_shuffles(plan)


def test_large_hit_set_shuffles_only_payloads_matching_a_term(spark, sample_dir):
    hits_df = make_df("arrival_id bigint, term string", [(1, "$AAA")])
    plan = get_physical_plan(
        build_posts_from_hits(
            read_table(spark, sample_dir, "raw_posts"),
            make_terms_df("$AAA"),
            hits_df,
            10**9,
        )
    )
    assert re.search(
        r"(?s)Exchange hashpartitioning\(arrival_id.*?BroadcastHashJoin \[term_key.*?FileScan",
        plan,
    )


def test_aqe_splits_skewed_author_partition(spark):
    ids_df = spark.range(90_000, numPartitions=8)
    posts_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS user_id", "md5(string(id)) AS text"
    )
    accounts_df = ids_df.selectExpr("id AS user_id", "0.9D AS cap_english")
    small_partitions_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, small_partitions_conf):
        by_class_df = (
            with_account_class(posts_df, accounts_df)
            .groupBy("author_class")
            .agg(F.max("text"))
        )
        by_class_df.collect()
    assert "skew=true" in get_physical_plan(by_class_df)
