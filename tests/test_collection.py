import pytest

from sharechatter.analytics.collection import count_posts_lost_to_cap, integrity_audit
from sharechatter.jobs import engagement
from sharechatter.jobs.all_stages import run_all_stages
from sharechatter.jobs.screening import validate_posts
from sharechatter.sources.datasets import read_tables
from sharechatter.sources.store import Store
from tests.builders import accounts, timestamp_at, make_deliveries_df, payload, posts
from tests.support import assert_same_rows, collect_sorted_rows, collect_sorted_values


def test_run_all_stages_produces_same_tables_after_interruptions(
    spark, store, odd_dir, tmp_path, stop_before_saving
):
    inputs = read_tables(spark, odd_dir, "listing", "raw_posts", "score_responses")
    baseline_store = Store(spark, str(tmp_path / "unbroken"))
    run_all_stages(baseline_store, *inputs)
    stop_before_saving.update(["accounts", "posts", "scan_outcomes"])
    while stop_before_saving:
        with pytest.raises(InterruptedError):
            run_all_stages(store, *inputs)
    run_all_stages(store, *inputs)
    assert_same_rows(store.posts.read(), baseline_store.posts.read())
    assert_same_rows(store.accounts.read(), baseline_store.accounts.read())
    issues = set(
        collect_sorted_values(
            integrity_audit(store.posts.read(), store.accounts.read()), "issue"
        )
    )
    assert not issues & {
        "retweet",
        "no_author",
        "unregistered_author",
        "account_without_posts",
    }


@pytest.mark.parametrize(("limit", "reason"), [(255, "too_long"), (None, None)])
def test_validate_posts_partitions_by_verdict_without_truncating(
    spark, tmp_path, limit, reason
):
    url_entities = [
        {"urls": [{"expanded_url": "🚀" * length}]} for length in (255, 256)
    ]
    feed_df = make_deliveries_df(
        payload(1, entities=url_entities[0]),
        payload(2, entities=url_entities[1]),
        payload(None, entities=url_entities[1]),
    )
    validated_df = validate_posts(feed_df, str(tmp_path), limit)
    assert collect_sorted_rows(validated_df, "arrival_id", "reject_reason") == [
        (1, None),
        (2, reason),
        (3, "no_tweet_id"),
    ]
    (accepted_dir,) = tmp_path.glob("*/verdict=accepted")
    lengths = [
        len(url)
        for url in collect_sorted_values(
            spark.read.parquet(str(accepted_dir)), "url_in_tweet"
        )
    ]
    assert lengths == ([255] if limit else [255, 256])


def test_engagement_upsert_keeps_latest_counts_when_updates_are_out_of_order(store):
    store.posts.append(posts({"retweet_count": 1, "favorite_count": 5}))
    newer_df = make_deliveries_df(
        payload(1, retweet_count=0, favorite_count=3), first_arrival=9
    )
    assert engagement.upsert_engagement_counts(store, newer_df).count == 1
    assert engagement.upsert_engagement_counts(store, newer_df).count == 0
    assert (
        engagement.upsert_engagement_counts(
            store, make_deliveries_df(payload(1, retweet_count=8, favorite_count=8))
        ).count
        == 0
    )
    assert collect_sorted_rows(engagement.compute_engagement_deltas(store)) == [
        (1, 0, 3, timestamp_at(9), "updated", -2)
    ]
    assert collect_sorted_values(store.posts.read(), "favorite_count") == [5]
