import json
import time

import pytest

from sharechatter import schemas
from sharechatter.sources.feeds import read_feed, stream_feed
from sharechatter.streaming import polling, sessions, surges, windows
from tests.builders import (
    timestamp_at,
    make_deliveries_df,
    make_df,
    payload,
    make_terms_df,
)
from tests.support import collect_sorted_rows, collect_sorted_values


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a function that appends payloads to a feed and runs a streaming job to completion."""
    feed_dir, delivered = str(tmp_path / "feed"), []

    def append_and_run(job, *payloads):
        make_deliveries_df(*payloads, first_arrival=len(delivered) + 1).write.parquet(
            feed_dir, "append"
        )
        delivered.extend(payloads)
        job(store, stream_feed(spark, feed_dir, schemas.DELIVERY)).awaitTermination()

    return append_and_run


def test_late_post_merges_two_sessions(store, deliver):
    deliver(
        sessions.track_sessions,
        payload(1),
        payload(2, second=3_600),
        payload(3, second=5_401),
    )
    assert store.table(sessions.AUTHOR_SESSIONS).read().count() == 3
    deliver(
        sessions.track_sessions,
        payload(4, second=1_800),
        payload(5, second=-1),
        payload(1),
    )
    assert collect_sorted_rows(store.table(sessions.AUTHOR_SESSIONS).read()) == [
        (11, timestamp_at(-1), timestamp_at(3_600), 4),
        (11, timestamp_at(5_401), timestamp_at(5_401), 1),
    ]


def test_surge_alert_fires_once_when_threshold_is_reached(store, deliver):
    store.accounts.append(
        make_df(
            schemas.ACCOUNT,
            [{"user_id": bot_id, "cap_english": 0.9} for bot_id in (1, 2, 3, 4)],
        )
    )
    alerts = store.table(surges.SURGE_ALERTS)
    deliver(
        surges.watch_bot_surges,
        *(payload(9, "aaa", author=author) for author in (3, 1, 3, 11)),
    )
    assert alerts.read().count() == 0
    for bot_id in (2, 4):
        deliver(surges.watch_bot_surges, payload(9, "AAA", author=bot_id, second=3_599))
        assert collect_sorted_rows(alerts.read()) == [
            (timestamp_at(0), "AAA", [3, 1, 2], 5, timestamp_at(5))
        ]


def test_restart_with_new_checkpoint_does_not_double_count(store, deliver, monkeypatch):
    deliver(windows.track_symbol_windows, payload(1, "AAA"))
    monkeypatch.setattr(
        store, "checkpoint_path", lambda job: f"{store.root}/new_checkpoint"
    )
    deliver(windows.track_symbol_windows, payload(2, "AAA", second=1_800, text="RT @a"))
    counts = collect_sorted_rows(
        store.table(windows.SYMBOL_WINDOWS).read(),
        "window_start",
        "posts",
        "authors",
        "retweets",
    )
    assert counts == [
        (timestamp_at(-1_800), 1, 1, 0),
        (timestamp_at(0), 2, 1, 1),
        (timestamp_at(1_800), 1, 1, 1),
    ]


def test_collector_waits_for_round_notification(spark, store, tmp_path):
    feed_dir = str(tmp_path / "feed")
    notifications_dir = str(tmp_path / "notices")

    def notify_and_collect(*rounds):
        make_df(polling.ROUND_NOTICE_COLUMNS, zip(rounds)).write.parquet(
            notifications_dir, "append"
        )
        polling.start_collector(
            store,
            make_terms_df("$AAA"),
            lambda: read_feed(spark, feed_dir, schemas.DELIVERY),
            notifications_dir,
            cap=1,
        ).awaitTermination()
        return collect_sorted_values(store.posts.read(), "tweet_id")

    make_deliveries_df(
        payload(1, "AAA"), payload(2, "AAA", round_no=2), payload(4, "AAA", round_no=3)
    ).write.parquet(feed_dir)
    assert notify_and_collect(1, 3) == [1, 4]
    make_deliveries_df(payload(3, "AAA", round_no=2), first_arrival=4).write.parquet(
        feed_dir, "append"
    )
    assert notify_and_collect(2) == [1, 3, 4]
