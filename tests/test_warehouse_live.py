"""Tests for live clients and streams on the catalog tables. The services and their malformed payloads are synthetic."""

import uuid
from collections import Counter

import pyarrow.parquet as pq
import pytest

from sharechatter import schemas
from sharechatter.jobs import warehousing
from sharechatter.jobs.scoring import SCORE_RESPONSES
from sharechatter.jobs.warehouse_clients import BAD_PAYLOADS, SEARCH_LOG, score_live
from sharechatter.sources.feeds import stream_feed
from sharechatter.sources.warehouse import Warehouse
from sharechatter.streaming.warehousing import LiveCollector, ingest_posts
from tests.builders import (
    accounts,
    make_deliveries_df,
    payload,
    posts,
    responses,
    success,
    make_terms_df,
)
from tests.support import collect_sorted_rows, collect_sorted_values


def with_call_tracking(client, calls_dir):
    """Wrap the client to write a marker file per call, so calls can be counted across processes."""

    def tracked_client(arg):
        (calls_dir / f"call-{arg}-{uuid.uuid4().hex}").touch()
        return client(arg)

    return tracked_client


def count_calls(calls_dir):
    return Counter(path.name.split("-")[1] for path in calls_dir.glob("call-*"))


def stop(*_args):
    raise InterruptedError("stopped")


def test_stream_deduplicates_against_earlier_batches_and_external_writes(
    spark, warehouse, tmp_path
):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()

    def ingest_batch(batch_id, *payloads):
        pq.write_table(
            make_deliveries_df(*payloads, first_arrival=10 * batch_id).toArrow(),
            feed_dir / f"{batch_id}.parquet",
        )
        ingest_posts(
            warehouse,
            make_terms_df("$AAA"),
            stream_feed(spark, str(feed_dir), schemas.DELIVERY),
        ).awaitTermination()

    ingest_batch(1, payload(1, "AAA", retweet_count=1), payload(2, "BBB", author=13))
    assert collect_sorted_values(warehouse.posts.read(), "tweet_id") == [1]
    assert collect_sorted_values(warehouse.accounts.read(), "user_id") == [11]

    external_writer = Warehouse(spark, f"db_{uuid.uuid4().hex}", warehouse.location)
    external_writer.posts.insert(posts({"tweet_id": 3, "retweet_count": 3}))
    warehousing.settle_accounts(external_writer, responses(success(11)))
    ingest_batch(
        2,
        *(payload(post_id, "AAA", retweet_count=9) for post_id in (1, 3, 4)),
        payload(5, "AAA", author=12),
    )
    assert collect_sorted_rows(warehouse.posts.read(), "tweet_id", "retweet_count") == [
        (1, 1),
        (3, 3),
        (4, 9),
        (5, None),
    ]
    assert collect_sorted_rows(warehouse.accounts.read(), "user_id", "id_str") == [
        (11, "11"),
        (12, None),
    ]
