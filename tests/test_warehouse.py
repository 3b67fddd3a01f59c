"""Tests for catalog table inserts, lookups, purges and erasures."""

import re
import uuid
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from sharechatter import schemas
from sharechatter.jobs import erasure, warehousing
from sharechatter.operators import joins
from sharechatter.operators.accounts import to_pending_accounts, find_deleted_accounts
from sharechatter.session import settings
from sharechatter.sources import warehouse as tables
from sharechatter.sources.warehouse import WarehouseLayout, Warehouse
from tests.builders import (
    BIG_ID,
    accounts,
    timestamp_at,
    make_df,
    posts,
    responses,
    success,
)
from tests.support import assert_same_rows, collect_sorted_rows, collect_sorted_values

SECONDS_PER_DAY = 86_400
ERASED_USER_ID = 5

# Make Spark plan small test inputs as it would large tables.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def open_warehouse(spark, tmp_path):
    """Return a factory that opens the same location under a new database name each time, simulating a fresh catalog."""
    return lambda *layout: Warehouse(
        spark, f"db_{uuid.uuid4().hex}", str(tmp_path / "it's here"), *layout
    )


@pytest.fixture
def by_day(open_warehouse):
    """Return a date-partitioned warehouse with posts that reference the user to be erased.

    Day 0 has no references, day 1 has only that user's posts, and days 2, 3 and the undated posts reference the user.
    """
    warehouse = open_warehouse(WarehouseLayout(2, by_day=True))
    reply = {
        "in_reply_to_user_id": ERASED_USER_ID,
        "in_reply_to_screen_name": "five",
        "in_reply_to_status_id": 2,
    }
    mention = {
        "parsed_user_mentions_id": ERASED_USER_ID,
        "parsed_user_mentions_screen_name": "five",
    }
    posts_df = posts(
        {
            "created_at": timestamp_at(SECONDS_PER_DAY - 1),
            "user_id": None,
            "in_reply_to_user_id": 6,
        },
        {
            "created_at": timestamp_at(SECONDS_PER_DAY),
            "user_id": ERASED_USER_ID,
            "tweet_text_short": "RT @a",
        },
        {
            "created_at": timestamp_at(2 * SECONDS_PER_DAY),
            "user_id": 6,
            **reply,
            "parsed_user_mentions_id": 7,
        },
        {
            "created_at": timestamp_at(2 * SECONDS_PER_DAY),
            "user_id": ERASED_USER_ID,
            **mention,
        },
        {
            "created_at": timestamp_at(3 * SECONDS_PER_DAY),
            "user_id": 6,
            **mention,
            "tweet_text_short": "@five hello",
        },
        {
            "created_at": timestamp_at(3 * SECONDS_PER_DAY),
            "user_id": 7,
            "tweet_text_short": "rt @a",
        },
        {"created_at": None, "user_id": ERASED_USER_ID},
    )
    warehousing.load(warehouse, posts_df, accounts({ERASED_USER_ID: "5", 6: None}))
    return warehouse


def ids(*values):
    return make_df("user_id bigint", zip(values))


def get_data_file_mtimes(warehouse, pattern="*"):
    warehouse_dir = Path(warehouse.location.removeprefix("file:"))
    return {
        path: path.stat().st_mtime_ns
        for path in warehouse_dir.rglob(f"{pattern}/*.parquet")
    }


def get_plan_and_scan_metrics(df):
    """Collect the DataFrame and return its executed plan and the metrics of its first scan."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return plan.toString(), plan.collectLeaves().head().metrics()


def get_path_to_table_scan(plan):
    """Return the lines of a plan string on the path from the root to the first catalog table scan."""
    path = []
    for line in plan.splitlines():
        depth = len(re.match(r"[ :+-]*", line)[0]) // 3
        path[depth:] = [line]
        if "FileScan parquet spark_catalog" in line:
            return "\n".join(path)
    return ""


def get_max_partition_rows(df):
    return max(
        Counter(
            collect_sorted_values(df.withColumn("task", spark_partition_id()), "task")
        ).values()
    )


def assert_user_erased(warehouse):
    reference_cols = [
        "in_reply_to_user_id",
        "in_reply_to_screen_name",
        "in_reply_to_status_id",
        "parsed_user_mentions_id",
    ]
    assert collect_sorted_rows(
        warehouse.posts.read(),
        "tweet_id",
        "user_id",
        *reference_cols,
        "tweet_text_short",
    ) == [
        (1, None, 6, None, None, None, None),
        (3, 6, None, None, None, 7, None),
        (5, 6, None, None, None, None, "@five hello"),
        (6, 7, None, None, None, None, "rt @a"),
    ]
    assert collect_sorted_values(warehouse.accounts.read(), "user_id") == [6]
    rows_on_disk = [
        row
        for path in get_data_file_mtimes(warehouse)
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert len(rows_on_disk) == 5
    assert not any(
        value in (ERASED_USER_ID, "five")
        for row in rows_on_disk
        for name, value in row.items()
        if name != "tweet_id"
    )


@pytest.mark.parametrize("is_by_day", [False, True])
def test_tables_are_registered_in_catalog_and_retain_rows_when_reopened(
    spark, open_warehouse, is_by_day
):
    original = open_warehouse(WarehouseLayout(4, is_by_day))
    assert spark.table(f"{original.database}.accounts").dtypes == list(
        schemas.ACCOUNT.items()
    )
    assert spark.table(f"{original.database}.posts").dtypes[:45] == list(
        schemas.POST.items()
    )
    posts_df = posts({"tweet_id": BIG_ID, "user_id": 5, "created_at": timestamp_at(0)})
    assert warehousing.load(
        original, posts_df, accounts({5: "5"})
    ) == warehousing.LoadReport(1, 1)

    reopened = open_warehouse()
    mtimes_before = get_data_file_mtimes(original)
    assert reopened.layout == original.layout
    assert warehousing.load(
        reopened, posts_df, accounts({5: None})
    ) == warehousing.LoadReport(0, 0)
    assert get_data_file_mtimes(reopened) == mtimes_before
    assert (
        reopened.posts.insert(
            posts(*({"tweet_id": key, "user_id": 6} for key in (BIG_ID, 8, 8, None)))
        )
        == 1
    )
    assert mtimes_before.items() < get_data_file_mtimes(reopened).items()
    join_query = f"SELECT tweet_id, id_str FROM {reopened.database}.posts LEFT JOIN {reopened.database}.accounts USING (user_id)"
    assert collect_sorted_rows(spark.sql(join_query)) == [(8, None), (BIG_ID, "5")]


def test_open_rejects_conflicting_layout_table_or_location(
    spark, open_warehouse, tmp_path
):
    warehouse = open_warehouse(WarehouseLayout(4))
    with pytest.raises(ValueError, match="was created with"):
        open_warehouse(WarehouseLayout(8))
    with pytest.raises(ValueError, match="another table"):
        Warehouse(spark, warehouse.database, str(tmp_path / "elsewhere"))
    with pytest.raises(ValueError, match="other data"):
        Warehouse(spark, "unused", str(tmp_path))


@pytest.mark.parametrize("is_by_day", [False, True])
def test_insert_and_large_lookup_do_not_shuffle_bucketed_table(
    spark, open_warehouse, monkeypatch, is_by_day
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(tables, "FEW_KEYS", 0)
    table = open_warehouse(WarehouseLayout(3, is_by_day)).posts
    table.insert(
        posts(
            {"created_at": timestamp_at(0)},
            {"created_at": timestamp_at(SECONDS_PER_DAY)},
        )
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for df, expected in (
            (table.absent(posts({}, {}, {})), [3]),
            (table.rows_for(ids(2, 9)), [2]),
        ):
            plan_nodes = re.findall(
                "SortMergeJoin|Exchange|Bucketed: true",
                get_path_to_table_scan(get_plan_and_scan_metrics(df)[0]),
            )
            assert plan_nodes == ["SortMergeJoin", "Bucketed: true"]
            assert collect_sorted_values(df, "tweet_id") == expected


@pytest.mark.parametrize("is_by_day", [False, True])
def test_large_insert_uses_more_tasks_than_buckets(
    spark, open_warehouse, monkeypatch, is_by_day
):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 50, raising=False)
    table = open_warehouse(WarehouseLayout(2, is_by_day)).posts
    table.insert(posts({"tweet_id": 1, "user_id": 5}))
    batch_df = posts(
        *(
            {"tweet_id": key, "user_id": 6, "created_at": timestamp_at(0)}
            for key in (*range(1, 401), 2, None)
        )
    )
    with settings(spark, LARGE_TABLE_CONF):
        assert get_max_partition_rows(table.absent(batch_df)) < 100
        assert table.insert(batch_df) == 399
        assert table.insert(batch_df) == 0
    assert collect_sorted_rows(table.read(), "tweet_id", "user_id") == [
        (1, 5),
        *((key, 6) for key in range(2, 401)),
    ]
    assert collect_sorted_values(table.rows_for(ids(77)), "tweet_id") == [77]


def test_large_append_writes_each_bucket_in_multiple_tasks(
    spark, open_warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 50, raising=False)
    warehouse = open_warehouse(WarehouseLayout(2))
    assert (
        warehouse.accounts.append(to_pending_accounts(spark.range(399).toDF("user_id")))
        == 399
    )
    assert len(get_data_file_mtimes(warehouse)) == 8
    assert collect_sorted_values(warehouse.accounts.rows_for(ids(77)), "user_id") == [
        77
    ]


def test_point_lookup_prunes_buckets_and_row_groups_after_many_inserts(
    spark, open_warehouse
):
    table = open_warehouse(WarehouseLayout(4)).accounts
    # Every insert spans the full ID range, so only Bloom filters can skip row groups within a bucket.
    for offset in range(12):
        table.bucketed(
            to_pending_accounts(spark.range(offset, 48_000, 12).toDF("user_id"))
        ).write.insertInto(table.name)

    def count_scanned_rows(bloom_enabled):
        with settings(spark, {"parquet.filter.bloom.enabled": bloom_enabled}):
            return (
                get_plan_and_scan_metrics(table.rows_for(ids(24_001)))[1]
                .apply("numOutputRows")
                .value()
            )

    assert collect_sorted_values(table.rows_for(ids(24_001)), "user_id") == [24_001]
    assert count_scanned_rows("false") == pytest.approx(48_000 / 4, rel=0.1)
    assert count_scanned_rows("true") < 2_500


def test_small_and_large_lookups_return_same_rows(by_day, monkeypatch):
    keys_df = ids(2, 3, 3, 6, ERASED_USER_ID, 99, None)
    small_lookup_dfs = [
        lookup_fn(by_day, keys_df)
        for lookup_fn in (warehousing.look_up_posts, warehousing.look_up_accounts)
    ]
    first, *_, last = collect_sorted_rows(
        small_lookup_dfs[0], "row_key", "found", "user_id", "id_str"
    )
    assert (first, last) == ((2, True, ERASED_USER_ID, "5"), (99, False, None, None))
    assert collect_sorted_rows(
        small_lookup_dfs[1].filter("found"), "row_key", "user_id", "id_str"
    ) == [(ERASED_USER_ID, ERASED_USER_ID, "5"), (6, 6, None)]
    monkeypatch.setattr(tables, "FEW_KEYS", 1)
    assert_same_rows(warehousing.look_up_posts(by_day, keys_df), small_lookup_dfs[0])
    assert_same_rows(warehousing.look_up_accounts(by_day, keys_df), small_lookup_dfs[1])


def test_purge_rewrites_only_partitions_with_retweets(by_day):
    mtimes_before = get_data_file_mtimes(by_day, "post_date=*")
    purge_counts = collect_sorted_rows(
        erasure.purge_retweets(by_day).filter("retweets > 0")
    )
    mtimes_after = get_data_file_mtimes(by_day, "post_date=*")
    assert purge_counts == [("2022-06-28", 1, 1), ("2022-06-30", 2, 1)]
    assert collect_sorted_values(by_day.posts.read(), "tweet_id") == [1, 3, 4, 5, 7]
    changed_partitions = {
        path.parent.name for path, _ in mtimes_before.items() ^ mtimes_after.items()
    }
    assert changed_partitions == {"post_date=2022-06-28", "post_date=2022-06-30"}
    erasure.purge_retweets(by_day)
    assert get_data_file_mtimes(by_day, "post_date=*") == mtimes_after


def test_find_deleted_accounts_uses_only_latest_response(spark):
    not_found = {"error": "user not found"}
    responses_df = responses(
        {"user_id": 1, **not_found},
        success(1),
        success(2, **not_found, requested_at=timestamp_at(9)),
        success(2),
        success(3, requested_at=timestamp_at(0)),
        {"user_id": 3, **not_found, "requested_at": timestamp_at(0)},
        {"user_id": 4, "error": "User not found"},
    )
    assert collect_sorted_values(find_deleted_accounts(responses_df), "user_id") == [
        2,
        3,
    ]


def test_erasure_removes_user_from_all_files_and_skips_unaffected_partitions(by_day):
    unaffected_mtimes = get_data_file_mtimes(by_day, "post_date=2022-06-27")
    assert erasure.erase_accounts(
        by_day, ids(ERASED_USER_ID, ERASED_USER_ID, 404)
    ) == erasure.ErasureReport(1, 3, 2, 4)
    assert_user_erased(by_day)
    mtimes_after = get_data_file_mtimes(by_day)
    assert unaffected_mtimes.items() < mtimes_after.items()
    assert erasure.erase_accounts(by_day, ids(ERASED_USER_ID)) == erasure.ErasureReport(
        0, 0, 0, 0
    )
    assert get_data_file_mtimes(by_day) == mtimes_after


@pytest.mark.parametrize("broadcast_rows", [0, joins.BROADCAST_ROWS])
def test_erasure_uses_more_tasks_than_buckets(
    spark, warehouse, monkeypatch, broadcast_rows
):
    post_rows = (
        {
            "user_id": n % 7,
            "in_reply_to_user_id": n % 11,
            "created_at": timestamp_at(n % 8 * SECONDS_PER_DAY),
        }
        for n in range(400)
    )
    warehouse.posts.insert(posts(*post_rows))
    max_partition_sizes = []
    original_rewrite = warehouse.posts.rewrite

    def rewrite_spy(df, days):
        max_partition_sizes.append(get_max_partition_rows(df))
        original_rewrite(df, days)

    monkeypatch.setattr(warehouse.posts, "rewrite", rewrite_spy)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    with settings(spark, LARGE_TABLE_CONF | {"spark.sql.files.minPartitionNum": "8"}):
        erasure.erase_accounts(warehouse, ids(ERASED_USER_ID))
    assert max(max_partition_sizes) < 100
    expected = [
        (n + 1, n % 7, None if n % 11 == ERASED_USER_ID else n % 11)
        for n in range(400)
        if n % 7 != ERASED_USER_ID
    ]
    assert (
        collect_sorted_rows(
            warehouse.posts.read(), "tweet_id", "user_id", "in_reply_to_user_id"
        )
        == expected
    )


def test_rerun_completes_interrupted_erasure_without_deleting_preexisting_files(
    by_day, open_warehouse, monkeypatch
):
    def raise_interrupted(*_args, **_kwargs):
        raise InterruptedError

    preexisting_files = {path.name for path in get_data_file_mtimes(by_day)}
    monkeypatch.setattr(tables, "_made_here", set())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "insertInto", raise_interrupted)
        erasure.erase_accounts(by_day, ids(ERASED_USER_ID))
    assert len(get_data_file_mtimes(by_day, "post_date=*")) == 1

    monkeypatch.setattr(tables, "_made_here", set())
    reopened = open_warehouse()
    erasure.erase_accounts(reopened, ids(ERASED_USER_ID))
    assert_user_erased(reopened)
    replaced_files = Path(reopened.replaced_folder.removeprefix("file:")).rglob(
        "*.parquet"
    )
    assert preexisting_files <= {
        path.name for path in [*replaced_files, *get_data_file_mtimes(reopened)]
    }


def test_compaction_rewrites_only_fragmented_partitions(by_day):
    for tweet_id in range(10, 13):
        by_day.posts.insert(
            posts({"tweet_id": tweet_id, "created_at": timestamp_at(0)})
        )
    mtimes_before = get_data_file_mtimes(by_day)
    fragmented_mtimes = get_data_file_mtimes(by_day, "post_date=2022-06-27")
    warehousing.compact(by_day, files_per_bucket=1)
    assert (
        mtimes_before.keys() - get_data_file_mtimes(by_day).keys()
        == fragmented_mtimes.keys()
    )
    assert (
        len(get_data_file_mtimes(by_day, "post_date=2022-06-27"))
        <= 2
        < len(fragmented_mtimes)
    )
    assert collect_sorted_values(by_day.posts.read(), "tweet_id") == [
        *range(1, 8),
        10,
        11,
        12,
    ]


def test_rewrite_rejects_rows_outside_target_partitions(by_day):
    with pytest.raises(ValueError, match="outside the days"):
        by_day.posts.rewrite(
            by_day.posts.read().filter("tweet_id IN (1, 3)"), ["2022-06-27"]
        )
    assert by_day.posts.read().count() == 7
