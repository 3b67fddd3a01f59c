"""Compare the bucketed timeline and ranking operators with plain Python per-key reference implementations."""

from collections import Counter
from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, desc, lit

from sharechatter.operators import ranking, timelines
from sharechatter.session import settings
from tests.builders import timestamp_at, make_df
from tests.support import collect_sorted_rows


@pytest.fixture(autouse=True)
def many_blocks(spark):
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "30",
    }
    with settings(spark, no_coalesce_conf):
        yield


@pytest.fixture(params=[1, 2])
def events(spark, request):
    """Return (key, second, id, note) rows with a hot key, a hot timestamp, and times at and near bucket boundaries."""
    rng = Random(request.param)
    seconds = [
        rng.randrange(-15, 30) * 600 + rng.choice([0, 0, -0.25, 1, 300])
        for _ in range(400)
    ]
    seconds[::3] = [1_200] * len(seconds[::3])
    return [
        (
            rng.choice([0, 0, 1, event_id % 40]),
            second,
            event_id,
            rng.choice(["a"] * 6 + ["", None]),
        )
        for event_id, second in enumerate(seconds)
    ]


def make_events_df(events):
    return make_df(
        "key int, time timestamp, id int, note string",
        [(key, timestamp_at(s), *rest) for key, s, *rest in events],
    )


def group_by_key(events):
    return [
        (key, list(rows))
        for key, rows in groupby(sorted(events), key=lambda event: event[0])
    ]


def test_running_sums(events):
    expected = [
        (
            row[2],
            row_number,
            len(rows),
            sum(other[2] for other in rows[:row_number]),
            sum(other[2] for other in rows),
        )
        for _, rows in group_by_key(events)
        for row_number, row in enumerate(rows, 1)
    ]
    sums_df = timelines.running_sums(
        make_events_df(events), "key", ["time", "id"], rows=lit(1), ids=col("id")
    )
    assert collect_sorted_rows(
        sums_df, "id", "rows", "total_rows", "ids", "total_ids"
    ) == sorted(expected)


def test_consecutive_gaps(events):
    expected = Counter(
        (key, round((b[1] - a[1]) * 1e6))
        for key, rows in group_by_key(events)
        for a, b in pairwise(rows)
    )
    gaps_df = (
        timelines.consecutive_gaps(make_events_df(events), "key", "time")
        .groupBy("key", "gap_micros")
        .sum("times")
    )
    assert {
        (key, gap): count for key, gap, count in collect_sorted_rows(gaps_df)
    } == expected


def test_asof_join_forward(events):
    left_events = events[:340]
    right_events = events[340:]
    expected = [
        (
            event_id,
            min(
                (
                    (s, right_id)
                    for k, s, right_id, _ in right_events
                    if k == key and s >= second
                ),
                default=(None, None),
            )[1],
        )
        for key, second, event_id, _ in left_events
    ]
    right_df = make_events_df(right_events).toDF("key", "mark_time", "mark_id", "note")
    joined_df = timelines.asof_join_forward(
        make_events_df(left_events), right_df, "key", "time", ["mark_time", "mark_id"]
    )
    assert collect_sorted_rows(joined_df, "id", "match.mark_id") == expected


def test_add_window_counts(events):
    counts = {(key, second): event_id % 3 for key, second, event_id, _ in events}

    def sum_window(key, second, direction):
        return sum(
            n
            for (k, s), n in counts.items()
            if k == key and 0 < (s - second) * direction <= 1_800
        )

    counts_df = make_df(
        "key int, time timestamp, n int",
        [(key, timestamp_at(second), n) for (key, second), n in counts.items()],
    )
    windowed_df = timelines.add_window_counts(counts_df, "key", "time", "n", 1_800)
    expected = sorted(
        (
            key,
            timestamp_at(second),
            sum_window(key, second, -1),
            sum_window(key, second, 1),
        )
        for key, second in counts
    )
    assert (
        collect_sorted_rows(windowed_df, "key", "time", "before", "after") == expected
    )


def test_bursts_merge_into_sessions(events):
    expected = Counter()
    for key, rows in group_by_key(events):
        start = rows[0][1]
        for previous, event in pairwise([rows[0], *rows]):
            start = event[1] if event[1] - previous[1] > 600 else start
            expected[key, timestamp_at(start)] += 1
    chained_df = timelines.chain_overlapping_spans(
        timelines.aggregate_bursts(make_events_df(events), "key", "time", 600),
        "key",
        600,
    )
    sessions_df = chained_df.groupBy("key", "chain_start").sum("events")
    assert {
        (key, start): size for key, start, size in collect_sorted_rows(sessions_df)
    } == expected


def test_build_version_history(events):
    expected = []
    for key, rows in group_by_key(events):
        runs = [list(run) for _, run in groupby(rows, key=lambda event: event[3])]
        starts = [timestamp_at(run[0][1]) for run in runs] + [None]
        expected += [
            (key, n + 1, run[0][3], starts[n], starts[n + 1], len(run))
            for n, run in enumerate(runs)
        ]
    assert (
        collect_sorted_rows(
            timelines.build_version_history(
                make_events_df(events), "key", "time", "id", ["note"]
            )
        )
        == expected
    )


@pytest.mark.parametrize("k", [3, 1_500])
def test_top_per_key_for_small_and_large_k(spark, k):
    df = spark.range(6_000).selectExpr("id % 3 = 0 AS key", "id")
    expected = [
        (key, rank, row_id)
        for key in (False, True)
        for rank, row_id in enumerate(
            [n for n in range(5_999, -1, -1) if (n % 3 == 0) == key][:k], 1
        )
    ]
    assert (
        collect_sorted_rows(
            ranking.top_per_key(df, ["key"], [desc("id")], k, "rank"),
            "key",
            "rank",
            "id",
        )
        == expected
    )
