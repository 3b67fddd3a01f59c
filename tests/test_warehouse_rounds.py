"""Tests for capped rounds, scoring runs and imports on the catalog tables. The malformed lines are synthetic."""

import json

import pytest

from sharechatter import schemas
from sharechatter.jobs import warehouse_imports as imports
from sharechatter.jobs import warehouse_rounds as routine
from sharechatter.jobs.archives import DAMAGED_LINES
from sharechatter.jobs.warehousing import LoadReport
from sharechatter.streaming.polling import ROUND_NOTICE_COLUMNS
from sharechatter.streaming.warehousing import follow_rounds
from tests.builders import accounts, make_df, payload, posts, responses, success
from tests.support import collect_sorted_rows

# The retweet counts toward the cap of two and excludes post 1 from round 1, so its round 2 version is stored.
FEED_PAYLOADS = [
    payload(1, "AAA", second=1, retweet_count=1),
    payload(2, "AAA", "BBB", second=2, author=12),
    payload(3, "AAA", second=3, text="RT @a", author=13),
    payload(None, "AAA"),
    payload(1, "BBB", second=1, retweet_count=7, round_no=2),
    payload(2, "BBB", second=2, author=12, retweet_count=9, round_no=2),
    payload(4, "AAA", round_no=3),
]


def stop(*_arguments):
    raise InterruptedError("stopped")


def test_interrupted_scoring_logs_errors_once_and_refresh_applies_later_success(
    warehouse, journal, monkeypatch
):
    warehouse.accounts.insert(accounts({1: None, 2: None, 3: None, 4: "suspended"}))
    responses_df = responses(
        success(1), {"user_id": 2, "error": "timed out"}, success(2, 0.9), success(99)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse.accounts, "rewrite", stop)
        routine.score_accounts(warehouse, journal, responses_df, budget=None)
    assert routine.score_accounts(
        warehouse, journal, responses_df, budget=None
    ) == routine.ScoringRunReport(3, 2, 3, 4)
    assert collect_sorted_rows(
        journal.read(routine.SCAN_ERRORS), "user_id", "error"
    ) == [(2, "timed out")]
    assert [routine.refresh_scores(warehouse, responses_df) for _ in range(2)] == [1, 0]
    scores = collect_sorted_rows(
        warehouse.accounts.read(), "user_id", "id_str", "cap_english"
    )
    assert scores == [
        (1, "1", 0.5),
        (2, "2", 0.9),
        (3, None, None),
        (4, "suspended", None),
    ]


def test_scoring_run_respects_budget(warehouse, journal):
    warehouse.accounts.insert(accounts(dict.fromkeys(range(5))))
    report = routine.score_accounts(
        warehouse, journal, responses(*map(success, range(5))), budget=3, seed=1
    )
    assert report == routine.ScoringRunReport(3, 3, 3, 5)


def test_import_posts_inserts_only_new_non_retweets_and_counts_unparseable_values(
    warehouse,
):
    warehouse.posts.insert(posts({"retweet_count": 5}))
    rows = [
        {"tweet_id": tweet_id, "user_id": 6, "retweet_count": "100+"}
        for tweet_id in (1, 2, 2, None)
    ]
    dump_df = make_df(
        schemas.LEGACY_POST,
        [*rows, {"tweet_id": 3, "user_id": 7, "tweet_text_short": "rt @a"}],
    )
    assert imports.import_posts(warehouse, dump_df) == imports.PostImportReport(
        LoadReport(1, 1), {"retweet_count": 1}
    )
    assert imports.import_posts(warehouse, dump_df) == imports.PostImportReport(
        LoadReport(0, 0), {}
    )
    assert collect_sorted_rows(warehouse.posts.read(), "tweet_id", "retweet_count") == [
        (1, 5),
        (2, None),
    ]


def test_import_accounts_appends_unless_pending_accounts_are_updated(warehouse):
    def import_rows(*rows):
        columns = ("user_id", "id_str", "date_updated_unix", "cap_english")
        dump_df = make_df(
            schemas.LEGACY_ACCOUNT,
            (dict(zip(columns, row, strict=False)) for row in rows),
        )
        report = imports.import_accounts(warehouse, dump_df)
        return report.inserted, report.settled, report.kept

    warehouse.accounts.insert(accounts({1: None, 2: "suspended"}))
    existing_files = set(warehouse.accounts.read().inputFiles())
    assert import_rows((2, "2", 9, 0.5), (3, None), (3, "suspended"), (None, "7")) == (
        1,
        0,
        2,
    )
    assert existing_files < set(warehouse.accounts.read().inputFiles())
    assert import_rows((1, "1", 5, 0.1), (1, "1", 9, 0.8), (1, "suspended")) == (
        0,
        1,
        2,
    )
    scores = collect_sorted_rows(
        warehouse.accounts.read(), "user_id", "id_str", "cap_english"
    )
    assert scores == [(1, "1", 0.8), (2, "suspended", None), (3, "suspended", None)]
