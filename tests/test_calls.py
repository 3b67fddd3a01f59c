"""Tests for caller-supplied fetchers and scorers. All external services are faked."""

import json
import os
import time
import uuid

import pytest
from pyspark import TaskContext
from sharechatter.jobs import scoring
from tests.builders import accounts, timestamp_at, make_score_result
from tests.support import collect_sorted_rows, collect_sorted_values


def test_mistyped_score_becomes_null_without_suspending_account(store):
    mistyped_scores = dict(enumerate(["high", "0.5", True, [0.5], 10**400], 1))
    results = {
        user_id: make_score_result(user_id, cap) | {"display_scores": "n/a"}
        for user_id, cap in mistyped_scores.items()
    }
    store.accounts.append(accounts(dict.fromkeys(mistyped_scores)))
    scoring.score_accounts_live(store, results.get)
    saved_rows = collect_sorted_rows(
        store.accounts.read(),
        "id_str",
        "cap_english",
        "display_eng_other",
        "cap_universal",
    )
    assert saved_rows == [
        (str(user_id), None, None, 0.875) for user_id in mistyped_scores
    ]


def test_resuming_after_interruption_does_not_repeat_scorer_calls(
    store, tmp_path, stop_before_saving
):
    def scorer(user_id):
        (tmp_path / f"call-{user_id}-{uuid.uuid4().hex}").touch()
        return {"user": {"user_data": {"id_str": str(user_id)}}}

    store.accounts.append(accounts({1: None, 2: None, 3: None, 4: "4"}))
    stop_before_saving.add("scan_outcomes")
    with pytest.raises(InterruptedError):
        scoring.score_accounts_live(store, scorer, budget=2, calls_per_save=1)
    assert len(store.table(scoring.SCORE_RESPONSES).log.finished()) == 2
    assert [
        scoring.score_accounts_live(store, scorer, budget=2).scanned for _ in range(2)
    ] == [3, 4]
    assert sorted(
        marker_file.name.split("-")[1] for marker_file in tmp_path.glob("call-*")
    ) == ["1", "2", "3"]
    assert (
        len(
            set(
                collect_sorted_values(
                    store.table(scoring.SCORE_RESPONSES).read(), "response_id"
                )
            )
        )
        == 3
    )


def test_empty_response_is_retried_on_next_run(store):
    store.accounts.append(accounts({1: None}))
    assert scoring.score_accounts_live(store, lambda _user_id: None).settled == 0
    assert (
        scoring.score_accounts_live(
            store, lambda _user_id: {"user": {"user_data": {"id_str": "1"}}}
        ).settled
        == 1
    )


def test_worker_crash_does_not_lose_or_duplicate_responses(store):
    def scorer(user_id):
        if user_id == 7 and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return {"user": {"user_data": {"id_str": str(user_id)}}}

    store.accounts.append(accounts(dict.fromkeys(range(20))))
    assert scoring.score_accounts_live(store, scorer, max_concurrency=2).settled == 20
    assert collect_sorted_values(
        store.table(scoring.SCORE_RESPONSES).read(), "user_id"
    ) == list(range(20))
