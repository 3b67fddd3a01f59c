import hashlib

import pytest

from sharechatter.jobs import scoring
from sharechatter.operators.accounts import lookup_account, sample_pending
from sharechatter.sources.datasets import read_table, create_temp_store
from sharechatter.sources.store import Store
from tests.builders import BIG_ID, accounts, timestamp_at, responses, success
from tests.support import assert_same_rows, collect_sorted_rows, collect_sorted_values


def test_score_accounts_handles_each_account_status_and_response_type(store):
    store.accounts.append(
        accounts(
            {
                11: None,
                12: None,
                13: "13",
                14: "suspended",
                15: None,
                16: None,
                17: None,
            }
        )
    )
    partial_response = success(16)
    partial_response["result"]["raw_scores"] = None
    responses_df = responses(
        success(11, 0.25, requested_at=timestamp_at(9)),
        success(11, 0.75, requested_at=timestamp_at(0.25)),
        success(12, error=""),
        *(success(user_id) for user_id in (13, 14, 99)),
        partial_response,
        {"user_id": 17},
    )
    assert scoring.score_accounts(store, responses_df) == scoring.ScanReport(
        1, 50_000, 5, 3, 5, 7
    )
    accounts_df = store.accounts.read()
    assert collect_sorted_rows(
        accounts_df,
        "user_id",
        "id_str",
        "date_updated_iso",
        "cap_english",
        "raw_eng_astroturf",
    ) == [
        (11, "11", timestamp_at(0.25), 0.75, 0.125),
        (12, "suspended", None, None, None),
        (13, "13", None, None, None),
        (14, "suspended", None, None, None),
        (15, None, None, None, None),
        (16, "16", timestamp_at(7), 0.5, None),
        (17, None, None, None, None),
    ]
    outcomes_df = store.table(scoring.SCAN_OUTCOMES).read()
    assert collect_sorted_rows(outcomes_df, "user_id", "error") == [
        (11, None),
        (12, ""),
        (16, None),
    ]

    account = accounts_df.filter("user_id = 11").first()
    assert account[2:4] + account[5:8] == ("name11", "en", 1_656_288_000, 0.75, 0.875)
    assert account[8:] == (
        *(base + index / 128 for base in (1, 2, 0.125, 0.25) for index in range(7)),
        None,
    )


@pytest.mark.parametrize("size", [0, 1, 1_700, 5_000])
def test_sample_pending_takes_first_accounts_in_hash_order(spark, size):
    pending_ids = range(BIG_ID, BIG_ID + 3_000)
    ids_in_hash_order = sorted(
        pending_ids,
        key=lambda user_id: hashlib.md5(f"7:{user_id}".encode()).hexdigest(),
    )
    sample_df = sample_pending(
        accounts({1: "", 2: "suspended", **dict.fromkeys(pending_ids)}), size, seed=7
    )
    assert collect_sorted_rows(sample_df, "draw_rank", "user_id") == list(
        enumerate(ids_in_hash_order[:size], 1)
    )


def test_unseeded_samples_differ(spark):
    accounts_df = accounts(dict.fromkeys(range(500)))
    assert collect_sorted_rows(sample_pending(accounts_df, 20)) != collect_sorted_rows(
        sample_pending(accounts_df, 20)
    )


def test_lookup_account(spark):
    accounts_df = accounts({BIG_ID: "suspended", BIG_ID + 1: None})
    assert collect_sorted_rows(lookup_account(accounts_df, BIG_ID + 1)) == [
        (BIG_ID + 1, None, "pending")
    ]
    assert collect_sorted_rows(lookup_account(accounts_df, 5)) == []


def test_interrupted_run_reuses_sample_on_retry(store, stop_before_saving):
    store.accounts.append(accounts(dict.fromkeys(range(50))))
    responses_df = responses(*map(success, range(50)))
    stop_before_saving.add("accounts")
    with pytest.raises(InterruptedError):
        scoring.score_accounts(store, responses_df, budget=5)
    assert store.accounts.read().filter("id_str IS NOT NULL").count() == 0
    sampled_ids = collect_sorted_values(
        store.table(scoring.SCAN_DRAWS).read(), "user_id"
    )
    assert scoring.score_accounts(store, responses_df, budget=5).run_no == 1
    assert (
        collect_sorted_values(
            store.accounts.read().filter("id_str IS NOT NULL"), "user_id"
        )
        == sampled_ids
    )


def test_process_backlog_resumes_from_persisted_state(spark, odd_dir):
    responses_df = read_table(spark, odd_dir, "score_responses")
    baseline_store = create_temp_store(spark, odd_dir)
    resumed_store = create_temp_store(spark, odd_dir)
    reports = scoring.process_backlog(baseline_store, responses_df, runs=2, share=0.4)
    scoring.process_backlog(resumed_store, responses_df, runs=1, share=0.4)
    assert (
        scoring.process_backlog(
            Store(spark, resumed_store.root), responses_df, runs=2, share=0.4
        )
        == reports[1:]
    )
    assert_same_rows(resumed_store.accounts.read(), baseline_store.accounts.read())


def test_refresh_scores_overwrites_all_fields_and_is_idempotent(store):
    store.accounts.append(accounts({1: None, 2: "suspended"}))
    partial_response = success(1, requested_at=timestamp_at(50))
    partial_response["result"]["cap"] = None
    assert (
        scoring.refresh_scores(
            store, responses(success(1), success(2), success(3))
        ).count
        == 2
    )
    newer_responses_df = responses(
        partial_response,
        success(2, 0.9, error="timed out", requested_at=timestamp_at(50)),
    )
    assert [
        scoring.refresh_scores(store, newer_responses_df).count for _ in range(2)
    ] == [1, 0]
    assert collect_sorted_rows(store.accounts.read(), "id_str", "cap_english") == [
        ("1", None),
        ("2", 0.5),
    ]
