import json

import pytest

from sharechatter import cli, commands, schemas
from sharechatter.jobs.relational import LegacyLayout
from sharechatter.session import settings
from sharechatter.sources import jdbc
from sharechatter.sources.store import ACCOUNTS, Store
from tests.builders import (
    accounts,
    make_deliveries_df,
    make_df,
    payload,
    responses,
    success,
)
from tests.support import assert_same_rows, collect_sorted_rows, collect_sorted_values
from tests.test_tickers import LISTING_CSV


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Run a CLI command and return its stdout. ``@name`` expands to a path under ``tmp_path``."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    (tmp_path / "listing.csv").write_text(LISTING_CSV)
    feed_df = make_deliveries_df(
        payload(1, "AAA"),
        payload(2, "aaa", author=12),
        payload(3, "007", author=13, lang="de"),
    )
    feed_df.write.parquet(str(tmp_path / "feed"))
    responses(success(12, 0.9), {"user_id": 11, "error": "gone"}).write.parquet(
        str(tmp_path / "answers")
    )

    def run_command(command_line, *extra_args):
        cli.main(
            [
                *(arg.replace("@", f"{tmp_path}/") for arg in command_line.split()),
                *extra_args,
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_runs_each_stage_separately(spark, run, tmp_path):
    run("prepare-tickers @listing.csv @store/tickers")
    assert "$AAA" in run("collect @store @feed --cap 1 --lang any")
    run("score @store @answers --budget 0")
    assert "scored" in run("status @store --account 12")
    run(
        "sql @store --output @joined",
        "SELECT tweet_id, id_str FROM posts JOIN accounts USING (user_id)",
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "joined"))) == [
        (2, "12"),
        (3, None),
    ]


def test_run_all_then_study_and_export_import_round_trip(spark, run, tmp_path):
    run("run-all @store @listing.csv @feed @answers")
    run("study bot_share @store --output @shares")
    bot_share_df = spark.read.parquet(str(tmp_path / "shares")).filter("posts > 0")
    assert collect_sorted_rows(
        bot_share_df, "ticker", "bot_posts", "suspended_posts"
    ) == [("AAA", 1, 1)]
    assert len(run("compact @store accounts").split()) == 2
    for _ in range(2):
        run("export-legacy @store @export")
    for table in ("posts", "accounts"):
        run(f"import-legacy {table} @other @export/{table}")
        assert_same_rows(
            *(
                Store(spark, str(tmp_path / name)).tables()[table].read()
                for name in ("other", "store")
            )
        )


def test_import_accepts_legacy_search_term_column_name(spark, run, tmp_path):
    legacy_column = LegacyLayout().columns["search_term"]
    make_df(f"tweet_id bigint, {legacy_column} string", [(1, "$AAA")]).write.parquet(
        str(tmp_path / "dump")
    )
    run("import-legacy posts @store @dump")
    assert collect_sorted_values(
        Store(spark, str(tmp_path / "store")).posts.read(), "search_term"
    ) == ["$AAA"]


def test_streaming_commands_drain_the_backlog_and_stop(spark, run, tmp_path):
    run("prepare-tickers @listing.csv @tickers")
    run("ingest @store @feed --tickers @tickers --files-per-batch 2")
    run("track sessions @store @feed")
    run("track-scores @store @answers")
    tables = Store(spark, str(tmp_path / "store")).tables()
    assert collect_sorted_values(tables["accounts"].read(), "id_str") == [
        "12",
        "suspended",
    ]
    assert collect_sorted_values(tables["author_sessions"].read(), "user_id") == [
        11,
        12,
        13,
    ]


def test_backfill_into_store_with_existing_posts(spark, run, tmp_path):
    make_df(schemas.POST, [{"tweet_id": 7, "user_id": 5}]).write.parquet(
        str(tmp_path / "old")
    )
    (tmp_path / "lines.jsonl").write_text(
        "\n".join(json.dumps(payload(tweet_id, "BBB")) for tweet_id in (7, 8))
    )
    run("init @store --posts @old")
    run("prepare-tickers @listing.csv @store/tickers")
    run("backfill @store @lines.jsonl")
    assert "posts_after=2, accounts_before=1, accounts_added=1" in run(
        "maintain @store"
    )


def test_poll_refresh_and_publish_commands(spark, run, tmp_path):
    make_df("round_no int", [(1,)]).write.parquet(str(tmp_path / "notices"))
    (tmp_path / "answers.jsonl").write_text(
        json.dumps(success(11, requested_at="2022-06-01T00:00:00Z"))
    )
    run("prepare-tickers @listing.csv @store/tickers")
    run("poll @store @feed @notices")
    run("score @store @answers.jsonl --file-format archive")
    run("refresh-scores @store @answers")
    run("refresh-counters @store @feed")
    run("track-pairs @store @feed @answers")
    run("publish-study @store @study")
    assert "AAA" in run("reach @store --since 2022-06-01")
    assert "cluster" in run("learn score_clusters @store")
    assert "accepted" in run("screen @feed @screened")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/study/data"), "tweet_id", "cap_english"
    ) == [(1, 0.5), (2, 0.9)]
    tables = Store(spark, str(tmp_path / "store")).tables()
    assert [
        tables[name].read().count()
        for name in ("engagement", "post_score_pairs", "score_clusters")
    ] == [2, 3, 1]


def test_load_database_uses_configured_jdbc_url(spark, run, tmp_path):
    Store(spark, str(tmp_path / "store")).accounts.append(accounts({5: None, 12: None}))
    with pytest.raises(SystemExit, match="url"):
        run("load-database @store")
    with jdbc.open_database(spark) as embedded_db, settings(
        spark, {f"{jdbc.SETTING_PREFIX}url": embedded_db.url}
    ):
        run("load-database @store")
        assert collect_sorted_values(
            jdbc.read_jdbc(spark, embedded_db, ACCOUNTS), "user_id"
        ) == [5, 12]
        assert "scanned=1, total=2" in run("score-database @answers")


def test_runs_stages_on_catalog_tables(spark, run, tmp_path):
    responses({"user_id": 11, "error": "user not found"}).write.parquet(
        str(tmp_path / "later")
    )
    (tmp_path / "ids.txt").write_text("11\n12\n")
    run("prepare-tickers @listing.csv @tickers")
    run("warehouse-load @tables --buckets 2 --by-day")
    assert "posts_added=2, accounts_added=2" in run(
        "warehouse-collect @tables @feed @tickers"
    )
    assert "Settled 2" in run("warehouse-score @tables @answers")
    assert "suspended" in run("warehouse-lookup posts @tables 1,7")
    run("warehouse-purge @tables")
    run("warehouse-compact @tables")
    assert "accounts_erased=1, posts_erased=1" in run("warehouse-erase @tables @later")
    run("warehouse-lookup accounts @tables @ids.txt --output @found")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "found")), "row_key", "found"
    ) == [(11, False), (12, True)]
    assert "0.9" in run(
        "warehouse-sql @tables", "SELECT cap_english FROM sharechatter.accounts"
    )


def test_live_commands_accept_client_and_quota(spark, run, tmp_path):
    # Use builtins as stub clients: list returns the search term's characters and len always fails.
    run("prepare-tickers @listing.csv @store/tickers")
    assert "failed_searches" in run("poll-live @store builtins:list --quota 1000/1")
    store = Store(spark, str(tmp_path / "store"))
    assert "$" in collect_sorted_values(
        store.tables()["bad_payloads"].read(), "payload"
    )
    store.accounts.append(accounts({5: None}))
    assert "scanned=1, total=1, calls=1" in run(
        "score-live @store builtins:len --quota 1000/1"
    )


def test_streaming_live_and_study_commands_on_catalog_tables(spark, run, tmp_path):
    # Use builtins as stub clients: list returns the search term's characters and len always fails.
    run("prepare-tickers @listing.csv @tickers")
    run("warehouse-load @tables --buckets 2 --database live")
    run("warehouse-ingest @tables @feed @tickers --database live")
    assert "failed_searches" in run(
        "warehouse-poll-live @tables @journal builtins:list @tickers --database live"
    )
    assert "settled=2" in run(
        "warehouse-score-live @tables @journal builtins:len --quota 1000/1 --database live"
    )
    run("warehouse-study bot_share @tables @tickers --output @shares --database live")
    bot_share_df = spark.read.parquet(str(tmp_path / "shares")).filter("posts > 0")
    assert collect_sorted_rows(bot_share_df, "ticker", "suspended_posts") == [
        ("AAA", 2)
    ]


def test_poll_backfill_and_import_write_to_catalog_tables(spark, run, tmp_path):
    make_df("round_no int", [(1,)]).write.parquet(str(tmp_path / "notices"))
    make_df(schemas.LEGACY_POST, [{"tweet_id": 9, "user_id": 14}]).write.parquet(
        str(tmp_path / "posts")
    )
    make_df(schemas.LEGACY_ACCOUNT, [{"user_id": 14, "id_str": "14"}]).write.parquet(
        str(tmp_path / "accounts")
    )
    (tmp_path / "lines.jsonl").write_text(json.dumps(payload(8, "BBB")))
    (tmp_path / "scores.jsonl").write_text(
        json.dumps(success(11, requested_at="2022-06-01T00:00:00Z"))
    )
    run("prepare-tickers @listing.csv @tickers")
    for command_line, expected_output in (
        ("load @tables --buckets 2", ""),
        ("poll @tables @journal @feed @notices @tickers --cap 1", "$AAA"),
        ("backfill @tables @journal @lines.jsonl @tickers", "posts_added=1"),
        ("import posts @tables @posts", "posts_added=1"),
        ("import accounts @tables @accounts", ""),
        (
            "score-run @tables @journal @scores.jsonl --file-format archive",
            "attempted=2, settled=1",
        ),
        ("refresh @tables @answers", "Refreshed 1"),
    ):
        assert expected_output in run(f"warehouse-{command_line} --database routine")
    joined_df = spark.sql(
        "SELECT tweet_id, id_str FROM routine.posts JOIN routine.accounts USING (user_id)"
    )
    assert collect_sorted_rows(joined_df) == [(2, "12"), (8, "11"), (9, "14")]


def test_rejects_missing_store_and_wrong_input_schema(run, tmp_path):
    with pytest.raises(SystemExit, match="no store"):
        run("status @stroe")
    assert not (tmp_path / "stroe").exists()
    with pytest.raises(ValueError, match="arrival_id"):
        run("collect @store @answers")


def test_lists_and_runs_predefined_query(run, sample_dir):
    assert "query scan_coverage" in run("list-queries")
    assert "runs_left" in run("query scan_coverage", sample_dir)


@pytest.mark.parametrize(
    "command", commands.COMMANDS, ids=lambda command: command.__name__
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out
