import duckdb
import pytest

from sharechatter import schemas
from sharechatter.jobs import relational
from sharechatter.session import settings
from sharechatter.sources import jdbc
from sharechatter.sources.datasets import read_table, create_temp_store
from sharechatter.sources.store import ACCOUNTS, POSTS
from tests.builders import accounts, timestamp_at, make_df, posts, responses, success
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture
def database(spark):
    with jdbc.open_database(spark) as embedded_db:
        yield embedded_db


def test_jdbc_export_round_trips_all_columns_and_is_idempotent(
    spark, odd_dir, database
):
    store = create_temp_store(spark, odd_dir)
    store.posts.append(posts({"tweet_text_short": "🚀 " * 40_000}))
    for _ in range(2):
        relational.export_to_database(store, database)
    for spec in (POSTS, ACCOUNTS):
        assert_same_rows(
            jdbc.read_jdbc(spark, database, spec), store.table(spec).read()
        )


def test_write_jdbc_recovers_from_primary_key_conflict(spark, database, monkeypatch):
    jdbc.write_jdbc(accounts({1: "first"}), database, ACCOUNTS)
    stale_key_dfs = [make_df("user_id bigint", [])]
    original_stored_keys = jdbc._stored_keys
    monkeypatch.setattr(
        jdbc,
        "_stored_keys",
        lambda *args: (
            stale_key_dfs.pop() if stale_key_dfs else original_stored_keys(*args)
        ),
    )
    jdbc.write_jdbc(accounts({1: "second", 2: None}), database, ACCOUNTS)
    assert collect_sorted_rows(
        jdbc.read_jdbc(spark, database, ACCOUNTS), "user_id", "id_str"
    ) == [(1, "first"), (2, None)]


def test_scores_update_only_pending_accounts_and_only_once(spark, database):
    jdbc.write_jdbc(
        accounts({1: None, 2: None, 3: None, 4: "suspended", 5: "5"}),
        database,
        ACCOUNTS,
    )
    first_responses_df = responses(
        success(1, 0.25),
        success(1, 0.5),
        success(2, error=""),
        {"user_id": 3},
        success(4),
        success(9),
    )
    assert relational.update_pending_accounts(
        database, first_responses_df
    ) == relational.AccountUpdateReport(settled=2, scanned=4, total=5)
    assert (
        relational.update_pending_accounts(
            database, responses(success(1), success(2), success(5))
        ).settled
        == 0
    )
    assert (
        jdbc.update_where_null(
            accounts({5: "changed meanwhile"}), database, ACCOUNTS, ["id_str"], "id_str"
        )
        == 0
    )
    assert collect_sorted_rows(
        jdbc.read_jdbc(spark, database, ACCOUNTS), "user_id", "id_str", "cap_english"
    ) == [
        (1, "1", 0.25),
        (2, "suspended", None),
        (3, None, None),
        (4, "suspended", None),
        (5, "5", None),
    ]


def test_migrates_legacy_database_with_custom_table_and_column_names(
    spark, store, database
):
    legacy_posts = [
        {"tweet_id": 1, "user_id": 7, "search_term": "$AAA", "verified": "False"}
    ]
    legacy_posts += [
        {"tweet_id": 2, "user_id": 8},
        {"tweet_id": 3, "user_id": 9, "tweet_text_short": "RT @a"},
    ]
    make_df(schemas.LEGACY_POST, legacy_posts).withColumnRenamed(
        "search_term", "Term"
    ).write.jdbc(database.url, "old_posts")
    make_df(
        schemas.LEGACY_ACCOUNT, [{"user_id": 7, "id_str": "7", "cap_english": 0.8}]
    ).write.jdbc(database.url, "users")
    with pytest.raises(ValueError, match="lacks these columns: .*search_term"):
        relational.migrate(store, database, relational.LegacyLayout("old_posts"), "UTC")
    assert store.accounts.read().count() == 0

    layout_conf = {"posts_table": "old_posts", "column.search_term": "term"}
    with settings(
        spark,
        {relational.LAYOUT_PREFIX + key: value for key, value in layout_conf.items()},
    ):
        layout = relational.LegacyLayout.from_settings(spark)
    first_report, second_report = (
        relational.migrate(store, database, layout, "UTC") for _ in range(2)
    )
    assert (
        first_report.posts_read,
        first_report.posts_dropped,
        first_report.posts.unreadable["verified"],
    ) == (3, 1, 1)
    assert (
        second_report.posts.new_posts.count,
        second_report.accounts.inserted,
        second_report.accounts.settled,
    ) == (0, 0, 0)
    assert collect_sorted_rows(store.posts.read(), "tweet_id", "search_term") == [
        (1, "$AAA"),
        (2, None),
    ]
    assert collect_sorted_rows(
        store.accounts.read(), "user_id", "id_str", "cap_english"
    ) == [(7, "7", 0.8), (8, None, None)]


def test_reads_connection_settings_from_session_conf(spark):
    # Dummy URL and credentials; no connection is opened.
    jdbc_conf = {
        "url": "jdbc:mysql://db.example/shares",
        "user": "al",
        "password": "made-up",
        "connections": "3",
    }
    with settings(
        spark, {jdbc.SETTING_PREFIX + key: value for key, value in jdbc_conf.items()}
    ):
        database = jdbc.Database.from_settings(spark)
    assert database == jdbc.Database(
        jdbc_conf["url"], {"user": "al", "password": "made-up"}, 3
    )
    assert "made-up" not in repr(database)
    statement = jdbc.build_create_statement(database, POSTS)
    assert statement.startswith(
        "CREATE TABLE posts (`tweet_id` BIGINT NOT NULL, `tweet_id_str` LONGTEXT"
    )
    assert statement.endswith("PRIMARY KEY (`tweet_id`))")


def test_rejects_embedded_database_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(jdbc, "is_single_machine", lambda _spark: False)
    with pytest.raises(RuntimeError, match="every executor"), jdbc.open_database(spark):
        pass
