from pathlib import Path

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sharechatter import scratch, session
from sharechatter.operators.spans import BatchRange
from sharechatter.sources.commits import WriteConflictError
from sharechatter.sources.store import Store
from sharechatter.sources.tables import DELETED_COLUMN, TransactionalTable, TableSpec
from tests.builders import accounts, make_df
from tests.support import collect_sorted_rows

NOTES_SPEC = TableSpec("notes", {"key": "bigint", "note": "string"}, ("key",))


def make_notes_df(notes_by_key):
    return make_df(NOTES_SPEC.columns, notes_by_key.items())


WRITE_OPERATIONS = st.tuples(
    st.sampled_from(["insert", "upsert", "delete", "replace", "compact"]),
    st.dictionaries(st.integers(0, 3), st.sampled_from(["a", "b", None]), min_size=1),
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(st.lists(WRITE_OPERATIONS, min_size=5, max_size=7))
def test_write_operations_match_dict_model(spark, tmp_path_factory, operations):
    table, expected = (
        TransactionalTable.create_if_absent(
            spark, str(tmp_path_factory.mktemp("notes")), NOTES_SPEC
        ),
        {},
    )
    for operation, rows in operations:
        if operation == "insert":
            table.append(table.absent(make_notes_df(rows)))
            expected = rows | expected
        elif operation == "upsert":
            table.upsert(make_notes_df(rows))
            expected |= rows
        elif operation == "delete":
            table.upsert(make_notes_df(rows).withColumn(DELETED_COLUMN, lit(True)))
            expected = {key: note for key, note in expected.items() if key not in rows}
        elif operation == "replace":
            table.replace(make_notes_df(rows))
            expected = dict(rows)
        else:
            table.compact()
    assert collect_sorted_rows(table.read()) == sorted(expected.items())


def test_deleted_key_can_be_reinserted(store):
    table = store.table(NOTES_SPEC)
    table.append(make_notes_df({1: "old"}))
    table.upsert(make_notes_df({1: None}).withColumn(DELETED_COLUMN, lit(True)))
    table.append(table.absent(make_notes_df({1: "new"})))
    assert collect_sorted_rows(table.read()) == [(1, "new")]


def test_reopening_store_preserves_rows(spark, store):
    assert (len(store.posts.read().columns), len(store.accounts.read().columns)) == (
        45,
        37,
    )
    store.accounts.append(accounts({1: None}))
    Store(spark, store.root).register_views()
    assert collect_sorted_rows(
        spark.sql("SELECT (SELECT count(*) FROM posts), count(*) FROM accounts")
    ) == [(0, 1)]


def test_store_reads_origin_in_place_without_modifying_it(spark, tmp_path):
    origin = tmp_path / "origin"
    accounts({1: None, 2: None}).write.parquet(str(origin))
    original_files = sorted(origin.iterdir())
    Store(spark, str(tmp_path / "store"), accounts_origin=str(origin)).accounts.upsert(
        accounts({2: "2"})
    )
    reopened_table = Store(spark, str(tmp_path / "store")).accounts
    reopened_table.compact()
    assert collect_sorted_rows(reopened_table.read(), "user_id", "id_str") == [
        (1, None),
        (2, "2"),
    ]
    assert sorted(origin.iterdir()) == original_files


def test_origin_can_be_partitioned_but_not_changed(spark, tmp_path):
    origin = str(tmp_path / "origin")
    path = str(tmp_path / "notes")
    make_notes_df({1: "a", 2: "b"}).write.partitionBy("key").parquet(origin)
    table = TransactionalTable.create_if_absent(spark, path, NOTES_SPEC, origin)
    table.append(make_notes_df({3: "c"}))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b"), (3, "c")]
    with pytest.raises(ValueError, match="exists already"):
        TransactionalTable.create_if_absent(spark, path, NOTES_SPEC, f"{origin}/key=1")


def test_columns_are_matched_by_name(store):
    reordered_df = make_df("note string, other int, key int", [("a", 5, 1)])
    assert collect_sorted_rows(store.table(NOTES_SPEC).append(reordered_df).rows) == [
        (1, "a")
    ]


def test_labelled_write_is_idempotent(store):
    table = store.table(NOTES_SPEC)
    table.append(make_notes_df({1: "a"}), "batch_1")
    retry_result = table.append(make_notes_df({2: "b"}), "batch_1")
    assert (
        collect_sorted_rows(retry_result.rows)
        == collect_sorted_rows(table.read())
        == [(1, "a")]
    )


@pytest.mark.parametrize(
    "write",
    [TransactionalTable.append, TransactionalTable.upsert, TransactionalTable.replace],
)
def test_uncommitted_write_is_invisible_and_later_reported_as_obsolete(
    store, stop_before_saving, write
):
    table = store.table(NOTES_SPEC)
    table.append(make_notes_df({1: "a"}))
    stop_before_saving.add("notes")
    with pytest.raises(InterruptedError):
        write(table, make_notes_df({2: "lost"}))
    assert table.log.obsolete_folders() == []
    table.append(make_notes_df({3: "c"}))
    table.append(make_notes_df({4: "d"}))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (3, "c"), (4, "d")]
    assert len(table.log.obsolete_folders()) == 1


def test_concurrent_inserts_cannot_create_duplicate_keys(store):
    table = store.table(NOTES_SPEC)
    with pytest.raises(WriteConflictError), table.appending(
        table.absent(make_notes_df({1: "slow"}))
    ):
        table.append(table.absent(make_notes_df({1: "fast"})))
    with table.appending(make_notes_df({2: "inserted"})):
        table.upsert(make_notes_df({1: "updated meanwhile"}))
    assert collect_sorted_rows(table.read()) == [
        (1, "updated meanwhile"),
        (2, "inserted"),
    ]


def test_reads_are_snapshot_isolated(store):
    table = store.table(NOTES_SPEC)
    table.append(make_notes_df({1: "a"}))
    snapshot_df = table.read()
    table.replace(make_notes_df({2: "b"}))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(1, "a")],
        [(2, "b")],
    )


def test_range_pruning_does_not_change_lookup_result(store):
    table = store.table(NOTES_SPEC)
    batch_df = make_notes_df({5: "x", 6: "y", 7: "z"})
    table.append(make_notes_df({1: "a", 5: "b", 7: "c", 9: "d"}))
    with session.settings(store.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_sorted_rows(
            table.absent(batch_df, BatchRange(batch_df, "key"))
        ) == [(6, "y")]


def test_staged_data_uses_checkpoint_dir_and_is_removed_on_scope_exit(spark, tmp_path):
    (tmp_path / "someone_elses").write_text("kept")
    spark_conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with session.settings(spark, spark_conf), scratch.scratch_scope():
        staged = scratch.stage(spark.range(4), total=F.sum("id"))
        assert Path(staged.path).is_relative_to(tmp_path)
        assert (staged.count, staged.metrics["total"], staged.rows.count()) == (4, 6, 4)
    assert not Path(staged.path).exists()
    assert (tmp_path / "someone_elses").exists()
