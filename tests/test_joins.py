"""Test that salted joins match plain joins and distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from sharechatter.operators import joins
from sharechatter.plans import authors_sql
from sharechatter.plans.catalog import QUERIES
from sharechatter.session import settings
from tests.support import (
    SQL_STATEMENTS,
    assert_same_rows,
    run_reference_sql,
    collect_sorted_values,
)


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_LOOKUP_TILE", 10)
    monkeypatch.setattr(joins, "ROWS_PER_PAIRING_TILE", 2)
    no_broadcast_or_aqe_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, no_broadcast_or_aqe_conf):
        yield


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the rows share one join key and another third have a null key."""
    return spark.range(6_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )


@pytest.fixture
def table(spark):
    return spark.range(0, 9_000, 2).selectExpr("id AS key", "-id AS value")


def get_max_partition_fraction(joined_df):
    partition_sizes = collect_sorted_values(
        joined_df.groupBy(spark_partition_id()).agg(
            count("*").alias("n"), F.max("value")
        ),
        "n",
    )
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(rows, table, how):
    assert_same_rows(
        joins.lookup_join(rows, table, ["key"], how), rows.join(table, "key", how)
    )


def test_hot_and_null_keys_are_distributed_across_partitions(rows, table):
    assert get_max_partition_fraction(rows.join(table, "key", "left")) > 1 / 3
    assert (
        get_max_partition_fraction(joins.lookup_join(rows, table, ["key"], "left"))
        < 1 / 5
    )


def test_hot_keys_beyond_the_limit_are_still_joined(rows, table, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    hot_keys_df = rows.withColumn("key", col("id") % 4)
    assert_same_rows(
        joins.lookup_join(hot_keys_df, table, ["key"]), hot_keys_df.join(table, "key")
    )


@pytest.mark.parametrize(
    "value",
    ["repeat('x', {})", "array_repeat(7L, {})", "struct(binary(repeat('x', {})))"],
)
def test_broadcasts_only_within_row_and_byte_limits(spark, monkeypatch, value):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 5_000)
    small_df, large_df = (
        spark.range(10).selectExpr("id AS key", f"{value.format(size)} AS value")
        for size in (5, 600)
    )
    assert (joins.can_broadcast(small_df, 10), joins.can_broadcast(small_df, 11)) == (
        True,
        False,
    )
    plan = (
        joins.lookup_join(spark.range(5).toDF("key"), large_df, ["key"], table_rows=10)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "Broadcast" not in plan.toString()


def test_repeated_lookup_shuffles_only_the_lookup_table(rows, table):
    with joins.repeated_lookup(rows, ["key"]) as join:
        joined_df = join(table, "left")
        plan_above_cache = (
            joined_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("InMemoryTableScan")[0]
        )
        assert "Exchange" not in plan_above_cache
        assert_same_rows(joined_df, rows.join(table, "key", "left"))


def test_tiled_join_matches_plain_many_to_many_join(spark):
    left_df = spark.range(300).selectExpr("least(id % 9, 3) AS key", "id AS a")
    right_df = spark.range(40).selectExpr("id % 6 AS key", "id % 20 AS b")
    assert_same_rows(
        joins.tiled_join(left_df, right_df, ["key"]), left_df.join(right_df, "key")
    )


SIZE_DEPENDENT_QUERIES = [
    *(
        "link_sharing_rings",
        "approx_lockstep_accounts",
        "propagate_bot_scores",
        "reply_thread_roots",
    ),
]


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_queries_match_reference_sql_with_large_table_join_strategies(
    spark, odd_dir, name
):
    statement = SQL_STATEMENTS.get(name, authors_sql.EXACT_LOCKSTEP_ACCOUNTS)
    assert_same_rows(
        QUERIES[name](spark, odd_dir), run_reference_sql(odd_dir, statement)
    )
