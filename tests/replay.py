"""Replay recorded tables through a streaming job in batches, restarting the job between batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from sharechatter.operators.ranking import split_into_ranges
from sharechatter.scratch import scratch_path, scratch_scope
from sharechatter.sources.datasets import INPUT_TABLES, read_table
from sharechatter.sources.feeds import stream_feed


def replay_stream(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[..., StreamingQuery],
    order_columns: dict[str, str],
    num_batches: int,
) -> None:
    """Append each table to a feed directory in roughly equal batches, split by its column in ``order_columns``.

    After each batch, the job starts with one stream per table, processes all available data and stops,
    so every batch after the first is handled by a job that resumes from its checkpoint.
    """
    table_batches = [
        split_into_ranges(read_table(spark, data_dir, name), column, num_batches)
        for name, column in order_columns.items()
    ]
    with scratch_scope():
        feed_schemas = {
            scratch_path(spark, "feed"): INPUT_TABLES[name] for name in order_columns
        }
        for batch_dfs in zip(*table_batches, strict=True):
            for batch_df, feed_dir in zip(batch_dfs, feed_schemas, strict=True):
                batch_df.write.mode("append").parquet(feed_dir)
            start_query(
                *(
                    stream_feed(spark, feed_dir, schema)
                    for feed_dir, schema in feed_schemas.items()
                )
            ).awaitTermination()
