"""Time-series operators for event data with heavily skewed keys.

No window here runs over all rows of a key. Rows are ordered within time buckets or equal-sized blocks,
and results that cross a boundary are resolved using one summary row per bucket or block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    pmod,
    spark_partition_id,
    struct,
    unix_micros,
    when,
)

from sharechatter.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    time_bucket,
)
from sharechatter.scratch import stage


def consecutive_gaps(events: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return the gaps between each key's consecutive events as ``gap_micros``, with the row's weight in ``times``."""
    timestamp_counts = events.filter(isnotnull(time_col)).groupBy(key, time_col).count()
    bucketed = timestamp_counts.select(
        key,
        "count",
        unix_micros(time_col).alias("at"),
        time_bucket(col(time_col), SECONDS_PER_HOUR).alias("slice"),
    )
    since_previous = col("at") - lag("at").over(
        Window.partitionBy(key, "slice").orderBy("at")
    )
    within_bucket_gaps = bucketed.withColumn("wait", since_previous).selectExpr(
        key, "stack(2, wait, 1L, 0L, count - 1) AS (gap_micros, times)"
    )
    bucket_bounds = bucketed.groupBy(key, "slice").agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    since_previous_bucket = col("first") - lag("last").over(
        Window.partitionBy(key).orderBy("slice")
    )
    cross_bucket_gaps = bucket_bounds.select(
        key, since_previous_bucket.alias("gap_micros"), lit(1).alias("times")
    )
    return within_bucket_gaps.union(cross_bucket_gaps).filter(
        "gap_micros IS NOT NULL AND times > 0"
    )


def asof_join_forward(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time_col: str,
    right_cols: Sequence[str],
) -> DataFrame:
    """Forward as-of join: add ``match``, the first right row with the same key at or after each left row's time.

    ``right_cols`` lists the fields of the ``match`` struct: the timestamp first, then its tie-breakers.
    """
    right_structs = right.select(
        key, col(right_cols[0]).alias("_time"), struct(*right_cols).alias("_mark")
    )
    unioned = left.withColumn("_time", col(left_time_col)).unionByName(
        right_structs, allowMissingColumns=True
    )
    # A left row's null _mark sorts first, so no right row with the same timestamp lands in an earlier block.
    blocks = _assign_range_blocks(
        unioned, key, "_time", "_mark", *left.drop(key, left_time_col).columns
    )
    at_or_later_window = Window.partitionBy(key, "_block").orderBy(desc("_time"))
    matched = stage(
        blocks.withColumn("match", F.min("_mark").over(at_or_later_window))
    ).rows

    later_blocks_window = (
        Window.partitionBy(key)
        .orderBy(desc("_block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_per_block = matched.groupBy(key, "_block").agg(F.min("_mark").alias("_first"))
    carryover = first_per_block.select(
        key, "_block", F.min("_first").over(later_blocks_window).alias("_next")
    ).filter("_next IS NOT NULL")
    with_carryover = _join_block_carryover(
        matched.filter("_mark IS NULL"), carryover, key
    )
    return with_carryover.select(
        *left.columns, coalesce("match", "_next").alias("match")
    )


def running_sums(
    events: DataFrame, key: str, order: Sequence[str], **measures: Column
) -> DataFrame:
    """Add each measure's cumulative sum per key as ``<name>``, including the current row, and its total per key
    as ``total_<name>``. ``measures`` must be non-null and ``order`` must have no ties.
    """
    block_window = Window.partitionBy(key, "_block")
    cumulative_sums = {
        name: F.sum(measure).over(block_window.orderBy(*order))
        for name, measure in measures.items()
    }
    totals = {
        f"total_{name}": F.sum(measure).over(block_window)
        for name, measure in measures.items()
    }
    partial_sums = stage(
        _assign_range_blocks(events, key, *order).withColumns(cumulative_sums | totals)
    ).rows

    block_totals = partial_sums.select(key, "_block", *totals).distinct()
    key_window = Window.partitionBy(key)
    prior_block_sums = (
        F.sum(total).over(key_window.orderBy("_block")) - col(total) for total in totals
    )
    other_block_sums = (F.sum(total).over(key_window) - col(total) for total in totals)
    offsets = struct(
        *(
            offset.alias(name)
            for name, offset in zip(
                [*measures, *totals],
                [*prior_block_sums, *other_block_sums],
                strict=True,
            )
        )
    )
    carryover = block_totals.select(
        key, "_block", when(count("*").over(key_window) > 1, offsets).alias("_missed")
    ).dropna()
    final_sums = {
        name: col(name) + coalesce(f"_missed.{name}", lit(0))
        for name in [*measures, *totals]
    }
    return (
        _join_block_carryover(partial_sums, carryover, key)
        .withColumns(final_sums)
        .select(*events.columns, *final_sums)
    )


def add_window_counts(
    df: DataFrame, key: str, time_col: str, count_col: str, window_seconds: int
) -> DataFrame:
    """Add ``before`` and ``after``, the sums of ``count_col`` within ``window_seconds`` on each side of a row.

    Expects one row per key and timestamp. The outer bounds are inclusive; the row's own timestamp is excluded.
    Buckets are as long as the window, so the preceding window is the rest of the previous bucket from the
    same offset plus the start of the current bucket. This lets two running sums replace a range join.
    """
    offset = pmod(unix_micros(time_col), lit(window_seconds * MICROS_PER_SECOND))
    shifted = df.withColumn("_shift", explode(lit([-1, 0, 1]))).filter(
        f"_shift = 0 OR {count_col} <> 0"
    )
    bucketed = shifted.withColumns(
        {
            "_slice": time_bucket(col(time_col), window_seconds) + col("_shift"),
            "_offset": offset,
        }
    )
    bucket_window = Window.partitionBy(key, "_slice").orderBy("_offset", "_shift")
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous, current, following = (
        when(col("_shift") == shift, col(count_col)).otherwise(0)
        for shift in (1, 0, -1)
    )
    with_counts = bucketed.withColumns(
        {
            "before": F.sum(previous).over(full_window)
            + F.sum(current - previous).over(running_window)
            - col(count_col),
            "after": F.sum(current).over(full_window)
            + F.sum(following - current).over(running_window),
        }
    )
    return with_counts.filter("_shift = 0").drop("_shift", "_slice", "_offset")


def aggregate_bursts(
    events: DataFrame, key: str, time_col: str, gap_seconds: int
) -> DataFrame:
    """Aggregate events to one row per key and ``gap_seconds`` bucket, with ``start``, ``end`` and ``events``.

    No gap within a bucket can exceed ``gap_seconds``, so these rows are sufficient for sessionization.
    """
    grouped = events.groupBy(
        key, time_bucket(col(time_col), gap_seconds).alias("_slice")
    )
    spans = grouped.agg(
        F.min(time_col).alias("start"),
        F.max(time_col).alias("end"),
        count("*").alias("events"),
    )
    return spans.drop("_slice")


def chain_overlapping_spans(spans: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Add ``chain_start``, shared by spans that overlap or are at most ``gap_seconds`` apart.

    Intended for sessions and :func:`aggregate_bursts` output, whose row count per key is bounded by the time range.
    """
    key_window = Window.partitionBy(key).orderBy("start", "end")
    max_previous_end = F.max(unix_micros("end")).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = (
        unix_micros("start") - max_previous_end <= gap_seconds * MICROS_PER_SECOND
    )
    with_chain_starts = spans.withColumn(
        "chain_start", when(is_continuation, None).otherwise(col("start"))
    )
    return with_chain_starts.withColumn(
        "chain_start", F.max("chain_start").over(key_window)
    )


def build_version_history(
    snapshots: DataFrame,
    key: str,
    time_col: str,
    tie_break_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 history per key: one row per run of consecutive snapshots with equal ``tracked_cols``.

    ``version_no`` starts at 1; ``valid_to`` is the next version's ``valid_from``, or null for the current version.
    """
    blocks = _assign_range_blocks(
        snapshots.select(
            key, time_col, tie_break_col, struct(*tracked_cols).alias("value")
        ),
        key,
        time_col,
        tie_break_col,
    )
    block_window = Window.partitionBy(key, "_block").orderBy(time_col, tie_break_col)
    is_changed = ~col("value").eqNullSafe(lag("value").over(block_window))
    with_run_ids = blocks.withColumn("changed", is_changed).withColumn(
        "run", count_if("changed").over(block_window)
    )
    runs = stage(
        with_run_ids.groupBy(key, "_block", "run", "value").agg(
            F.min(time_col).alias("since"), count("*").alias("seen")
        )
    ).rows

    key_window = Window.partitionBy(key).orderBy("_block")
    block_summaries = runs.groupBy(key, "_block").agg(
        F.max("run").alias("runs"),
        min_by("value", "run").alias("first"),
        max_by("value", "run").alias("last"),
    )
    continues_previous_block = (
        col("first").eqNullSafe(lag("last").over(key_window)).cast("int")
    )
    offsets = block_summaries.withColumn(
        "opened", col("runs") - continues_previous_block
    ).select(
        key, "_block", (F.sum("opened").over(key_window) - col("runs")).alias("earlier")
    )
    with_offsets = _join_block_carryover(
        runs, offsets.filter("earlier > 0"), key
    ).fillna({"earlier": 0})

    # Each run emits two rows: one contributes to its own version, the other closes the previous version.
    stack_expr = "stack(2, earlier + run, value, since, NULL, seen, earlier + run - 1, NULL, NULL, since, 0L)"
    version_parts = with_offsets.selectExpr(
        key, f"{stack_expr} AS (version_no, value, opens, closes, seen)"
    )
    versions = (
        version_parts.filter("version_no > 0")
        .groupBy(key, "version_no")
        .agg(
            F.max("value").alias("value"),
            F.min("opens").alias("valid_from"),
            F.min("closes").alias("valid_to"),
            F.sum("seen").alias("sightings"),
        )
    )
    return versions.select(
        key,
        col("version_no").cast("int"),
        "value.*",
        "valid_from",
        "valid_to",
        "sightings",
    )


def _assign_range_blocks(df: DataFrame, *order: str) -> DataFrame:
    """Range-partition by ``order`` and add the partition id as ``_block``, giving similar sizes despite time skew.

    Boundaries are fixed when the shuffle is planned, so a retried task assigns the same block ids.
    Two plans may choose different boundaries: stage any result that depends on them before reading it twice.
    """
    return df.repartitionByRange(*order).withColumn("_block", spark_partition_id())


def _join_block_carryover(df: DataFrame, carryover: DataFrame, key: str) -> DataFrame:
    """Broadcast-join each key's carryover from other blocks. It is small, as at most one key spans each boundary."""
    return df.join(broadcast(carryover), [key, "_block"], "left")
