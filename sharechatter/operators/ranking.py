"""Deduplication, top-k and row numbering that avoid sending a whole key or table to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, pmod, xxhash64

SortOrder = Sequence[Column | str]

_NUM_SALTS = 256


def first_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row per key. Each task keeps only one row per key before the shuffle."""
    return _rank_and_limit(df, keys, order, 1, "_rank").drop("_rank")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``, assuming that rows with equal keys are duplicates."""
    return first_per_key(df, [key], [key])


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows per key, with a one-based rank in ``rank_col``.

    Spark's window group limit keeps ``k`` rows per key in each task before the shuffle, but only up to a
    configured threshold. For larger ``k``, a first pass over salted keys has the same effect.
    """
    if k < 1:
        raise ValueError(f"Cannot keep {k} rows per key.")
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = pmod(xxhash64(*df.columns), lit(_NUM_SALTS))
        df = _rank_and_limit(df, [*keys, salt], order, k, rank_col)
    return _rank_and_limit(df, keys, order, k, rank_col)


def block_offsets(df: DataFrame, block: Column) -> DataFrame:
    """Return each ``_block`` with its ``_offset``, the number of rows in all preceding blocks."""
    block_sizes = df.groupBy(block.alias("_block")).count()
    return block_sizes.select(
        "_block",
        (F.sum("count").over(Window.orderBy("_block")) - col("count")).alias("_offset"),
    )


def number_rows(
    df: DataFrame,
    block: Column,
    order: SortOrder,
    output_col: str,
    offsets: DataFrame | None = None,
) -> DataFrame:
    """Add consecutive zero-based row numbers, ordered by ``block`` and then ``order``.

    Blocks are numbered in parallel; only their row counts go through a single task. Pass a subset of
    :func:`block_offsets` to number only those blocks.
    """
    offsets = block_offsets(df, block) if offsets is None else offsets
    block_row_number = F.row_number().over(Window.partitionBy("_block").orderBy(*order))
    with_offsets = df.withColumn("_block", block).join(offsets, "_block")
    return with_offsets.withColumn(
        output_col, col("_offset") + block_row_number - 1
    ).drop("_block", "_offset")


def split_into_ranges(
    df: DataFrame, order_col: str, num_ranges: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_ranges`` consecutive, roughly equal-sized ranges of a non-null integer column."""
    if num_ranges <= 1:
        return [df]
    value = col(order_col)
    fractions = [index / num_ranges for index in range(1, num_ranges)]
    boundaries = df.agg(percentile_approx(value, fractions, 50 * num_ranges)).first()[
        0
    ] or [0] * len(fractions)
    inner_ranges = [
        df.filter((value > low) & (value <= high)) for low, high in pairwise(boundaries)
    ]
    return [
        df.filter(value <= boundaries[0]),
        *inner_ranges,
        df.filter(value > boundaries[-1]),
    ]


def _rank_and_limit(
    df: DataFrame, keys: SortOrder, order: SortOrder, k: int, rank_col: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k:d}")
