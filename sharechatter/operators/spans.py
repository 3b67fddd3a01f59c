"""Prune reads of a large table to the value range of a batch."""

from __future__ import annotations

from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from sharechatter.functions.times import MICROS_PER_SECOND
from sharechatter.operators.joins import is_under_broadcast_row_limit, is_small
from sharechatter.scratch import StagedResult, stage


class BatchRange:
    """The lazily computed min/max range of a batch's integer or timestamp column.

    For timestamps, ``margin_seconds`` extends the range on both sides. An empty range matches no rows.
    """

    def __init__(self, batch: DataFrame, column: Column | str, margin_seconds: int = 0):
        self._values = batch.select(column).toDF("value")
        self._margin = margin_seconds * MICROS_PER_SECOND
        self._measure = lambda: self._values.agg(self._extent("value")).first()[0]

    @classmethod
    def several(cls, batch: DataFrame, *columns: str) -> list[BatchRange]:
        """Return one range per column, all computed in a single pass over the batch."""
        ranges = {column: cls(batch, column) for column in columns}
        compute_stats = cache(
            lambda: batch.agg(
                *(ranges[name]._extent(name).alias(name) for name in columns)
            ).first()
        )
        for column, batch_range in ranges.items():
            batch_range._measure = lambda name=column: compute_stats()[name]
        return list(ranges.values())

    @classmethod
    def staged(
        cls, batch: DataFrame, column: str, **metrics: Column
    ) -> tuple[StagedResult, BatchRange]:
        """Stage a batch and compute the range of ``column`` in the same pass."""
        staged = stage(batch, extent=cls(batch, column)._extent(column), **metrics)
        batch_range = cls(staged.rows, column)
        batch_range._measure = lambda: staged.metrics["extent"]
        return staged, batch_range

    def holds(self, column: str) -> Column:
        """Return a range predicate that can be pushed down to Parquet statistics to skip files."""
        return self.overlaps(column, column)

    def may_be_reached_from(self, start_col: str, max_length: int) -> Column:
        """Check whether an interval starting at ``start_col``, at most ``max_length`` long, could overlap the range."""
        low = self._measured.low
        high = self._measured.high
        return col(start_col).between(
            self._constant(None if low is None else low - max_length),
            self._constant(high),
        )

    def overlaps(self, start_col: str, end_col: str) -> Column:
        """Check whether the interval from ``start_col`` to ``end_col`` overlaps the range."""
        low = self._constant(self._measured.low)
        high = self._constant(self._measured.high)
        return (col(end_col) >= low) & (col(start_col) <= high)

    def narrow(self, df: DataFrame, column: str) -> DataFrame:
        """Prune rows that cannot match the batch on ``column``. Small tables are returned unchanged.

        A large table is filtered to the range. If there is no margin and the batch's distinct values are few
        enough to broadcast, it is also semi-joined to them, so that very little of the table is shuffled.
        """
        if is_small(df):
            return df
        in_range = df.filter(self.holds(column))
        if self._margin or not is_under_broadcast_row_limit(self._measured.size):
            return in_range
        batch_keys = broadcast(self._values.toDF("_wanted").distinct())
        return in_range.join(batch_keys, col(column) == col("_wanted"), "left_semi")

    @cached_property
    def _is_time(self) -> bool:
        return self._values.dtypes == [("value", "timestamp")]

    @cached_property
    def _measured(self) -> Row:
        return self._measure()

    def _extent(self, column: str) -> Column:
        value = unix_micros(column) if self._is_time else col(column)
        bounds = (F.min(value) - self._margin).alias("low"), (
            F.max(value) + self._margin
        ).alias("high")
        return struct(*bounds, approx_count_distinct(value).alias("size"))

    def _constant(self, value: int | None) -> Column:
        return (
            timestamp_micros(lit(value).cast("bigint")) if self._is_time else lit(value)
        )
