"""Skew-aware joins that stay parallel when one key holds a large share of the rows.

Adaptive query execution splits a skewed key only if both sides come directly from a shuffle, which is not
the case when rows are joined to their own aggregate. These joins detect hot keys and salt them: a hot key's
rows are hashed into salt buckets (tiles), and its rows on the other side are replicated to each tile.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

# This many rows of a few numeric columns, plus this many bytes of variable-width data, fit in well under 200 MB.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 << 20

ROWS_PER_LOOKUP_TILE = 100_000
ROWS_PER_PAIRING_TILE = 1_000

# Only the most frequent keys are salted. Any other key holds under 1/10,000 of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a plain scan is the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(rows: DataFrame) -> bool:
    """Whether the optimizer's estimate of the size is under ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def is_under_broadcast_row_limit(row_count: int) -> bool:
    """Return whether this many narrow rows can be broadcast."""
    return row_count <= BROADCAST_ROWS


def can_broadcast(table: DataFrame, row_count: int) -> bool:
    """Check a table of at most ``row_count`` rows against the broadcast limits. May scan its variable-width columns."""
    if not is_under_broadcast_row_limit(row_count):
        return False
    variable_width_columns = [
        col(f"`{name}`")
        for name, data_type in table.dtypes
        if re.search("string|binary|array<|map<", data_type)
    ]
    if not variable_width_columns or is_small(table):
        return True
    return (
        table.agg(
            F.sum(octet_length(to_json(struct(*variable_width_columns))))
        ).first()[0]
        or 0
    ) <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    table_rows: int | None = None,
    census: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key. Supports inner, left, semi and anti joins.

    The table is broadcast if its row count, ``table_rows``, and its byte size are within the limits, or if Spark
    estimates it to be small. Otherwise hot keys are detected in ``census``, any cheaper source of the same keys,
    which defaults to ``rows``. They are salted by a hash of the ``spread_by`` columns, by default all columns.
    """
    census = rows if census is None else census
    if table_rows is not None and can_broadcast(table, table_rows):
        return rows.join(broadcast(table), list(keys), how)
    if is_small(table) or is_small(census.select(*keys)):
        return rows.join(table, list(keys), how)
    salting = _Salting(census, keys, ROWS_PER_LOOKUP_TILE)
    return salting.join(salting.split(rows, spread_by), table, how)


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join a narrow dimension, such as tickers. Unless Spark estimates it is small, count it and use :func:`lookup_join`."""
    if is_small(dimension):
        return rows.join(broadcast(dimension), list(keys), how)
    return lookup_join(
        rows, dimension, keys, how, table_rows=dimension.count(), spread_by=spread_by
    )


@contextmanager
def repeated_lookup(
    rows: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[..., DataFrame]]:
    """Yield a ``(table, how)`` function that works like :func:`lookup_join`, for use in iterative algorithms.

    Large ``rows`` are salted, shuffled and sorted once, then persisted on the executors, so each iteration
    shuffles only its lookup table.
    """
    if is_small(rows):
        yield lambda table, how="inner": rows.join(table, list(keys), how)
        return
    salting = _Salting(rows, keys, ROWS_PER_LOOKUP_TILE)
    partitioned = salting.place(rows).sortWithinPartitions(*salting.join_keys).persist()
    try:
        yield partial(salting.join, partitioned)
    finally:
        partitioned.unpersist()


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a salted many-to-many inner join, where both sides can have many rows per key.

    A hot key's output is far larger than its input, so tiles are small and are repartitioned across
    tasks even when the inputs would fit in one.
    """
    salting = _Salting(left, keys, ROWS_PER_PAIRING_TILE)
    return salting.join(salting.place(left) if salting.has_hot_keys else left, right)


class _Salting:
    """Salts a DataFrame's hot keys, tracking each key's hash and the number of tiles it needs."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], rows_per_tile: int):
        self._key_hash = xxhash64(*keys).alias("_key_hash")
        tile_counts = rows.groupBy(self._key_hash).agg(
            ceil(count("*") / rows_per_tile).alias("_tiles")
        )
        hot_keys = (
            tile_counts.filter("_tiles > 1")
            .orderBy(desc("_tiles"))
            .limit(MAX_HOT_KEYS)
            .toArrow()
        )
        self.has_hot_keys = hot_keys.num_rows > 0
        self.join_keys = [*keys, "_tile"] if self.has_hot_keys else list(keys)
        self._hot = (
            broadcast(rows.sparkSession.createDataFrame(hot_keys))
            if self.has_hot_keys
            else None
        )

    def split(self, rows: DataFrame, spread_by: Sequence[str] = ()) -> DataFrame:
        if not self.has_hot_keys:
            return rows
        salt = pmod(xxhash64(*(spread_by or rows.columns)), "_tiles")
        return self._with_tiles(rows).select(*rows.columns, salt.alias("_tile"))

    def place(self, rows: DataFrame) -> DataFrame:
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return self.split(rows).repartition(num_partitions, *self.join_keys)

    def join(
        self, salted_rows: DataFrame, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        if self.has_hot_keys:
            table = self._with_tiles(table).select(
                *table.columns, expr("explode(sequence(0, _tiles - 1)) AS _tile")
            )
        return salted_rows.join(table, self.join_keys, how).drop("_tile")

    def _with_tiles(self, rows: DataFrame) -> DataFrame:
        joined = rows.select("*", self._key_hash).join(self._hot, "_key_hash", "left")
        return joined.withColumn("_tiles", coalesce("_tiles", lit(1)))
