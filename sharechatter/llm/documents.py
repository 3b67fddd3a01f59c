"""Filter documents by key while preserving their schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, struct, xxhash64

from sharechatter.operators.joins import lookup_join
from sharechatter.operators.ranking import first_per_key
from sharechatter.scratch import stage


def drop_rows(docs: DataFrame, key: Column, flagged_keys: DataFrame) -> DataFrame:
    """Drop documents whose ``key`` is in ``flagged_keys``, retaining one row for each key marked ``kept``.

    Rows are wrapped in a struct to avoid column name collisions. As long as ``flagged_keys`` is small
    enough to broadcast, no text is shuffled.
    """
    staged_keys = stage(flagged_keys.select("key", "kept"), kept=count_if("kept"))
    keyed = docs.select(key.alias("key"), struct("*").alias("row"))
    unflagged = lookup_join(
        keyed,
        staged_keys.rows,
        ["key"],
        "left_anti",
        table_rows=staged_keys.count,
        spread_by=["row.text"],
    )
    if staged_keys.metrics["kept"] == 0:
        return unflagged.select("row.*")
    kept_keys = staged_keys.rows.filter("kept")
    duplicates = lookup_join(
        keyed,
        kept_keys,
        ["key"],
        "left_semi",
        table_rows=staged_keys.metrics["kept"],
        spread_by=["row.text"],
    )
    return unflagged.union(
        first_per_key(duplicates, ["key"], [xxhash64("row.text")])
    ).select("row.*")
