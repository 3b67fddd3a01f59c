"""Join texts to their matching prefixes without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode, expr, length

from sharechatter.operators.joins import lookup_join
from sharechatter.scratch import stage


def join_matching_prefixes(
    texts: DataFrame, prefixes: DataFrame, key: str
) -> DataFrame:
    """Join each row of ``texts`` to every distinct ``prefix`` with the same ``key`` that its ``text`` starts with.

    Prefixes are indexed by an anchor: a hash of the key and the prefix truncated to a power-of-two length. Each text
    probes the index with its own anchors to get candidate lengths, then is equi-joined on its prefixes of those lengths.
    A key with a million texts and a million prefixes costs about ten rows per text. Null and empty prefixes never match.
    """
    distinct_prefixes = stage(
        prefixes.select(key, "prefix")
        .filter(f"{key} IS NOT NULL AND prefix <> ''")
        .distinct()
    )
    anchor = expr(
        f"xxhash64({key}, left(prefix, shiftleft(1, length(bin(length(prefix))) - 1))) AS _anchor"
    )
    anchor_index = stage(
        distinct_prefixes.rows.groupBy(anchor).agg(
            collect_set(length("prefix")).alias("_lengths")
        ),
        distinct_prefixes.count,
    )

    with_powers = texts.withColumn(
        "_power", expr("explode(sequence(0, length(bin(length(text))) - 1))")
    )
    probes = with_powers.withColumn(
        "_anchor", expr(f"xxhash64({key}, left(text, shiftleft(1, _power)))")
    )
    anchor_matches = lookup_join(
        probes, anchor_index.rows, ["_anchor"], table_rows=anchor_index.count
    )
    with_lengths = anchor_matches.withColumn("_length", explode("_lengths"))
    valid_lengths = with_lengths.filter(
        "_length <= length(text) AND shiftright(_length, _power) = 1"
    )
    candidates = valid_lengths.select(
        *texts.columns, expr("left(text, _length) AS prefix")
    )
    return lookup_join(
        candidates,
        distinct_prefixes.rows,
        [key, "prefix"],
        "left_semi",
        table_rows=distinct_prefixes.count,
    ).select(*candidates.columns)
