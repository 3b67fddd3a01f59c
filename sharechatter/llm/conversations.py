"""Minimum-cost repair of chat conversation structure, using dynamic programming over a compressed grammar.

Spark sorts each conversation's rows, detects their faults and encodes each row as a symbol. Only the symbols are
sent to Python, where all conversations in a batch share one Re-Pair grammar and one transfer matrix per rule. Spark
then applies the edits, so the texts are shuffled once and stay in the JVM.

A conversation too large for one row is split into parts. Their matrices are multiplied like those of any rule, which
gives each part its entry and exit states, and the parts are then repaired in parallel.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    count,
    expr,
    floor,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from sharechatter.llm.arrays import from_list_array, slice_by_bytes, to_list_array
from sharechatter.llm.transfers import TransferMatrices
from sharechatter.llm.turn_edits import (
    BLANK,
    DUPLICATE,
    END_SYMBOL,
    OUTSIDE_STATE,
    ROLES,
    SOUND,
    ALLOWED_NEXT_ROLES,
    TRUNCATED,
    EditCosts,
    EditSolver,
)
from sharechatter.operators.joins import lookup_join
from sharechatter.scratch import stage

PART_BYTES = 4 << 20

METRIC_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

# Fixed overhead added to each row's size, which caps the row count of a part made of tiny rows.
_ROW_OVERHEAD_BYTES = 1_024

_SYMBOLS_PER_GRAMMAR = 1 << 18
_SAMPLED_CHARS = 1_024


def repair_conversations(
    rows: DataFrame, costs: EditCosts | None = None, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Apply the minimum-cost edits that make each conversation (``conv_id``, ``turn``, ``role``, ``text``) well formed.

    Rows are ordered by turn (nulls first), then role, then text. Each row gets the first fault that applies:
    ``blank``, ``duplicate`` (same role and text as an earlier row), or ``truncated`` (not ending in ``.``, ``!`` or
    ``?``). Blank rows and duplicates must be deleted (D). Others are kept (K), deleted, or relabeled as ``user`` or
    ``assistant`` (R), and empty turns may be inserted (I). Cost ties are broken by the smallest ``audit``.

    Returns one row per conversation. One larger than ``part_bytes`` gets several rows, numbered by ``part`` and with
    ``is_whole`` false. Each row has the ``repaired`` list of ``role`` and ``text``, the ``audit``, the ``cost``, and
    counts of each fault, of ``illegal`` role transitions, and of ``gaps`` (missing turn numbers).

    Only the first letter of a role is significant. A null role or text is treated as empty, and rows with a null
    ``conv_id`` form one conversation. Repeated rows count as duplicates, long texts are never truncated, and empty
    input produces empty output.
    """
    solver = EditSolver(costs or EditCosts())
    turns = rows.selectExpr(
        "struct(conv_id) AS key",
        "bigint(turn) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    large_keys = stage(
        turns.groupBy("key")
        .agg(F.sum(_estimate_row_bytes()).alias("weight"))
        .where(col("weight") > part_bytes)
    )
    if not large_keys.count:
        return _repair_parts(_group_as_single_part(turns), solver)
    small_convs, large_convs = (
        lookup_join(turns, large_keys.rows, ["key"], how, table_rows=large_keys.count)
        for how in ("left_anti", "left_semi")
    )
    return _repair_parts(_group_as_single_part(small_convs), solver).unionByName(
        _repair_parts(_split_into_parts(large_convs, solver, part_bytes), solver)
    )


def extract_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Explode repaired conversations into training-ready rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are renumbered consecutively from 0, and a conversation with no remaining turns produces no rows. Unsplit
    conversations are not shuffled again. Each part's starting offset comes from a window over the part sizes only.
    """
    keyed = repairs.selectExpr("struct(conv_id) AS key", "part", "is_whole", "repaired")
    parts = keyed.where("NOT is_whole")
    sizes = parts.selectExpr("key", "part", "size(repaired) AS size")
    offsets = sizes.selectExpr(
        "key", "part", "sum(size) OVER (PARTITION BY key ORDER BY part) - size AS start"
    )
    with_offsets = (
        keyed.where("is_whole")
        .withColumn("start", lit(0))
        .unionByName(parts.join(offsets, ["key", "part"]))
    )
    turns = with_offsets.selectExpr(
        "key.conv_id", "start", "posexplode(repaired) AS (place, said)"
    )
    return turns.selectExpr(
        "conv_id", "start + place AS turn", "said.role", "said.text"
    )


def build_repair_reports(repairs: DataFrame) -> DataFrame:
    """Return one row per conversation with its metrics, ``audit`` and the SHA-256 of its repaired ``role:text`` lines.

    The digest must be computed sequentially, so all parts of a conversation are streamed through a single task.
    """
    lines = expr(
        "array_join(transform(repaired, turn -> turn.role || ':' || turn.text), '\n')"
    )
    serialized = repairs.select(
        "conv_id",
        "part",
        "is_whole",
        *METRIC_COLUMNS,
        "audit",
        lines.cast("binary").alias("lines"),
    )
    unsplit_reports = serialized.where("is_whole").select(
        "conv_id", *METRIC_COLUMNS, "audit", sha2("lines", 256).alias("repaired_sha256")
    )
    arrow_schema = to_arrow_schema(unsplit_reports.schema)

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_merge_part_reports(conv_parts)}], arrow_schema
            )

    sorted_parts = (
        serialized.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return unsplit_reports.union(
        sorted_parts.mapInArrow(merge_parts, unsplit_reports.schema)
    )


def _estimate_row_bytes() -> Column:
    return (
        octet_length("text").cast("long") + octet_length("role") + _ROW_OVERHEAD_BYTES
    )


def _group_as_single_part(turns: DataFrame) -> DataFrame:
    """Collect each conversation into a single part, sorting by content first so that duplicates are adjacent."""
    by_content = turns.groupBy("key").agg(
        expr("sort_array(collect_list(struct(role, text, turn))) AS rows")
    )
    is_seen_expr = "(get(rows, place - 1).role = row.role AND get(rows, place - 1).text = row.text) IS TRUE AS is_seen"
    sorted_turns_expr = f"sort_array(transform(rows, (row, place) -> struct(row.turn, row.role, row.text, {is_seen_expr})))"
    return _with_symbols(
        by_content.selectExpr("key", f"{sorted_turns_expr} AS turns")
    ).selectExpr(
        "*",
        "0L AS part",
        "true AS is_whole",
        "true AS is_last",
        f"{OUTSIDE_STATE} AS enter",
        f"{OUTSIDE_STATE} AS leave",
        "bigint(NULL) AS turn_before",
        "tinyint(NULL) AS symbol_before",
    )


def _split_into_parts(
    turns: DataFrame, solver: EditSolver, part_bytes: int
) -> DataFrame:
    """Split conversations of any size into parts, each with its boundary states and the preceding turn and symbol."""
    # Spark collects a sample of the range partition keys to the driver, so they include only a prefix of the text.
    salt = when(length("text") < _SAMPLED_CHARS, monotonically_increasing_id())
    partitioned = turns.withColumn("spread", salt).repartitionByRange(
        "key", "turn", "role", left("text", lit(_SAMPLED_CHARS)), "spread"
    )
    index_columns = {
        "place": monotonically_increasing_id(),
        "said": struct("key", "role", sha2("text", 256)),
    }
    indexed = stage(
        partitioned.sortWithinPartitions(*turns.columns)
        .drop("spread")
        .withColumns(index_columns)
    )
    occurrences = indexed.rows.groupBy("said").agg(
        F.min("place").alias("first"), count("*").alias("times")
    )
    duplicates = stage(occurrences.where("times > 1"))
    joined = lookup_join(
        indexed.rows,
        duplicates.rows,
        ["said"],
        "left",
        table_rows=duplicates.count,
        spread_by=["place"],
    )

    bucketed = joined.withColumn(
        "stretch", expr(f"place div {part_bytes // _ROW_OVERHEAD_BYTES + 1}")
    )
    cumulative_bytes = F.sum(_estimate_row_bytes()).over(
        Window.partitionBy("key", "stretch").orderBy("place")
    )
    grouped = bucketed.withColumn("cut", floor(cumulative_bytes / part_bytes)).groupBy(
        "key", "stretch", "cut"
    )
    turns_expr = "sort_array(collect_list(struct(turn, role, text, (place > first) IS TRUE AS is_seen))) AS turns"
    parts = stage(
        _with_symbols(grouped.agg(F.min("place").alias("start"), expr(turns_expr)))
    ).rows
    indexed.discard()

    def compute_transfer_matrices(symbols: pa.Array) -> pa.Array:
        solutions = [
            solver.solve(*from_list_array(symbols[chunk]))
            for chunk in slice_by_bytes(symbols, _SYMBOLS_PER_GRAMMAR)
        ]
        matrices = np.concatenate(
            [np.stack(solution.of_sequences, axis=1) for solution in solutions]
        )
        return to_list_array(matrices.ravel(), np.full(len(matrices), matrices[0].size))

    summaries = parts.select(
        "key",
        "start",
        expr("element_at(turns.turn, -1) AS turn"),
        expr("element_at(symbols, -1) AS symbol"),
        arrow_udf(compute_transfer_matrices, "array<long>")("symbols").alias(
            "matrices"
        ),
    )
    schema = "start long, part long, is_last boolean, enter int, leave int, turn_before long, symbol_before tinyint"
    boundaries = summaries.groupBy("key").applyInArrow(
        lambda conv_parts: _resolve_boundary_states(conv_parts, solver), schema
    )
    return parts.join(boundaries, "start").withColumn("is_whole", lit(False))


def _resolve_boundary_states(parts: pa.Table, solver: EditSolver) -> pa.Table:
    """Find each part's entry and exit states on a conversation's optimal path, using only small per-part summaries."""
    parts, num_parts = parts.sort_by("start"), len(parts)
    cost, rank = (
        from_list_array(parts["matrices"])[0]
        .reshape(num_parts, 2, len(ROLES), len(ROLES))
        .swapaxes(0, 1)
    )
    part_ids, (entry_states, exit_states) = np.arange(num_parts), solver.joints(
        TransferMatrices(cost, rank)
    )
    previous = parts.take(pa.array(part_ids - 1, mask=part_ids == 0))
    return pa.table(
        [
            parts["start"],
            part_ids,
            part_ids == num_parts - 1,
            entry_states,
            exit_states,
            previous["turn"],
            previous["symbol"],
        ],
        ["start", "part", "is_last", "enter", "leave", "turn_before", "symbol_before"],
    )


def _with_symbols(parts: DataFrame) -> DataFrame:
    def encode_turn(row: Column) -> Column:
        is_blank, is_complete = (
            row["text"].rlike(pattern) for pattern in (r"\A\s*+\z", r"[.!?]\s*+\z")
        )
        fault = (
            when(is_blank, BLANK)
            .when(row["is_seen"], DUPLICATE)
            .when(is_complete, SOUND)
            .otherwise(TRUNCATED)
        )
        role = array_position(lit(["s", "u", "a"]), left(row["role"], lit(1)))
        return (fault * len(ROLES) + role).cast("tinyint")

    return parts.withColumn("symbols", transform("turns", encode_turn))


def _repair_parts(parts: DataFrame, solver: EditSolver) -> DataFrame:
    def compute_edits(
        symbols: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        chunks = slice_by_bytes(symbols, _SYMBOLS_PER_GRAMMAR)
        starts = entry_states.to_numpy()
        ends = exit_states.to_numpy()
        return pa.concat_arrays(
            [
                solver.edit(
                    *from_list_array(symbols[chunk]), starts[chunk], ends[chunk]
                )
                for chunk in chunks
            ]
        )

    edits_udf = arrow_udf(
        compute_edits,
        "struct<cost: long, audit: string, plan: array<struct<source: int, role: string>>>",
    )
    terminated_symbols = expr(
        f"if(is_last, array_append(symbols, {END_SYMBOL}Y), symbols)"
    )
    with_edits = parts.withColumn(
        "edits", edits_udf(terminated_symbols, "enter", "leave")
    ).selectExpr(
        "*",
        "array_distinct(array_compact(array_prepend(turns.turn, turn_before))) AS numbers",
        f"transform(array_compact(array_prepend(symbols, symbol_before)), symbol -> symbol % {len(ROLES)}) AS roles",
    )
    allowed_transitions = ", ".join(
        f"({role}, {next_role})"
        for role, next_roles in ALLOWED_NEXT_ROLES.items()
        if role != OUTSIDE_STATE
        for next_role in next_roles
    )
    faults = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    role_expr = "coalesce(step.role, get(turns, step.source).role)"
    text_expr = "coalesce(get(turns, step.source).text, '')"
    return with_edits.selectExpr(
        "key.conv_id",
        "part",
        "is_whole",
        "if(size(numbers) = 0, 0, try_subtract(array_max(numbers), array_min(numbers)) - size(numbers) + 1) AS gaps",
        *(
            f"bigint(size(filter(symbols, symbol -> symbol div {len(ROLES)} = {fault}))) AS {name}"
            for name, fault in faults.items()
        ),
        f"bigint(size(filter(roles, (role, at) -> at > 0 AND (roles[at - 1], role) NOT IN ({allowed_transitions})))) AS illegal",
        "edits.cost",
        "edits.audit",
        f"transform(edits.plan, step -> struct({role_expr} AS role, {text_expr} AS text)) AS repaired",
    )


def _merge_part_reports(parts: Iterator[dict]) -> dict:
    totals = Counter()
    audits = []
    digest = sha256()
    separator = b""
    for part in parts:
        totals.update({name: part[name] or 0 for name in METRIC_COLUMNS})
        audits.append(part["audit"])
        if part["lines"]:
            digest.update(separator + part["lines"])
            separator = b"\n"
    return {**totals, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
