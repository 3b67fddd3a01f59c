"""Exact copies, found by comparing recipes of content-defined chunks. Uses built-in functions only.

Each text is cut wherever its bytes show a fixed pattern, so equal passages give equal chunks wherever they
stand. Distinct chunks are shuffled once, to verify that no two of them have the same identifier. From then on
a document is its recipe, the ordered list of its chunks' identifiers, at about a fiftieth of its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    decode,
    explode,
    expr,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from sharechatter.llm.documents import drop_rows
from sharechatter.llm.words import WHITE_SPACE
from sharechatter.operators.joins import lookup_join
from sharechatter.scratch import stage

_SHORTEST_CHUNK, _LONGEST_SEARCH = 256, 4096

# A chunk ends at three bytes with these remainders modulo 8: about one place in 512. They stand one byte
# apart, to skip the lead bytes that hardly vary in alphabets such as Greek and Cyrillic.
_BOUNDARY_REMAINDERS = (1, 6, 3)

_BOUNDARY_PATTERN = ".".join(
    "[" + "".join(rf"\x{byte:02X}" for byte in range(remainder, 256, 8)) + "]"
    for remainder in _BOUNDARY_REMAINDERS
)
_CHUNK_PATTERN = f"(?s).{{1,{_SHORTEST_CHUNK}}}+(?:.{{0,{_LONGEST_SEARCH}}}?{_BOUNDARY_PATTERN}|.{{0,{_LONGEST_SEARCH}}}+)"


def find_exact_duplicate_groups(
    docs: DataFrame, fingerprint_bits: int = 64
) -> DataFrame:
    """For every row, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of its group.

    Texts are equal when they are identical without their ASCII white space; a null ``text`` is empty, and a long
    one counts whole. Of equal texts the one with the most code points stays, then the smallest ``doc_id``, nulls
    last. A repeated row counts each time, and at most one of its instances is kept. Fewer ``fingerprint_bits``
    cause more clashes between chunks but never change the result.
    """
    instance = explode(sequence(lit(1), "instances")).alias("instance")
    rows = _resolve_duplicates(docs, fingerprint_bits).select("*", instance)
    return rows.selectExpr(
        "key.doc_id",
        "keep_id",
        "group_size",
        "kept AND instance = 1 AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The one row that stays of each of the :func:`exact_copy_groups`."""
    return drop_rows(
        docs,
        _row_key(),
        _resolve_duplicates(docs, 64).filter("NOT kept OR instances > 1"),
    )


def split_into_chunks(text: Column) -> Column:
    """A text's content-defined chunks, as strings with one character for each of its UTF-8 bytes."""
    return regexp_extract_all(
        decode(text.cast("binary"), "ISO-8859-1"), lit(_CHUNK_PATTERN), 0
    )


def _resolve_duplicates(docs: DataFrame, fingerprint_bits: int) -> DataFrame:
    recipes = stage(_build_chunk_id_sequences(docs, fingerprint_bits)).rows
    claim = expr(
        "struct(-code_points AS shortness, key.doc_id IS NULL AS unnamed, key)"
    )
    groups = recipes.groupBy("recipe").agg(
        F.min(claim)["key"].alias("winner"), F.sum("instances").alias("group_size")
    )
    copied = lookup_join(
        recipes,
        stage(groups.filter("group_size > 1")).rows,
        ["recipe"],
        "left",
        spread_by=["key"],
    )
    return (
        copied.withColumn("winner", coalesce("winner", "key"))
        .fillna({"group_size": 1})
        .selectExpr(
            "key",
            "instances",
            "winner.doc_id AS keep_id",
            "group_size",
            "key = winner AS kept",
            "text_sha256",
        )
    )


def _build_chunk_id_sequences(docs: DataFrame, fingerprint_bits: int) -> DataFrame:
    """An identifier is a chunk's fingerprint and, among different chunks with that fingerprint, its rank."""
    text = coalesce("text", lit(""))
    bare = regexp_replace(text, f"[{WHITE_SPACE}]+", "")
    texts = docs.select(
        _row_key().alias("key"), length(text).alias("code_points"), bare.alias("bare")
    )
    texts = texts.withColumn("text_sha256", sha2("bare", 256))
    pieces = texts.select(
        "*", posexplode_outer(split_into_chunks(col("bare"))).alias("position", "chunk")
    ).drop("bare")
    pieces = pieces.withColumn(
        "fingerprint", shiftright(xxhash64("chunk"), 64 - fingerprint_bits)
    )

    dictionary = pieces.groupBy("fingerprint").agg(collect_set("chunk").alias("chunks"))
    clashes = stage(
        dictionary.filter("size(chunks) > 1").selectExpr(
            "posexplode(sort_array(chunks)) AS (rank, chunk)"
        )
    )
    steps = lookup_join(pieces, clashes.rows, ["chunk"], "left", spread_by=["key"])
    ordered = sort_array(collect_set(struct("position", "fingerprint", "rank")))
    return steps.groupBy("key", "code_points", "text_sha256").agg(
        struct(
            ordered["fingerprint"].alias("fingerprints"), ordered["rank"].alias("ranks")
        ).alias("recipe"),
        count_if(coalesce("position", lit(0)) == 0).alias("instances"),
    )


def _row_key() -> Column:
    """Tells apart rows that share an id, or lack one."""
    return struct("doc_id", xxhash64(coalesce("text", lit(""))).alias("version"))
