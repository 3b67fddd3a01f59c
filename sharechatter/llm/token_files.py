"""Flat token files: consecutive little-endian ids with a separator after each document and no index.

Document boundaries are recovered by scanning for the separator. Files are split into any number of independent
blocks, each searched with a single vectorized operation. A prefix scan over one summary row per block then gives
each block the number of preceding documents and the start offset of the document that continues into it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    decode,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    substring_index,
)

from sharechatter import files
from sharechatter.llm.arrays import to_list_array
from sharechatter.scratch import stage

BLOCK_TOKENS = 1 << 22
DOCS_PER_FILE = 10_000

# Files up to this size are read whole by Spark. Larger files are read in byte ranges.
WHOLE_FILE_BYTES = 64 << 20

# Fixed width of a document id in a names file.
_NAME_CHARS = 20

_BLOCKS_PER_TASK = 16
_BLOCKS_PER_STRETCH = 4096


def write_token_files(
    encoded_df: DataFrame, path: str, separator: int, id_bytes: int = 4
) -> None:
    """Write each row's packed ``ids``, followed by a separator, to a new directory with one file per partition.

    Null ids produce an empty document. Spark's text format passes bytes through unchanged and handles the commit.
    """
    text_df = encoded_df.select(coalesce(col("ids").cast("string"), lit("")))
    text_df.write.options(**_raw_byte_options(separator, id_bytes)).text(path)


def export_documents(
    encoded_df: DataFrame,
    path: str,
    separator: int,
    id_bytes: int = 4,
    docs_per_file: int = DOCS_PER_FILE,
) -> None:
    """Write token files to ``<path>/holds=tokens``, and each file's ``doc_id`` values, in order, to a file with the
    same name in ``<path>/holds=names``. Offsets and lengths are not stored.

    A single task writes and commits both files of a pair, so they stay consistent even if the task is retried.
    """
    indexed_df = encoded_df.withColumn("place", monotonically_increasing_id())
    tokens_expr = "coalesce(string(ids), '')"
    doc_id_expr = f"lpad(coalesce(string(bigint(doc_id)), ''), {_NAME_CHARS})"
    stacked_df = indexed_df.selectExpr(
        "place",
        f"stack(2, 'tokens', {tokens_expr}, 'names', {doc_id_expr}) AS (holds, value)",
    )
    writer = (
        stacked_df.sortWithinPartitions("holds", "place")
        .drop("place")
        .write.partitionBy("holds")
    )
    writer.options(
        maxRecordsPerFile=docs_per_file, **_raw_byte_options(separator, id_bytes)
    ).text(path)
    for partition_value in ("tokens", "names"):
        files.make_folder(encoded_df.sparkSession, f"{path}/holds={partition_value}")


def count_exported_tokens(
    spark: SparkSession, path: str, separator: int, id_bytes: int = 4
) -> DataFrame:
    """Run :func:`count_tokens` on the output of :func:`export_documents` and add each document's ``doc_id``.

    Null and duplicate ids each get their own row. Fails if a token file and its names file have different document
    counts, for example when the separator occurs inside a document.
    """
    records = regexp_extract_all(
        decode("content", "ISO-8859-1"), lit(f"(?s)(.{{{_NAME_CHARS}}}).{{{id_bytes}}}")
    )
    doc_ids_df = _list_files(spark, f"{path}/holds=names").select(
        col("_metadata.file_name").alias("name"),
        posexplode(records).alias("doc_no", "record"),
    )
    counts_df = count_tokens(spark, f"{path}/holds=tokens", separator, id_bytes)
    joined_df = counts_df.withColumn("name", substring_index("file", "/", -1)).join(
        doc_ids_df, ["name", "doc_no"], "full"
    )
    match_check = "assert_true(file IS NOT NULL AND record IS NOT NULL, name || ' has other documents than names') IS NULL"
    return joined_df.filter(match_check).selectExpr(
        "try_cast(trim(record) AS bigint) AS doc_id", *counts_df.columns
    )


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    id_bytes: int = 4,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``file``, ``doc_no``, ``start``, ``n_tokens`` and ``terminated`` for each document under ``path``.

    Documents and tokens are numbered from 0 in each file, and the separator is not counted. Two consecutive
    separators delimit an empty document, and a long document may span any number of blocks. Tokens after a file's
    last separator form a document that is not ``terminated``. A truncated final id is ignored, and an empty file
    produces no rows.

    The path may be on any file system that Spark supports. Files over 64 MB are split across tasks by byte range
    if ``pyarrow.fs`` can also open them; otherwise they are read whole, which Spark supports up to 2 GB.
    """
    if not 0 <= separator < 256**id_bytes or block_tokens < 1:
        raise ValueError(
            f"The separator must fit in {id_bytes} bytes, and a block must hold a token."
        )
    files_df = _list_files(spark, path).filter(col("length") >= id_bytes)
    file_exprs = ["_metadata.file_path AS file", f"length div {id_bytes:d} AS tokens"]
    is_large = col("length") > WHOLE_FILE_BYTES
    last_block = expr(f"(tokens - 1) div {block_tokens:d}")
    large_files = stage(
        files_df.filter(is_large).selectExpr(*file_exprs),
        blocks=F.sum(last_block + 1),
        one=F.min("file"),
    )
    if large_files.count and _supports_range_reads(large_files.metrics["one"]):
        num_partitions = max(
            large_files.metrics["blocks"] // _BLOCKS_PER_TASK,
            spark.sparkContext.defaultParallelism,
        )
        ranges_df = large_files.rows.withColumn(
            "block", explode(sequence(lit(0), last_block))
        ).repartition(num_partitions)
        splits_df = (
            files_df.filter(~is_large)
            .selectExpr(*file_exprs, "content")
            .unionByName(ranges_df, allowMissingColumns=True)
        )
    else:
        splits_df = files_df.selectExpr(*file_exprs, "content", "bigint(NULL) AS block")
    find_ends = partial(
        _find_document_ends,
        separator=separator,
        id_bytes=id_bytes,
        block_tokens=block_tokens,
    )
    blocks = stage(
        splits_df.mapInArrow(
            find_ends, "file string, tokens long, block long, ends array<long>"
        )
    ).rows

    boundaries_df = blocks.join(_scan_block_prefixes(blocks), ["file", "block"])
    boundaries_df = boundaries_df.withColumn(
        "previous", expr("concat(array(previous_end), slice(ends, 1, size(ends) - 1))")
    )
    spans = posexplode(arrays_zip("ends", "previous")).alias("place", "span")
    return boundaries_df.select("file", "tokens", "docs_before", spans).selectExpr(
        "file",
        "docs_before + place AS doc_no",
        "span.previous + 1 AS start",
        "span.ends - span.previous - 1 AS n_tokens",
        "span.ends < tokens AS terminated",
    )


def _raw_byte_options(separator: int, id_bytes: int) -> dict[str, str]:
    line_sep = separator.to_bytes(id_bytes, "little").decode("ISO-8859-1")
    return {"encoding": "ISO-8859-1", "lineSep": line_sep, "compression": "none"}


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )


def _read_range(file_uri: str, start: int, size: int) -> bytes:
    filesystem, file_path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", file_uri))
    with filesystem.open_input_file(file_path) as stream:
        return stream.read_at(size, start)


def _supports_range_reads(file_uri: str) -> bool:
    try:
        return bool(_read_range(file_uri, 0, 1))
    except (OSError, pa.ArrowException):
        return False


def _find_document_ends(
    batches: Iterator[pa.RecordBatch], separator: int, id_bytes: int, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block in which a document ends, with the end offsets. End of file also ends a document.

    Each input row is either a whole file with its ``content``, or a single ``block`` that has not been read yet.
    """
    for batch in batches:
        for row, content in zip(
            batch.drop_columns("content").to_pylist(), batch["content"], strict=True
        ):
            start = (row["block"] or 0) * block_tokens
            size = block_tokens * id_bytes
            data = (
                content.as_buffer()
                if content.is_valid
                else _read_range(row["file"], start * id_bytes, size)
            )
            token_ids = np.frombuffer(data, f"<u{id_bytes}", len(data) // id_bytes)
            for block_start in range(start, start + len(token_ids), block_tokens):
                block_ids = token_ids[block_start - start :][:block_tokens]
                ends = block_start + np.flatnonzero(block_ids == separator)
                if (
                    block_start + len(block_ids) == row["tokens"]
                    and block_ids[-1] != separator
                ):
                    ends = np.append(ends, row["tokens"])
                if len(ends):
                    output_batch = pa.RecordBatch.from_pylist(
                        [row | {"block": block_start // block_tokens}]
                    )
                    yield output_batch.append_column(
                        "ends", to_list_array(ends, np.array([len(ends)]))
                    )


def _scan_block_prefixes(blocks: DataFrame) -> DataFrame:
    """Compute a two-level exclusive prefix scan per file: within buckets of blocks, then over the bucket totals."""
    summaries_df = blocks.selectExpr(
        "file",
        "block",
        f"block div {_BLOCKS_PER_STRETCH} AS stretch",
        "size(ends) AS docs",
        "array_max(ends) AS last",
    )
    totals_df = summaries_df.groupBy("file", "stretch").agg(
        F.sum("docs").alias("docs"), F.max("last").alias("last")
    )

    def exclusive_scan(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        window = (
            Window.partitionBy(*keys[:-1])
            .orderBy(keys[-1])
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        docs_before = coalesce(F.sum("docs").over(window), lit(0))
        return df.select(
            *keys,
            docs_before.alias(f"{prefix}_docs"),
            F.max("last").over(window).alias(f"{prefix}_last"),
        )

    block_scan_df = exclusive_scan(summaries_df, ["file", "stretch", "block"], "near")
    bucket_scan_df = exclusive_scan(totals_df, ["file", "stretch"], "far")
    return block_scan_df.join(bucket_scan_df, ["file", "stretch"]).selectExpr(
        "file",
        "block",
        "near_docs + far_docs AS docs_before",
        "coalesce(near_last, far_last, -1) AS previous_end",
    )
