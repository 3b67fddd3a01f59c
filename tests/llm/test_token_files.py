from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from sharechatter.llm import token_files
from sharechatter.llm.token_files import (
    count_exported_tokens,
    count_tokens,
    export_documents,
    write_token_files,
)
from tests.support import collect_sorted_rows

SEPARATOR_TOKEN_ID = 0xC450


def split(token_ids):
    docs, start = [], 0
    for position, token in enumerate(token_ids):
        if token == SEPARATOR_TOKEN_ID:
            docs.append((len(docs), start, position - start, True))
            start = position + 1
    return docs + [(len(docs), start, len(token_ids) - start, False)] * (
        start < len(token_ids)
    )


@pytest.mark.parametrize(
    ("id_bytes", "block_tokens"), [(2, 1), (2, 7), (4, 64), (4, 10**6)]
)
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path, monkeypatch, id_bytes, block_tokens
):
    monkeypatch.setattr(token_files, "_BLOCKS_PER_STRETCH", 5)
    # Depending on id_bytes, one or both of the two largest files are read in byte ranges.
    monkeypatch.setattr(token_files, "WHOLE_FILE_BYTES", 1_000)
    # When adjacent, the first two IDs contain the separator's bytes at an odd (unaligned) offset.
    tokens = [0x5000, 0x00C4, 7, SEPARATOR_TOKEN_ID]
    files = {
        "random.bin": random.Random(1).choices(tokens, k=300),
        "one long.bin": [1] * 700 + [SEPARATOR_TOKEN_ID, SEPARATOR_TOKEN_ID] + [2] * 90,
        "only_separators.bin": [SEPARATOR_TOKEN_ID] * 3,
        "no_separator.bin": [3] * 64,
        "empty.bin": [],
    }
    for name, ids in files.items():
        (tmp_path / name).write_bytes(
            np.array(ids, f"<u{id_bytes}").tobytes() + b"\x01" * (name == "random.bin")
        )
    actual = collect_sorted_rows(
        count_tokens(spark, str(tmp_path), SEPARATOR_TOKEN_ID, id_bytes, block_tokens)
    )
    expected = [
        (name.replace(" ", "%20"), *doc)
        for name, ids in sorted(files.items())
        for doc in split(ids)
    ]
    assert [(path.rpartition("/")[2], *rest) for path, *rest in actual] == expected


def test_written_files_contain_only_token_ids_and_separators(spark, tmp_path):
    docs = [[10, 13, 0x0A0D, 0xFFFE], [], None, [5], [5], list(range(40_000))]
    rows = [
        (None if ids is None else np.array(ids, "<u2").tobytes(), "extra")
        for ids in docs
    ]
    path = tmp_path / "tokens"
    write_token_files(
        spark.createDataFrame(rows, "ids binary, value string").coalesce(1),
        str(path),
        SEPARATOR_TOKEN_ID,
        2,
    )
    (part_file,) = path.glob("part-*")
    assert np.fromfile(part_file, "<u2").tolist() == [
        token for ids in docs for token in [*(ids or []), SEPARATOR_TOKEN_ID]
    ]
    assert collect_sorted_rows(
        count_tokens(spark, str(path), SEPARATOR_TOKEN_ID, 2), "doc_no", "n_tokens"
    ) == list(enumerate(len(ids or []) for ids in docs))


def test_reads_from_hadoop_only_filesystem(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "WHOLE_FILE_BYTES", 2)
    (tmp_path / "tokens.bin").write_bytes(
        np.array([1, 2, SEPARATOR_TOKEN_ID, 3], "<u2").tobytes()
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tokens.link./data", tmp_path.as_uri()
    )
    assert collect_sorted_rows(
        count_tokens(spark, "viewfs://tokens/data", SEPARATOR_TOKEN_ID, 2),
        "doc_no",
        "n_tokens",
    ) == [(0, 2), (1, 1)]


def test_export_preserves_doc_ids_across_multiple_files(spark, tmp_path):
    docs_df = spark.range(500).selectExpr(
        "id AS doc_id", "binary(repeat('ab', id)) AS ids", "0 AS place", "0 AS holds"
    )
    export_documents(
        docs_df.repartition(3),
        f"{tmp_path}/out",
        SEPARATOR_TOKEN_ID,
        2,
        docs_per_file=70,
    )
    counts_df = count_exported_tokens(spark, f"{tmp_path}/out", SEPARATOR_TOKEN_ID, 2)
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == [
        (doc_id, doc_id) for doc_id in range(500)
    ]
    assert counts_df.select("file").distinct().count() == 9


def test_count_raises_on_separator_inside_exported_document(spark, tmp_path):
    docs_df = spark.createDataFrame(
        [(1, np.array([5, SEPARATOR_TOKEN_ID, 6], "<u2").tobytes())],
        "doc_id long, ids binary",
    )
    export_documents(docs_df, f"{tmp_path}/out", SEPARATOR_TOKEN_ID, 2)
    with pytest.raises(SparkRuntimeException, match="other documents than names"):
        count_exported_tokens(spark, f"{tmp_path}/out", SEPARATOR_TOKEN_ID, 2).collect()


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), SEPARATOR_TOKEN_ID).collect() == []
