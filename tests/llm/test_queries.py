"""Tests for the predefined queries and the corpus pipeline, run on the sample tables."""

from __future__ import annotations

import html
import os
import re
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sharechatter.llm import queries, queries_sql
from sharechatter.scratch import stage
from tests.llm.corpus import make_df, split_words
from tests.support import assert_same_rows, collect_sorted_rows


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


def run_reference_sql(sql, documents):
    with duckdb.connect() as connection:
        return pa.table(connection.register("documents", documents).sql(sql))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


@pytest.mark.parametrize(
    "name", ["substring_dedup", "jaccard_join", "exact_dedup", "license_labels"]
)
def test_query_matches_reference_sql(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    expected = run_reference_sql(
        getattr(queries_sql, name.upper()), table(data_dir, "documents")
    )
    assert_same_rows(getattr(queries, name)(spark, data_dir), expected)


def test_source_mix_meets_targets(spark, sample_dir):
    mix_pdf = (
        queries.source_mix(spark, sample_dir)
        .toPandas()
        .merge(table(sample_dir, "documents").to_pandas())
    )
    assert list(mix_pdf["size"]) == [len(split_words(text)) for text in mix_pdf.text]
    assert (mix_pdf.taken <= 2 * mix_pdf["size"]).all()
    by_source = mix_pdf.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "first"}
    )
    assert by_source.target.sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert list(by_source.taken) == pytest.approx(list(by_source.target), rel=0.03)
    weights = np.resize([3, 1, 2], len(by_source))
    scale = (by_source.target / weights).max()
    assert list(by_source.target) == pytest.approx(
        list(np.minimum(scale * weights, 2 * by_source["size"]))
    )


def test_bpe_round_trip_digests_match_reference_tokenizer(spark, sample_dir, library):
    expected = []
    for doc in table(sample_dir, "documents").to_pylist():
        token_ids = library.encode(doc["text"], add_special_tokens=False).ids
        packed = np.array(token_ids, "<u4").tobytes()
        decoded = library.decode(token_ids, False).encode()
        expected.append(
            (
                doc["doc_id"],
                len(token_ids),
                sha256(packed).hexdigest(),
                sha256(decoded).hexdigest(),
            )
        )
    assert collect_sorted_rows(queries.bpe_round_trip(spark, sample_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_token_counts_match_reference_tokenizer_per_document(
    spark, tmp_path, library, is_empty
):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (3, "and once more"),
    ]
    rows = (
        []
        if is_empty
        else [*rows, (4, "long " * 100_000), (5, "before<|endoftext|>after")]
    )
    make_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, len(library.encode(text or "", add_special_tokens=False)), True)
        for doc_id, text in rows
    ]
    assert (
        collect_sorted_rows(
            queries.token_counts(spark, str(tmp_path)),
            "doc_id",
            "n_tokens",
            "terminated",
        )
        == expected
    )


def test_listed_url_rules_take_precedence_over_mined_rules(spark, sample_dir):
    rows = queries.url_verdicts(spark, sample_dir).collect()
    assert len(rows) == table(sample_dir, "pages").num_rows
    for row in rows:
        matching_rules = [
            (len(host + path), host + path, verdict)
            for verdict, host, path in queries.URL_RULES
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        mined_fallback = (0, None, "block" if row.mined_rule else "allow")
        assert (row.rule, row.verdict) == max(matching_rules, default=mined_fallback)[
            1:
        ]


def test_quality_classifier_recall_on_held_out_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scores_pdf = queries.quality_scores(spark, data_dir).toPandas()
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores_pdf.doc_id
    ]
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        table(data_dir, "labels").to_pandas()
    )
    recall_by_label = (
        (held_out_pdf.predicted == held_out_pdf.quality)
        .groupby(held_out_pdf.quality)
        .mean()
    )
    assert recall_by_label[1] >= 0.99
    assert recall_by_label[0] >= 0.95


def test_held_out_labels_do_not_leak_into_quality_scores(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    labels_pdf = table(data_dir, "labels").to_pandas()
    is_held_out = [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels_pdf.doc_id
    ]
    labels_pdf.loc[is_held_out, "quality"] ^= 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    pq.write_table(table(data_dir, "documents"), tmp_path / "documents.parquet")
    assert any(is_held_out)
    assert collect_sorted_rows(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(queries.quality_scores(spark, data_dir))


def test_main_texts_extracts_article_content(spark, sample_dir):
    expected = []
    for page in table(sample_dir, "pages").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>.*</article>", page["html"])[0]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(queries.main_texts(spark, sample_dir)) == sorted(
        expected
    )


def test_nearest_neighbor_recall(spark, data_root):
    embeddings = table(f"{data_root}/sf0.1", "embeddings")
    ids = embeddings["vec_id"].to_numpy()
    vectors = np.array(embeddings["embedding"].to_pylist())
    query_indices = np.flatnonzero(ids % 100 == 0)
    neighbors = {
        query: np.argsort(np.linalg.norm(vectors - vectors[query], axis=1))[1:11]
        for query in query_indices
    }
    expected = {
        (ids[query], ids[index])
        for query, indices in neighbors.items()
        for index in indices
    }
    actual = collect_sorted_rows(
        queries.nearest_vectors(spark, f"{data_root}/sf0.1"), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) <= len(expected & set(actual)) / 0.9


def test_each_pipeline_stage_processes_previous_stage_output(
    spark, sample_dir, library
):
    stage_dfs = [queries.read(spark, sample_dir, "documents")]
    for _, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], sample_dir)).rows)
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, filtered, exact_deduped, near_deduped, mixed, encoded = (
        df.toArrow() for df in stage_dfs
    )

    def count_ids(docs, predicate=lambda row: True):
        return Counter(row["doc_id"] for row in docs.to_pylist() if predicate(row))

    labels = table(sample_dir, "labels")
    assert len(
        set(count_ids(labels) & count_ids(filtered))
        ^ set(count_ids(labels, lambda row: row["quality"]))
    ) <= 0.01 * len(labels)
    assert count_ids(exact_deduped) == count_ids(
        run_reference_sql(queries_sql.EXACT_DEDUP, filtered), lambda row: row["kept"]
    )
    components = run_reference_sql(queries_sql.JACCARD_JOIN, exact_deduped)
    assert count_ids(near_deduped) == count_ids(
        components, lambda row: row["doc_id"] == row["component_id"]
    )
    words_before, words_after = (
        sum(len(split_words(text)) for text in docs["text"].to_pylist())
        for docs in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.01)
    assert (
        count_ids(encoded)
        == count_ids(mixed)
        <= count_ids(near_deduped) + count_ids(near_deduped)
    )
    text_by_id = dict(
        zip(mixed["doc_id"].to_pylist(), mixed["text"].to_pylist(), strict=True)
    )
    for row in encoded.to_pylist():
        assert (
            np.frombuffer(row["ids"], "<u2").tolist()
            == library.encode(text_by_id[row["doc_id"]]).ids
        )


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, is_empty):
    rows = [
        (1, None, None),
        (2, "", "a"),
        (3, "same", None),
        (3, "same", None),
        (4, "s a m e", None),
    ]
    rows += [
        (5, "S A M E", None),
        (None, "no id", "a"),
        (6, "long " * 100_000, "b"),
        (7, "other " * 100_000, "b"),
    ]
    docs_df = make_df(
        spark, [] if is_empty else rows, "doc_id long, text string, source string"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, [], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    id_counts = Counter(
        doc_id
        for (doc_id,) in collect_sorted_rows(
            corpus_pipeline.run_pipeline(spark, str(tmp_path)), "doc_id"
        )
    )
    assert id_counts in (
        [{}] if is_empty else [{None: 2, 4: 2, 6: 1, 7: 2}, {None: 2, 4: 2, 6: 2, 7: 1}]
    )
