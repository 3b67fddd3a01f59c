"""Five-stage pipeline that turns raw documents into tokenised training data.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except
the last preserve the input columns. Null text is treated as an empty string, text is never truncated, and an
empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sharechatter.llm import bpe, queries
from sharechatter.llm.exact_copies import drop_exact_duplicates
from sharechatter.llm.near_copies import drop_near_duplicates
from sharechatter.scratch import (
    shuffle_cleanup,
    scratch_path,
    scratch_scope,
    write_measured,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    Nothing is dropped if there are no labels. Rows are classified by text alone, so duplicate rows are either
    all kept or all dropped.
    """
    return queries.train_quality_model(spark, sf_dir).keep_good(
        docs, queries.MIN_QUALITY
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Rows with blank text or a null id are retained."""
    return drop_near_duplicates(docs, width=5, threshold=0.75)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source meets its target, dropping blank texts.

    Each document is sampled at most twice and keeps its id. Duplicate input rows are all counted, and rounding
    is applied to each row separately.
    """
    return queries.build_training_mixture(docs).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row into ``doc_id``, ``n_tokens``, two-byte token ``ids`` and a SHA-256 of the decoded text.

    Duplicate rows, such as documents upsampled by the source mix, are each encoded separately.
    """
    encoded = bpe.encode(
        docs, queries.load_word_vocabulary(), id_bytes=2, with_decoded=True
    )
    return encoded.selectExpr(
        "doc_id", "n_tokens", "ids", "sha2(decoded, 256) AS decoded_sha256"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        path = scratch_path(spark, stage_name)
        with scratch_scope(), shuffle_cleanup(spark):
            docs = write_measured(stage_fn(spark, docs, sf_dir), path).rows
    return docs
