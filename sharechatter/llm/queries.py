"""Predefined queries, each applying one operator with production settings to a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    expr,
    inline,
    length,
    lit,
    pmod,
    regexp_replace,
    sha2,
    struct,
    xxhash64,
)

from sharechatter.llm import bpe, url_filter
from sharechatter.llm.alignment import build_link_index
from sharechatter.llm.exact_copies import find_exact_duplicate_groups
from sharechatter.llm.extraction import extract_main_text
from sharechatter.llm.licenses import scan_licenses
from sharechatter.llm.mixing import Mixture, assign_cyclic_weights, fit_mixture
from sharechatter.llm.near_copies import near_copy_groups
from sharechatter.llm.neighbours import find_nearest_neighbours
from sharechatter.llm.quality import QualityModel, fit_quality_model
from sharechatter.llm.repeats import remove_repeats
from sharechatter.llm.token_files import count_exported_tokens, export_documents
from sharechatter.llm.tokenizer_pairs import TokenizerPair
from sharechatter.llm.vocabulary import Vocabulary
from sharechatter.llm.words import normalize_whitespace
from sharechatter.scratch import scratch_path, stage
from sharechatter.sources.datasets import table_path

MIN_QUALITY = 0.7

# This id is outside the vocabulary, so text containing a literal end-of-text token still counts as one document.
TOKEN_SEPARATOR = 0xFFFF

# Curated URL rules as (verdict, host, path).
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word spans that occur earlier in the corpus, and return word counts and a digest per document."""
    deduplicated = remove_repeats(read(spark, data_dir, "documents"), min_words=20)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return near_copy_groups(read(spark, data_dir, "documents"), width=5, threshold=0.75)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    allocations = build_training_mixture(
        read(spark, data_dir, "documents")
    ).allocations()
    return allocations.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep from each group."""
    return find_exact_duplicate_groups(read(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read(spark, data_dir, "documents"), load_word_vocabulary(), with_decoded=True
    )
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded.select("doc_id", "n_tokens", *digests)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus to flat token files and return each document's token count and position."""
    path = scratch_path(spark, "tokens")
    format_options = {"separator": TOKEN_SEPARATOR, "id_bytes": 2}
    export_documents(
        bpe.encode(
            read(spark, data_dir, "documents"), load_word_vocabulary(), id_bytes=2
        ),
        path,
        **format_options,
    )
    # Keep only the part number and file counter, since the rest of the path varies between runs.
    file_id = regexp_replace("file", r".*/(part-\d+).*(c\d+)\.txt$", "$1-$2").alias(
        "file"
    )
    return count_exported_tokens(spark, path, **format_options).select(
        "doc_id", "n_tokens", file_id, "doc_no", "start", "terminated"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page, using URLs matched by the curated rules as labels for mining additional rules.

    A third of the labelled URLs is held out, and mined rules are applied only if they pass validation on that set.
    """
    pages = read(spark, data_dir, "pages")
    rules = spark.range(1).select(
        inline(array(*(struct(*map(lit, rule)) for rule in URL_RULES)))
    )
    labelled_urls = stage(
        url_filter.apply_listed_rules(pages, rules.toDF("verdict", "host", "path"))
    ).rows
    is_held_out = pmod(xxhash64("url"), lit(3)) == 0
    mined_rules = url_filter.mine_rules(labelled_urls.filter(~is_held_out)).confirmed(
        labelled_urls.filter(is_held_out)
    )
    return url_filter.filter_urls(pages, labelled_urls, mined_rules)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label, and whether it was held out from training."""
    score = train_quality_model(spark, data_dir).score("text")
    scored = read(spark, data_dir, "documents").select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding."""
    vectors = read(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the aligned pairs by corpus frequency."""
    digest = expr("if(groups = '', '', sha2(groups, 256)) AS groups_sha256")
    scored = build_link_index(
        read(spark, data_dir, "documents"), load_tokenizer_pair(), digest
    ).scored_documents()
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses by exact phrase or by matching at least 90% of a standard notice's words."""
    return scan_licenses(read(spark, data_dir, "documents"), threshold=0.9).verdicts()


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the named Parquet table in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, holding out a quarter of them."""
    labels = (
        read(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .selectExpr("doc_id", "quality AS label")
    )
    return fit_quality_model(read(spark, data_dir, "documents"), labels)


def build_training_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture of 1.5x the corpus size, with cyclic source weights 3, 1, 2 and at most two copies per document."""
    return fit_mixture(
        docs, assign_cyclic_weights(docs, [3.0, 1.0, 2.0]), scale=1.5, max_copies=2
    )


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the lowercase vocabulary with end-of-word markers from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Vocabulary(_tokenizer_path("word_bpe_49k.json", tokenizer_dir))


def load_tokenizer_pair(tokenizer_dir: str | None = None) -> TokenizerPair:
    """Load the byte-level and SentencePiece tokenizers from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    filenames = ("byte_bpe_50k.json", "piece_bpe_32k.model")
    return TokenizerPair(*(_tokenizer_path(name, tokenizer_dir) for name in filenames))


def _tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2
