"""Small synthetic corpora and brute-force reference implementations of the operators."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Docs = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row size shard bucket count kept score rank copies target chunk signature component ids token".split()


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with extra columns to verify that operators handle column name collisions."""
    return spark.createDataFrame(rows, schema).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, length: int, vocabulary: int = 5_000
) -> list[str]:
    return [
        f"w{rng.randrange(vocabulary)}" + "é" * rng.choice([0, 0, 0, 7])
        for _ in range(length)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(3)] = generate_words(
            rng, rng.randrange(3)
        )
    return words


def remove_repeated_spans(docs: Docs, width: int) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(docs):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        deduplicated[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return deduplicated


def get_shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def compute_near_duplicate_rows(
    docs: Docs, width: int = 5, threshold: str = "0.75"
) -> list[tuple[int, int, int]]:
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in docs}
    min_jaccard = Fraction(threshold)
    component = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        if component[left_id] != component[right_id] and (
            overlap := len(shingles[left_id] & shingles[right_id])
        ):
            if (
                Fraction(
                    overlap, len(shingles[left_id]) + len(shingles[right_id]) - overlap
                )
                >= min_jaccard
            ):
                min_label, max_label = sorted([component[left_id], component[right_id]])
                component = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in component.items()
                }
    return sorted(
        (doc_id, len(shingles[doc_id]), component[doc_id]) for doc_id in shingles
    )


def compute_link_count_rows(
    docs: Docs, width: int = 5, threshold: str = "0.75"
) -> list[tuple[int, int, int]]:
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in docs}
    min_jaccard = Fraction(threshold)
    link_counts = dict.fromkeys(shingles, 0)
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if (
            overlap
            and Fraction(
                overlap, len(shingles[left_id]) + len(shingles[right_id]) - overlap
            )
            >= min_jaccard
        ):
            link_counts[left_id] += 1
            link_counts[right_id] += 1
    return sorted(
        (doc_id, len(shingles[doc_id]), link_counts[doc_id]) for doc_id in shingles
    )
