"""Load JSON Lines archives. Corrupt lines are quarantined and never fail the job."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit, xxhash64

from sharechatter.functions.scores import is_usable
from sharechatter.functions.text import is_retweet
from sharechatter.jobs.collection import add_posts
from sharechatter.operators.ranking import first_per_key
from sharechatter.operators.search import first_originals, match_terms
from sharechatter.operators.spans import BatchRange
from sharechatter.schemas import SCORE_RESPONSE
from sharechatter.scratch import stage
from sharechatter.sources.json_lines import DAMAGED, read_posts
from sharechatter.sources.store import Store
from sharechatter.sources.tables import TableSpec

log = logging.getLogger(__name__)

DAMAGED_LINES = TableSpec(
    "damaged_lines",
    {
        "file_name": "string",
        "bad_line": "string",
        "status": "string",
        "occurrences": "bigint",
    },
    ("file_name", "bad_line"),
)


def quarantine_corrupt_lines(store: Store, parsed_lines: DataFrame) -> DataFrame:
    """Write corrupt lines to ``damaged_lines`` with their file name and reason, and return all input lines.

    The returned rows are staged so that the JSON is parsed only once.
    """
    lines = stage(parsed_lines).rows
    _write_corrupt_lines(store, lines)
    return lines


def backfill_folder(
    store: Store, folder: str, terms: DataFrame, lang: str | None = "en"
) -> DataFrame:
    """Run :func:`backfill` on the archive files under ``folder``, read in path order."""
    return backfill(store, read_posts(store.spark, folder), terms, lang)


def backfill(
    store: Store, parsed_lines: DataFrame, terms: DataFrame, lang: str | None = "en"
) -> DataFrame:
    """Insert the archive's new original posts that match a term, using the first matching line of each.

    Returns the inserted posts with their source ``file_name``. The load is idempotent.
    The archive is parsed once, and only matching original posts and corrupt lines are staged.
    """
    lines, id_range = BatchRange.staged(
        filter_archive_lines(parsed_lines, terms, lang), "id"
    )
    _write_corrupt_lines(store, lines.rows)
    new_posts = stage(store.posts.absent(extract_posts(lines.rows), id_range)).rows
    add_posts(store, new_posts)
    return new_posts


def load_archived_responses(store: Store, parsed_lines: DataFrame) -> DataFrame:
    """Quarantine the corrupt lines of a score archive and return its responses (see :func:`extract_responses`)."""
    return extract_responses(quarantine_corrupt_lines(store, parsed_lines))


def filter_archive_lines(
    parsed_lines: DataFrame, terms: DataFrame, lang: str | None
) -> DataFrame:
    """Keep the lines a backfill needs: corrupt lines, and one row per original post and matching term."""
    is_match = (
        isnotnull("term")
        & ~is_retweet("text")
        & (lit(True) if lang is None else col("lang") == lang)
    )
    return match_terms(parsed_lines, terms, keep_unmatched=True).filter(
        is_match | _is_corrupt()
    )


def extract_posts(filtered_lines: DataFrame) -> DataFrame:
    """Return one row per post, built from its first line and including that line's ``file_name``."""
    return first_originals(
        filtered_lines.filter(~_is_corrupt()), ["line_id"], keep=["file_name"]
    )


def summarise_corrupt_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the distinct corrupt lines per file, with their ``status`` and number of ``occurrences``."""
    grouped = parsed_lines.filter(_is_corrupt()).groupBy(
        "file_name", "bad_line", "status"
    )
    return grouped.agg(count("*").alias("occurrences"))


def extract_responses(parsed_lines: DataFrame) -> DataFrame:
    """Convert the usable lines of a score archive into responses for the scoring jobs.

    Rows are deduplicated by account and request timestamp, keeping the first in read order. Archived responses
    have no id, so ``response_id`` is a hash of those two columns and is stable across loads.
    """
    key_columns = ["user_id", "requested_at"]
    deduplicated = first_per_key(
        parsed_lines.filter(is_usable()), key_columns, ["line_id"]
    )
    return deduplicated.withColumn("response_id", xxhash64(*key_columns)).select(
        *SCORE_RESPONSE
    )


def _is_corrupt() -> Column:
    return col("status").isin(*DAMAGED)


def _write_corrupt_lines(store: Store, lines: DataFrame) -> None:
    quarantine_table = store.table(DAMAGED_LINES)
    written = quarantine_table.append(
        quarantine_table.absent(summarise_corrupt_lines(lines))
    )
    log.info("Quarantined %d different damaged lines.", written.count)
