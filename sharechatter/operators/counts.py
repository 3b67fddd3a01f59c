"""Progress metrics for collection and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    upper,
)

from sharechatter.functions.scores import has_missing_score, scan_status
from sharechatter.operators.accounts import SCAN_BUDGET


def table_totals(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row with the number of stored ``posts`` and registered ``accounts``."""
    combined = posts.selectExpr("true AS is_post").union(
        accounts.selectExpr("false AS is_post")
    )
    return combined.selectExpr(
        "count_if(is_post) AS posts", "count_if(NOT is_post) AS accounts"
    )


def scan_coverage(accounts: DataFrame, budget: int = SCAN_BUDGET) -> DataFrame:
    """Return one row with scan progress and the number of remaining runs at ``budget`` accounts per run.

    Suspended accounts count as scanned. ``incomplete`` counts scored accounts with a missing score.
    """
    status = scan_status(col("id_str"))
    counts = accounts.agg(
        count("*").alias("total"),
        count("id_str").alias("scanned"),
        *(
            count_if(status == name).alias(name)
            for name in ("pending", "suspended", "scored")
        ),
        count_if((status == "scored") & has_missing_score()).alias("incomplete"),
    )
    return counts.withColumns(
        {
            "scanned_share": try_divide("scanned", "total"),
            "runs_left": ceil(col("pending") / budget),
        }
    )


def join_counts_to_terms(terms: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join per-``term`` counts to the term list. Duplicate terms get the same counts, unmatched terms zeros."""
    count_columns = [
        coalesce(name, lit(0)).alias(name) for name in counts.columns if name != "term"
    ]
    keyed_counts = counts.withColumn("term_key", upper("term")).drop("term")
    joined = terms.withColumn("term_key", upper("term")).join(
        keyed_counts, "term_key", "left"
    )
    return joined.select("term_pos", "term", *count_columns)


def found_per_term(hits: DataFrame, terms: DataFrame) -> DataFrame:
    """Count the posts ``found`` per term, including retweets and posts that are already stored."""
    return join_counts_to_terms(
        terms, hits.groupBy("term").agg(count("*").alias("found"))
    )
