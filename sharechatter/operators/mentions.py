"""Joins shared by most analyses: posts to the tickers they mention, and accounts to their class.

A post's ``search_term`` is only the first term that matched it, so mentions are always counted from ``cashtags``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when

from sharechatter.functions.scores import author_class
from sharechatter.functions.tags import distinct_upper
from sharechatter.operators.joins import join_dimension, lookup_join
from sharechatter.operators.listing import listed_tickers


def explode_symbol_mentions(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per post and mentioned ``symbol``, listed or not, with the given post columns."""
    return posts.select(
        *columns, distinct_upper("cashtags").alias("symbol")
    ).withColumn("symbol", explode("symbol"))


def ticker_mentions(
    posts: DataFrame, listing: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return one row per post and listed ``ticker`` it mentions, with ``tweet_id`` and the given columns."""
    mentions = explode_symbol_mentions(posts, "tweet_id", *columns).withColumnRenamed(
        "symbol", "ticker"
    )
    return join_dimension(mentions, listed_tickers(listing), ["ticker"], "left_semi")


def with_account_class(
    df: DataFrame,
    accounts: DataFrame,
    on: str = "user_id",
    name: str = "author_class",
    census: DataFrame | None = None,
) -> DataFrame:
    """Add the class of the account in column ``on``; unregistered and null accounts are ``unscored``.

    To avoid join skew, either aggregate ``df`` to a bounded number of rows per account first, or pass the
    posts as ``census``, which is used to detect and salt hot keys.
    """
    classes = accounts.select(
        col("user_id").alias(on), author_class(col("cap_english")).alias(name)
    )
    joined = (
        df.join(classes, on, "left")
        if census is None
        else lookup_join(df, classes, [on], "left", census=census)
    )
    return joined.withColumn(name, coalesce(name, lit("unscored")))


def classify_posts(posts: DataFrame, accounts: DataFrame, *columns: str) -> DataFrame:
    """Return ``user_id``, ``tweet_id``, the given columns and ``author_class`` for every post."""
    return with_account_class(
        posts.select("user_id", "tweet_id", *columns), accounts, census=posts
    )


def sum_for_class(class_label: str, column: str) -> Column:
    """Sum ``column`` over rows whose ``author_class`` is ``class_label``; other rows contribute 0."""
    return F.sum(when(col("author_class") == class_label, col(column)).otherwise(0))
