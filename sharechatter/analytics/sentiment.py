"""Lexicon-based sentiment scoring and daily sentiment metrics."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    explode_outer,
    expr,
    from_json,
    lit,
    lower,
)

from sharechatter.functions.text import tokenize_words
from sharechatter.functions.times import utc_date
from sharechatter.operators.joins import join_dimension
from sharechatter.operators.mentions import explode_symbol_mentions, with_account_class

Lexicon = Mapping[str, float] | DataFrame

# Small default lexicon of bullish and bearish trading terms.
MARKET_LEXICON = {
    **dict.fromkeys(("buy", "strong", "solid", "promising", "better", "breakout"), 1),
    **dict.fromkeys(("sell", "sold", "weak", "shaky", "worse", "overdone"), -1),
}


def score_post_sentiment(
    posts: DataFrame, lexicon: Lexicon = MARKET_LEXICON, *columns: str
) -> DataFrame:
    """Return ``tweet_id``, the given columns and the ``tone`` (1 or -1) of every non-neutral post.

    The tone is the sign of the summed weights of the post's words, including repeats; cashtags, mentions and links
    are ignored. The ``lexicon`` is a mapping, or a DataFrame of any size with ``word`` and ``weight`` columns.
    Matching is case-insensitive, and the weights of duplicate entries are added together. Weights are summed as
    decimals so that 0.1, 0.2 and -0.3 cancel exactly.
    """
    lexicon_df = (
        lexicon
        if isinstance(lexicon, DataFrame)
        else _lexicon_to_df(posts.sparkSession, lexicon)
    )
    total_weight = F.sum(col("weight").cast("decimal(28, 12)")).alias("weight")
    word_weights = lexicon_df.groupBy(lower("word").alias("word")).agg(total_weight)
    words = posts.select(
        "tweet_id",
        *columns,
        explode_outer(tokenize_words("tweet_text_short")).alias("word"),
    )
    by_post = join_dimension(
        words, word_weights, ["word"], spread_by=["tweet_id"]
    ).groupBy("tweet_id", *columns)
    return by_post.agg(expr("int(sign(sum(weight))) AS tone")).filter("tone <> 0")


def daily_sentiment(
    posts: DataFrame, accounts: DataFrame, lexicon: Lexicon = MARKET_LEXICON
) -> DataFrame:
    """Aggregate post sentiment by symbol, UTC date and author class.

    Returns the ``posts``, ``bullish`` and ``bearish`` counts and two indices. ``bullishness`` is
    ln((1 + bullish) / (1 + bearish)). ``disagreement`` is the standard deviation of the tones of non-neutral posts:
    0 when all agree, 1 for an even split, and null if there are none. Posts without a timestamp are excluded.
    """
    dated = posts.filter("created_at IS NOT NULL AND size(cashtags) > 0")
    dated = dated.withColumn("post_date", utc_date(col("created_at")))
    # Union instead of joining tones back: each post gets a null-tone row, plus a row with its tone if non-neutral.
    columns = ["user_id", "post_date", "cashtags"]
    unioned = dated.select(*columns).unionByName(
        score_post_sentiment(dated, lexicon, *columns), allowMissingColumns=True
    )
    conditions = {
        "posts": "tone IS NULL",
        "bullish": "tone = 1",
        "bearish": "tone = -1",
    }
    mentions = explode_symbol_mentions(unioned, "user_id", "post_date", "tone").groupBy(
        "symbol", "post_date", "user_id"
    )
    per_author = mentions.agg(
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        )
    )
    per_class = with_account_class(per_author, accounts, census=posts).groupBy(
        "symbol", "post_date", "author_class"
    )
    return per_class.agg(*(F.sum(name).alias(name) for name in conditions)).selectExpr(
        "*",
        "ln((1 + bullish) / (1 + bearish)) AS bullishness",
        "try_divide(2 * sqrt(double(bullish) * bearish), bullish + bearish) AS disagreement",
    )


def _lexicon_to_df(spark: SparkSession, lexicon: Mapping[str, float]) -> DataFrame:
    entries = from_json(
        lit(json.dumps(dict(lexicon), allow_nan=False, default=float)),
        "map<string, double>",
    )
    return spark.range(1, numPartitions=1).select(
        explode(entries).alias("word", "weight")
    )
