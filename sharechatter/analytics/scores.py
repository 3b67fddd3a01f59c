"""Bot score analytics: distributions, agreement between the two models, and causes of scan failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    lower,
    sequence,
    stddev_pop,
    trim,
    try_divide,
    when,
)

from sharechatter.functions.scores import is_success
from sharechatter.schemas import SCORE_CATEGORIES, SCORE_COLUMNS

NUM_BUCKETS = 10
MAX_DISPLAY_SCORE = 5


def histograms(accounts: DataFrame) -> DataFrame:
    """Bin each of the 30 scores into ten equal-width buckets, with the share of accounts at or above each bucket."""
    scores = accounts.unpivot([], list(SCORE_COLUMNS), "score_name", "value")
    max_score = when(
        col("score_name").startswith("display_"), MAX_DISPLAY_SCORE
    ).otherwise(1)
    bucket = least(
        floor(col("value") * (NUM_BUCKETS / max_score)), lit(NUM_BUCKETS - 1)
    ).cast("int")
    binned = scores.filter(col("value").between(0, max_score)).select(
        "score_name", bucket.alias("bucket"), lit(1)
    )
    score_names = accounts.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(SCORE_COLUMNS)))
    )
    empty_buckets = score_names.select(
        "*", explode(sequence(lit(0), lit(NUM_BUCKETS - 1))).alias("bucket"), lit(0)
    )
    zero_filled = binned.union(empty_buckets).toDF("score_name", "bucket", "weight")
    bucket_counts = zero_filled.groupBy("score_name", "bucket").agg(
        F.sum("weight").alias("account_count")
    )
    score_window = Window.partitionBy("score_name")
    at_or_above = F.sum("account_count").over(score_window.orderBy(desc("bucket")))
    return bucket_counts.withColumn(
        "share_at_or_above",
        try_divide(at_or_above, F.sum("account_count").over(score_window)),
    )


def model_agreement(accounts: DataFrame, cut_off: float = 0.5) -> DataFrame:
    """Compare the English and universal (language-independent) raw scores by account language and category."""
    stack_args = ", ".join(
        f"'{category}', raw_eng_{category}, raw_universal_{category}"
        for category in SCORE_CATEGORIES
    )
    scores = accounts.selectExpr(
        "coalesce(majority_lang, 'und') AS account_lang",
        f"stack({len(SCORE_CATEGORIES)}, {stack_args}) AS (category, english, universal)",
    )
    english = col("english")
    universal = col("universal")
    both_vary = (F.min(english) < F.max(english)) & (
        F.min(universal) < F.max(universal)
    )
    correlation = try_divide(
        covar_pop(english, universal), stddev_pop(english) * stddev_pop(universal)
    )
    return (
        scores.filter(english.between(0, 1) & universal.between(0, 1))
        .groupBy("account_lang", "category")
        .agg(
            count("*").alias("account_count"),
            avg(english).alias("mean_english"),
            avg(universal).alias("mean_universal"),
            avg(F.abs(english - universal)).alias("mean_abs_gap"),
            when(both_vary, correlation).alias("correlation"),
            count_if((english >= cut_off) != (universal >= cut_off)).alias(
                "disagreements"
            ),
        )
    )


def suspension_causes(responses: DataFrame) -> DataFrame:
    """Count scoring failures by underlying error, and the affected accounts that were later scored successfully."""
    failures = (
        responses.filter("error IS NOT NULL")
        .groupBy(lower(trim("error")).alias("cause"), "user_id")
        .agg(
            count_distinct("response_id").alias("failures"),
            F.min("requested_at").alias("first_failure"),
        )
    )
    successes = (
        responses.filter(is_success())
        .groupBy("user_id")
        .agg(F.max("requested_at").alias("last_success"))
    )
    causes = (
        failures.join(successes, "user_id", "left")
        .groupBy("cause")
        .agg(
            F.sum("failures").alias("failures"),
            count("*").alias("failed_accounts"),
            expr("count_if(last_success > first_failure) AS recovered_accounts"),
        )
    )
    return causes.withColumn(
        "recovered_share", col("recovered_accounts") / col("failed_accounts")
    )
