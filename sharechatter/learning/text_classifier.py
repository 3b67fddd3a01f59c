"""Classify posts as written by bots or humans based on their text."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, regexp_replace

from sharechatter.learning.common import (
    Predictions,
    author_split,
    load_model,
    save_model,
    words_of,
)
from sharechatter.operators.mentions import classify_posts
from sharechatter.scratch import stage

log = logging.getLogger(__name__)

_NUM_FEATURES = 2**16
_NUM_ROC_BINS = 10_000
_DEFAULT_PROBABILITY = 0.5

# The exact values of links, mentions, cashtags and numbers carry little signal, so each type maps to one token.
_PLACEHOLDERS = {
    r"(?i)https?://\S+": " _link ",
    r"@\w+": " _mention ",
    r"\$[\w.]+": " _cashtag ",
    r"\d+": " 0 ",
}


def train_text_classifier(
    posts: DataFrame, accounts: DataFrame, model_path: str
) -> Predictions:
    """Train a text classifier on posts by scored authors and predict the bot probability of every post.

    Fits a logistic regression on hashed tokens, saves it to ``model_path``, and reloads it for prediction.
    Returns ``tweet_id``, ``split``, ``label`` and ``bot_probability``, along with the ROC AUC on the test
    split. Unless the training split contains both bot and human posts, every probability is 0.5.
    """
    spark = posts.sparkSession
    label = expr("CASE author_class WHEN 'bot' THEN 1 WHEN 'human' THEN 0 END")
    labelled = classify_posts(posts, accounts, "tweet_text_short").select(
        "tweet_id",
        author_split(col("user_id"), label).alias("split"),
        label.alias("label"),
        "tweet_text_short",
    )
    tokenized = _tokenize_posts(labelled)
    # Campaigns repeat their texts, so deduplicate the examples and use their counts as sample weights.
    examples = stage(
        tokenized.filter("split = 'train'").groupBy("words", "label").count(),
        has_both=F.min("label") < F.max("label"),
    )

    if examples.metrics["has_both"]:
        hashing_tf = HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        )
        estimator = LogisticRegression(
            weightCol="count", regParam=0.05, maxIter=20, tol=1e-4
        )
        save_model(
            spark, estimator.fit(hashing_tf.transform(examples.rows)), model_path
        )
        predictions = load_model(spark, LogisticRegressionModel, model_path).transform(
            hashing_tf.transform(tokenized)
        )
        probability = vector_to_array(col("probability"))[1]
    else:
        predictions = tokenized
        probability = lit(_DEFAULT_PROBABILITY)

    scored = stage(
        predictions.select(
            "tweet_id", "split", "label", probability.alias("bot_probability")
        )
    ).rows
    metrics = {"test_auc": area_under_roc(scored.filter("split = 'test'"))}
    log.info("Text classifier, from %d different posts: %s", examples.count, metrics)
    return Predictions(scored, metrics)


def area_under_roc(predictions: DataFrame) -> float | None:
    """Compute the ROC AUC from a histogram of bot probabilities, or return None if either class is missing."""
    histogram = predictions.groupBy(
        F.round(col("bot_probability") * _NUM_ROC_BINS).alias("step")
    ).agg(expr("double(sum(label)) AS bots"), expr("double(sum(1 - label)) AS people"))
    negatives_below = F.sum("people").over(Window.orderBy("step")) - col("people") / 2
    auc_expr = "try_divide(sum(bots * beaten), sum(bots) * sum(people))"
    return (
        histogram.withColumn("beaten", negatives_below).selectExpr(auc_expr).first()[0]
    )


def _tokenize_posts(posts: DataFrame) -> DataFrame:
    text = col("tweet_text_short")
    for pattern, placeholder in _PLACEHOLDERS.items():
        text = regexp_replace(text, pattern, placeholder)
    return posts.withColumn("words", words_of(text, r"[\p{L}_]+|[^\p{L}\s]"))
