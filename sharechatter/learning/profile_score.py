"""Predict a bot score from profile features alone, for pending and suspended accounts that have no other score."""

from __future__ import annotations

import logging

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_last,
    isnotnull,
    length,
    lit,
    log1p,
    regexp_count,
    sqrt,
    when,
)

from sharechatter.functions.scores import probability_or_null
from sharechatter.functions.times import SECONDS_PER_DAY, seconds_between
from sharechatter.learning.common import (
    Predictions,
    author_split,
    load_model,
    save_model,
    words_of,
)
from sharechatter.operators.ranking import first_per_key
from sharechatter.scratch import stage
from sharechatter.sources.store import Store

log = logging.getLogger(__name__)

MODEL_NAME = "profile_score"

_COUNT_COLUMNS = (
    "followers_count",
    "friends_count",
    "listed_count",
    "favourites_count",
    "statuses_count",
)
_FLAG_COLUMNS = (
    "verified",
    "protected",
    "geo_enabled",
    "default_profile",
    "default_profile_image",
)
_NUM_DESCRIPTION_FEATURES = 128
_RIDGE_PENALTY = 10.0
_DEFAULT_SCORE = 0.5


def train_profile_score_model(store: Store) -> Predictions:
    """Predict the language-independent overall score from each author's latest profile and upsert ``botolite_bs``.

    Fits a ridge regression in one pass over the training authors, saves it, and reloads it for prediction.
    Returns ``user_id``, ``split``, ``label`` and ``botolite_bs`` for every author, along with the test RMSE of
    the model and of a baseline that predicts the training mean. With no training authors, every score is 0.5.
    """
    accounts = store.accounts.read()
    labels = accounts.select(
        "user_id", probability_or_null(col("raw_universal_overall")).alias("label")
    )
    labelled = _get_latest_profiles(store.posts.read()).join(labels, "user_id", "left")
    label = col("label")
    is_train = col("split") == "train"
    authors = stage(
        labelled.withColumn("split", author_split(col("user_id"), label)),
        examples=count_if(is_train),
        **{
            name: avg(when(is_train, col(name)))
            for name in ("label", *_numeric_feature_columns())
        },
    )
    feature_means = {
        name: authors.metrics[name] or 0.0 for name in _numeric_feature_columns()
    }
    features = _assemble_features(authors.rows.fillna(feature_means))

    if num_examples := authors.metrics["examples"]:
        model = LinearRegression(
            solver="normal", regParam=_RIDGE_PENALTY / num_examples
        ).fit(features.filter(is_train))
        save_model(store.spark, model, store.model_path(MODEL_NAME))
        predictions = load_model(
            store.spark, LinearRegressionModel, store.model_path(MODEL_NAME)
        ).transform(features)
    else:
        predictions = features.withColumn("prediction", lit(_DEFAULT_SCORE))

    scored = stage(
        predictions.selectExpr(
            "user_id",
            "split",
            "label",
            "least(greatest(prediction, 0), 1) AS botolite_bs",
        ),
        test_rmse=_test_rmse(col("botolite_bs")),
        baseline_rmse=_test_rmse(lit(authors.metrics["label"])),
    )
    store.accounts.upsert(accounts.drop("botolite_bs").join(scored.rows, "user_id"))
    metrics = {name: scored.metrics[name] for name in ("test_rmse", "baseline_rmse")}
    log.info("Profile score, from %d authors: %s", num_examples, metrics)
    return Predictions(scored.rows, metrics)


def _numeric_feature_columns() -> dict[str, Column]:
    age_days = (
        seconds_between(col("date_user_created"), col("created_at")) / SECONDS_PER_DAY
    )
    return {
        **{name: log1p(name) for name in _COUNT_COLUMNS},
        **{name: col(name) for name in _FLAG_COLUMNS},
        "account_age": log1p(age_days),
        "name_digits": regexp_count("screen_name", lit(r"\d")),
        "description_length": log1p(coalesce(length("user_description"), lit(0))),
        "has_link": isnotnull("profile_link"),
        "has_location": coalesce("location", lit("")) != "",
    }


def _get_latest_profiles(posts: DataFrame) -> DataFrame:
    newest_first = [desc_nulls_last("created_at"), desc("tweet_id")]
    latest = first_per_key(
        posts.filter("user_id IS NOT NULL"), ["user_id"], newest_first
    )
    feature_columns = (
        column.cast("double").alias(name)
        for name, column in _numeric_feature_columns().items()
    )
    return latest.select(
        "user_id",
        *feature_columns,
        words_of(col("user_description"), r"\p{L}+").alias("words"),
    )


def _assemble_features(authors: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="wording",
        numFeatures=_NUM_DESCRIPTION_FEATURES,
        binary=True,
    )
    assembler = VectorAssembler(
        inputCols=[*_numeric_feature_columns(), "wording"], outputCol="features"
    )
    return assembler.transform(hashing_tf.transform(authors))


def _test_rmse(prediction: Column) -> Column:
    return sqrt(avg(when(col("split") == "test", (prediction - col("label")) ** 2)))
