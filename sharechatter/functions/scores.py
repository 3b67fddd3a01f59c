"""Column expressions for extracting scoring response fields and classifying accounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, unix_seconds, when

from sharechatter.schemas import (
    SCORE_CATEGORIES,
    SCORE_COLUMNS,
    SCORE_MODELS,
    SCORE_SCALES,
)

# Sentinel ``id_str`` value for an account whose scan failed.
SUSPENDED = "suspended"

# Minimum complete automation probability (CAP) for an account to be classified as a bot.
BOT_THRESHOLD = 0.8


def score_identity_columns() -> list[Column]:
    """Extract the account ID, screen name and majority language from a response's ``result``."""
    return [
        expr("result.user.user_data.id_str AS id_str"),
        expr("result.user.user_data.screen_name AS screen_name"),
        expr("result.user.majority_lang AS majority_lang"),
    ]


def scan_timestamp_columns(requested_at: Column) -> list[Column]:
    """Return the scan time as a timestamp and as epoch seconds."""
    return [
        requested_at.alias("date_updated_iso"),
        unix_seconds(requested_at).alias("date_updated_unix"),
    ]


def cap_score_columns() -> list[Column]:
    """Extract the complete automation probability (CAP) for the English and language-independent models."""
    return [
        expr(f"result.cap.{model} AS cap_{model}") for model in SCORE_MODELS.values()
    ]


def category_score_columns(scale: str, model: str) -> list[Column]:
    """Extract the seven category scores for a scale (``display``, ``raw``) and model (``eng``, ``universal``)."""
    return [
        expr(
            f"result.{scale}_scores.{SCORE_MODELS[model]}.{field} AS {scale}_{model}_{category}"
        )
        for category, field in SCORE_CATEGORIES.items()
    ]


def response_columns() -> list[Column]:
    """Extract the 35 account columns from a response, in table schema order."""
    category_columns = [
        column
        for scale in SCORE_SCALES
        for model in SCORE_MODELS
        for column in category_score_columns(scale, model)
    ]
    return [
        *score_identity_columns(),
        *scan_timestamp_columns(col("requested_at")),
        *cap_score_columns(),
        *category_columns,
    ]


def is_success() -> Column:
    """Return whether a response has no error and contains the scored account's ID."""
    return expr("error IS NULL AND result.user.user_data.id_str IS NOT NULL")


def is_usable() -> Column:
    """Return whether a response has an error or a scored account ID, either of which resolves a pending account."""
    return expr("error IS NOT NULL OR result.user.user_data.id_str IS NOT NULL")


def scan_status(id_str: Column) -> Column:
    """Derive the scan status from ``id_str``: ``pending``, ``suspended`` or ``scored``."""
    return (
        when(id_str.isNull(), "pending")
        .when(id_str == SUSPENDED, "suspended")
        .otherwise("scored")
    )


def has_missing_score() -> Column:
    """Return whether any of an account's 30 scores is null."""
    return expr(" OR ".join(f"{name} IS NULL" for name in SCORE_COLUMNS))


def probability_or_null(score: Column) -> Column:
    """Return the score if it is in the range [0, 1], otherwise null."""
    return when(score.between(0, 1), score)


def author_class(cap_english: Column) -> Column:
    """Classify an author as ``bot`` or ``human``, or as ``unscored`` if the probability is null or invalid."""
    probability = probability_or_null(cap_english)
    return (
        when(probability >= BOT_THRESHOLD, "bot")
        .when(probability < BOT_THRESHOLD, "human")
        .otherwise("unscored")
    )
