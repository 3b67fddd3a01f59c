"""Validate payloads against a target table's key constraints and optional column length limits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, when

from sharechatter.operators.posts import LEGACY_TEXT_LIMIT, flatten_posts, validate_rows
from sharechatter.operators.ranking import deduplicate_by_key
from sharechatter.sources.publishing import resolve_published_path, publishing


def validate_posts(
    deliveries: DataFrame, path: str, max_length: int | None = LEGACY_TEXT_LIMIT
) -> DataFrame:
    """Flatten deliveries without truncation and write them to ``verdict=accepted`` or ``verdict=rejected``.

    Rejected rows include a reason. Both partitions are written in one pass, replace those in ``<path>/data``,
    and are read back and returned. ``max_length=None`` validates only the keys.
    """
    posts = validate_rows(
        flatten_posts(
            deduplicate_by_key(deliveries, "arrival_id"), keep=["arrival_id"]
        ),
        max_length,
    )
    validated_posts = posts.withColumn(
        "verdict", when(isnull("reject_reason"), "accepted").otherwise("rejected")
    )
    spark = deliveries.sparkSession
    with publishing(spark, path) as staging_path:
        validated_posts.write.partitionBy("verdict").parquet(staging_path)
    return spark.read.schema(validated_posts.schema).parquet(
        resolve_published_path(spark, path)
    )
