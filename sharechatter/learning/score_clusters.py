"""Cluster accounts by their score vectors into types such as spammers, feeds and fake followers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    max_by,
    row_number,
    sqrt,
    struct,
    when,
)

from sharechatter.schemas import SCORE_CATEGORIES
from sharechatter.scratch import StagedResult, stage
from sharechatter.sources.store import Store
from sharechatter.sources.tables import TableSpec

SCORE_COLUMNS = [f"raw_eng_{category}" for category in SCORE_CATEGORIES]

SCORE_CLUSTERS = TableSpec(
    "score_clusters",
    {"cluster": "int", "accounts": "bigint", **dict.fromkeys(SCORE_COLUMNS, "double")},
    ("cluster",),
)


def cluster_accounts(store: Store, k: int = 5, seed: int = 7) -> DataFrame:
    """Group accounts with seven valid English raw scores into ``k`` clusters using k-means.

    Clusters are numbered by their mean overall score, and their centroids and sizes overwrite the
    ``score_clusters`` table. Returns each account's ``cluster`` and its ``distance`` to the centroid.
    Identical score vectors are deduplicated before clustering and weighted by their count.
    """
    valid_accounts = store.accounts.read().filter(
        " AND ".join(f"{name} BETWEEN 0 AND 1" for name in SCORE_COLUMNS)
    )
    points = stage(
        valid_accounts.groupBy(*SCORE_COLUMNS).agg(
            count("*").alias("accounts"), F.min("user_id").alias("first_id")
        )
    )
    assignments = _assign_clusters(points, k, seed)

    weighted_means = (
        (F.sum(col(name) * col("accounts")) / F.sum("accounts")).alias(name)
        for name in SCORE_COLUMNS
    )
    cluster_stats = assignments.groupBy("group").agg(
        F.sum("accounts").alias("accounts"),
        F.min("first_id").alias("first_id"),
        *weighted_means,
    )
    cluster_id = row_number().over(Window.orderBy("raw_eng_overall", "first_id")) - 1
    centroids = stage(cluster_stats.withColumn("cluster", cluster_id)).rows
    store.table(SCORE_CLUSTERS).replace(centroids)

    with_centroids = assignments.join(
        centroids.select("group", "cluster", struct(*SCORE_COLUMNS).alias("centre")),
        "group",
    )
    distances = with_centroids.select(
        *SCORE_COLUMNS, "cluster", _distance_to("centre").alias("distance")
    )
    return valid_accounts.join(distances, SCORE_COLUMNS).select(
        "user_id", "raw_eng_overall", "cluster", "distance"
    )


def _assign_clusters(points: StagedResult, k: int, seed: int) -> DataFrame:
    """Assign each distinct point a ``group``, giving ``k`` clusters, or one per point if there are fewer points."""
    if points.count <= k:
        return points.rows.withColumn("group", col("first_id"))
    vectors = points.rows.withColumn("features", array_to_vector(array(*SCORE_COLUMNS)))
    model = KMeans(
        k=k,
        weightCol="accounts",
        predictionCol="group",
        maxIter=100,
        tol=1e-3,
        seed=seed,
    ).fit(vectors)
    assignments = model.transform(vectors).drop("features")
    for empty_cluster in (
        cluster for cluster, size in enumerate(model.summary.clusterSizes) if size == 0
    ):
        assignments = fill_empty_cluster(assignments, empty_cluster)
    return assignments


def fill_empty_cluster(assignments: DataFrame, empty_cluster: int) -> DataFrame:
    """Reassign the point farthest from its centroid to a cluster that k-means left empty."""
    centroids = assignments.groupBy("group").agg(
        struct(*(avg(name).alias(name) for name in SCORE_COLUMNS)).alias("centre"),
        count("*").alias("points"),
    )
    candidates = assignments.join(centroids.filter("points > 1"), "group")
    farthest_id = candidates.agg(max_by("first_id", _distance_to("centre"))).first()[0]
    return assignments.withColumn(
        "group",
        when(col("first_id") == farthest_id, empty_cluster).otherwise(col("group")),
    )


def _distance_to(centroid_col: str) -> Column:
    return sqrt(
        expr(
            " + ".join(
                f"pow({name} - {centroid_col}.{name}, 2)" for name in SCORE_COLUMNS
            )
        )
    )
