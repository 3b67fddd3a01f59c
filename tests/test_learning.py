"""Evaluate the models on held-out authors and on synthetic posts with known structure."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from sharechatter import schemas
from sharechatter.learning import score_clusters
from sharechatter.learning.communities import ticker_communities
from sharechatter.learning.profile_score import train_profile_score_model
from sharechatter.learning.text_classifier import train_text_classifier
from sharechatter.operators.listing import ORDINARY_SHARE
from sharechatter.sources.datasets import read_tables, create_temp_store
from tests.builders import make_df, posts
from tests.support import assert_same_rows, collect_sorted_rows, collect_sorted_values


@pytest.fixture
def large_dir(data_root):
    return f"{data_root}/sf0.1"


def flip_test_labels(accounts_df, column):
    return accounts_df.withColumn(
        column, expr(f"if(user_id % 5 = 0, 1 - {column}, {column})")
    )


def test_profile_score_beats_mean_baseline_and_updates_only_score_column(
    spark, large_dir
):
    store = create_temp_store(spark, large_dir)
    original_accounts_df = store.accounts.read()
    result = train_profile_score_model(store)
    predictions_pdf = result.rows.toPandas()
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    train_mean = predictions_pdf.label[predictions_pdf.split == "train"].mean()
    rmse_values = [
        np.sqrt(((prediction - test_pdf.label) ** 2).mean())
        for prediction in (test_pdf.botolite_bs, train_mean)
    ]
    assert len(test_pdf) >= 200
    assert rmse_values[0] <= 0.8 * rmse_values[1]
    assert list(result.quality.values()) == pytest.approx(rmse_values)
    assert_same_rows(
        store.accounts.read().drop("botolite_bs"),
        original_accounts_df.drop("botolite_bs"),
    )
    saved_scores_df = store.accounts.read().select("user_id", "botolite_bs").dropna()
    assert_same_rows(
        saved_scores_df,
        result.rows.join(original_accounts_df, "user_id", "left_semi").select(
            "user_id", "botolite_bs"
        ),
    )


def test_profile_score_ignores_test_labels_and_scores_every_author(spark, odd_dir):
    store = create_temp_store(spark, odd_dir)
    baseline_df = train_profile_score_model(store).rows.select("user_id", "botolite_bs")
    author_ids = set(collect_sorted_values(store.posts.read(), "user_id")) - {None}
    assert baseline_df.where("botolite_bs BETWEEN 0 AND 1").count() == len(author_ids)
    store.accounts.replace(
        flip_test_labels(store.accounts.read(), "raw_universal_overall")
    )
    assert_same_rows(
        train_profile_score_model(store).rows.select("user_id", "botolite_bs"),
        baseline_df,
    )


@pytest.mark.parametrize(
    "labels", [[None], [0.25], [0.0, 0.0], [0.25, 0.25], [0.25, 0.75]], ids=str
)
def test_profile_score_handles_minimal_training_data(store, labels):
    rows = [
        {"user_id": user_id, "raw_universal_overall": label}
        for user_id, label in enumerate(labels, 1)
    ]
    store.accounts.append(make_df(schemas.ACCOUNT, rows))
    store.posts.append(posts(*rows))
    expected = 0.5 if labels == [None] else np.mean(labels)
    assert collect_sorted_values(
        train_profile_score_model(store).rows, "botolite_bs"
    ) == pytest.approx([expected] * len(labels))


def test_text_classifier_separates_held_out_bots(spark, large_dir, tmp_path):
    result = train_text_classifier(
        *read_tables(spark, large_dir, "stored_posts", "accounts"), str(tmp_path)
    )
    test_pdf = result.rows.where("split = 'test'").toPandas()
    bot_scores, human_scores = (
        test_pdf.bot_probability[test_pdf.label == label].to_numpy() for label in (1, 0)
    )
    auc = (np.sign(bot_scores[:, None] - human_scores).mean() + 1) / 2
    assert min(len(bot_scores), len(human_scores)) >= 200
    assert auc >= 0.7
    assert result.quality["test_auc"] == pytest.approx(auc, abs=1e-3)


def test_text_classifier_uses_only_text_and_training_labels(spark, odd_dir, tmp_path):
    posts_df, accounts_df = read_tables(spark, odd_dir, "stored_posts", "accounts")
    baseline_df, flipped_df = (
        train_text_classifier(posts_df, labels_df, str(tmp_path)).rows.select(
            "tweet_id", "bot_probability"
        )
        for labels_df in (accounts_df, flip_test_labels(accounts_df, "cap_english"))
    )
    assert_same_rows(baseline_df, flipped_df)
    text_scores = set(
        collect_sorted_rows(
            baseline_df.join(posts_df.fillna(""), "tweet_id"),
            "tweet_text_short",
            "bot_probability",
        )
    )
    assert len(text_scores) == len(dict(text_scores))
    assert (
        baseline_df.where("bot_probability BETWEEN 0 AND 1").count() == posts_df.count()
    )


def test_clusters_are_compact_ordered_and_saved(spark, sample_dir):
    store = create_temp_store(spark, sample_dir)
    clustered_df = score_clusters.cluster_accounts(store).drop("raw_eng_overall")
    accounts_pdf = clustered_df.join(store.accounts.read(), "user_id").toPandas()
    points = accounts_pdf[score_clusters.SCORE_COLUMNS].to_numpy()
    assignments = accounts_pdf.cluster.to_numpy()
    centroids = np.array(
        [points[assignments == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert accounts_pdf.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(accounts_pdf)), assignments]
    )
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.98
    assert (accounts_pdf.distance**2).sum() <= 0.3 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    saved_clusters_pdf = (
        store.table(score_clusters.SCORE_CLUSTERS)
        .read()
        .toPandas()
        .sort_values("cluster")
    )
    assert saved_clusters_pdf.raw_eng_overall.is_monotonic_increasing
    assert saved_clusters_pdf[score_clusters.SCORE_COLUMNS].to_numpy() == pytest.approx(
        centroids
    )
    assert list(saved_clusters_pdf.accounts) == list(np.bincount(assignments))


def test_one_cluster_per_distinct_point_when_fewer_than_k(store):
    scores_by_user = {1: 0.75, 2: 0.25, 3: 0.75, 4: float("nan"), 5: 1.5, 6: None}
    rows = [
        {"user_id": user_id, **dict.fromkeys(score_clusters.SCORE_COLUMNS, score)}
        for user_id, score in scores_by_user.items()
    ]
    store.accounts.append(make_df(schemas.ACCOUNT, rows))
    assert collect_sorted_rows(score_clusters.cluster_accounts(store)) == [
        (1, 0.75, 1, 0),
        (2, 0.25, 0, 0),
        (3, 0.75, 1, 0),
    ]


def test_empty_cluster_is_filled_with_point_farthest_from_its_centroid(spark):
    points_df = make_df(
        "first_id int, group int, value double",
        [(1, 0, 0.1), (2, 0, 0.2), (3, 0, 0.9), (4, 1, 1.0)],
    )
    scored_df = points_df.withColumns(
        dict.fromkeys(score_clusters.SCORE_COLUMNS, col("value"))
    )
    assert collect_sorted_rows(
        score_clusters.fill_empty_cluster(scored_df, 2), "first_id", "group"
    ) == [(1, 0), (2, 0), (3, 2), (4, 1)]


def make_listing_df(tickers):
    return make_df(
        schemas.LISTING,
        [
            (position, ticker, ticker, ORDINARY_SHARE, "ZZ")
            for position, ticker in enumerate(tickers)
        ],
    )


def test_disjoint_sectors_form_separate_communities(spark):
    rng = Random(7)
    sectors = [[f"{sector:02d}{letter}" for letter in "ABCDEF"] for sector in range(45)]
    post_rows = [
        {"user_id": user_id, "cashtags": rng.sample(sectors[user_id % 45], 3)}
        for user_id in range(900)
    ]
    isolated_post = {"user_id": -1, "cashtags": ["ZZZ"]}
    communities_df = ticker_communities(
        make_listing_df([*sum(sectors, []), "ZZZ"]), posts(*post_rows, isolated_post)
    )
    sector_communities = {
        (ticker[:2], community)
        for ticker, community in collect_sorted_rows(
            communities_df, "ticker", "community"
        )
    }
    assert (
        len(sector_communities)
        == len({community for _, community in sector_communities})
        == 46
    )


def test_communities_recover_planted_sectors_despite_account_mentioning_all_tickers(
    spark,
):
    rng = Random(6)
    sectors = [[f"{letter}{number}" for number in range(12)] for letter in "ABCD"]
    tickers = [ticker for sector in sectors for ticker in sector]
    listing_df = make_listing_df(tickers)
    post_rows = [
        {
            "user_id": user_id,
            "cashtags": [*rng.sample(sectors[user_id % 4], 3), rng.choice(tickers)],
        }
        for user_id in range(600)
    ]
    community_rows = collect_sorted_rows(
        ticker_communities(
            listing_df, posts(*post_rows, *[{"user_id": -1, "cashtags": tickers}] * 300)
        )
    )
    assert (
        sorted(
            Counter(
                (ticker[0], community) for ticker, _, community, *_ in community_rows
            ).values()
        )
        == [12] * 4
    )
    assert {community for _, _, community, *_ in community_rows} == {0, 1, 2, 3}
    assert min(cohesion for *_, cohesion in community_rows) > 0.4
