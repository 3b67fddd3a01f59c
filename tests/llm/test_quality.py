from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from sharechatter.llm import quality
from sharechatter.llm.linear import fit_linear_svm, fit_platt_scaling, sigmoid
from sharechatter.llm.quality import fit_quality_model
from tests.llm.corpus import make_df, generate_words
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, label int"


def generate_text(rng: random.Random, is_good: bool) -> str:
    """Generate a document whose class is determined only by the order of two marker words."""
    phrase = ["read", "more"] if is_good else ["more", "read"]
    return " ".join(generate_words(rng, 15, 40) + phrase + generate_words(rng, 15, 40))


def test_linear_svm_finds_maximum_margin():
    points = [(2.0, 0.0), (3.0, 1.0), (-2.0, 0.0), (-4.0, -1.0)]
    rows = [(np.arange(2), np.array(point, np.float32)) for point in points]
    weights, bias = fit_linear_svm(
        rows, np.array([True, True, False, False]), features=2, cost=100.0
    )
    assert [*weights, bias] == pytest.approx([0.5, 0.0, 0.0], abs=0.03)


def test_warns_when_fit_does_not_converge():
    with pytest.warns(UserWarning, match="not settled"):
        fit_linear_svm(
            [(np.arange(1), np.ones(1, np.float32))] * 2,
            np.array([True, False]),
            features=1,
            cost=1e6,
        )


def test_weights_match_dense_reference_with_log_count_ratios(spark):
    rng = random.Random(2)
    rows = [(doc_id, generate_text(rng, doc_id % 3 > 0)) for doc_id in range(30)]
    good_mask = np.array([doc_id % 3 > 0 for doc_id, _ in rows])
    feature_matrix = np.zeros((len(rows), quality._NUM_FEATURES))
    for doc_id, text in rows:
        features, counts = quality._extract_features(pa.array([text]))
        feature_matrix[doc_id, features] = quality._normalize_features(features, counts)
    good_counts, bad_counts = (
        1 + np.count_nonzero(feature_matrix[mask], axis=0)
        for mask in (good_mask, ~good_mask)
    )
    log_count_ratios = np.log(
        good_counts / good_counts.sum() / (bad_counts / bad_counts.sum())
    )

    signs = np.where(good_mask, 1.0, -1.0)
    multipliers = np.zeros(len(rows))
    signed_features = feature_matrix * log_count_ratios * signs[:, None]
    gram_matrix = signed_features @ signed_features.T + np.outer(signs, signs)
    for _ in range(20_000):
        multipliers = np.clip(
            multipliers + (1 - gram_matrix @ multipliers) / np.trace(gram_matrix), 0, 1
        )

    labels_df = make_df(
        spark,
        [(doc_id, int(is_good)) for doc_id, is_good in enumerate(good_mask)],
        LABELS_SCHEMA,
    )
    weights = fit_quality_model(make_df(spark, rows), labels_df).weights
    assert (
        abs(
            np.corrcoef(weights, multipliers @ signed_features * log_count_ratios)[0, 1]
        )
        > 0.995
    )


def test_platt_scaling_recovers_known_parameters():
    rng = np.random.default_rng(1)
    margins = rng.normal(size=20_000)
    assert fit_platt_scaling(
        margins, rng.random(20_000) < sigmoid(3 * margins - 1)
    ) == pytest.approx((3, -1), abs=0.15)


def test_learns_word_order_from_sample_and_scores_edge_case_rows(spark):
    rng = random.Random(1)
    rows = [(doc_id, generate_text(rng, doc_id % 3 > 0)) for doc_id in range(1_200)]
    edge_case_rows = [
        (2_000, None),
        (2_001, ""),
        (2_002, "word " * 300_000),
        (None, "no id"),
        rows[0],
    ]
    docs_df = make_df(spark, rows + edge_case_rows)
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(900)]
    labels += [
        (None, 1),
        (1, 0),
        (2, 1),
        (1_000, None),
        (1_001, 7),
        (2_000, 1),
        (2_002, 1),
    ]
    model = fit_quality_model(
        docs_df,
        make_df(spark, labels, LABELS_SCHEMA),
        sample_rows=400,
        sample_bytes=10**6,
    )

    scores = collect_sorted_rows(
        docs_df.select("doc_id", model.score("text").alias("score"))
    )
    assert len(scores) == len(rows + edge_case_rows)
    assert all(0 <= score <= 1 for _, score in scores)
    assert (
        dict(scores)[2_000]
        == dict(scores)[2_001]
        == pytest.approx(sigmoid(model.intercept))
    )
    filtered_df = model.keep_good(docs_df.filter("doc_id BETWEEN 900 AND 1199"), 0.7)
    assert filtered_df.columns == docs_df.columns
    assert (
        len(
            set(collect_sorted_rows(filtered_df, "doc_id"))
            ^ {(doc_id,) for doc_id in range(900, 1_200) if doc_id % 3}
        )
        <= 6
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0), (2, 0)], 0.25)]
)
def test_keeps_all_rows_when_training_data_lacks_a_class(spark, labels, score):
    docs_df = make_df(spark, [(1, "some text"), (2, None)])
    model = fit_quality_model(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    assert [
        value for (value,) in docs_df.select(model.score("text")).collect()
    ] == pytest.approx([score] * 2)
    assert model.keep_good(docs_df, 0.7).count() == 2


def test_handles_empty_input(spark):
    docs_df = make_df(spark, [])
    assert (
        docs_df.select(
            fit_quality_model(docs_df, make_df(spark, [(1, 1)], LABELS_SCHEMA)).score(
                "text"
            )
        ).collect()
        == []
    )
