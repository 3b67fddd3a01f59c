"""Document quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed word n-grams and word-shape n-grams. Spark computes per-class document
frequencies over all labelled documents, and each binary feature is scaled by its log-count ratio. A linear SVM with
hinge loss is trained on a bounded sample by dual coordinate descent (Hsieh et al., 2008), and its margins are
calibrated to probabilities by Platt scaling on out-of-fold margins (Platt, 1999). Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, count, expr, lit, xxhash64

from sharechatter.llm.arrays import (
    differs_from_previous,
    map_batches,
    counts_to_row_indices,
    slice_by_bytes,
    to_list_array,
)
from sharechatter.llm.linear import fit_linear_svm, fit_platt_scaling, sigmoid
from sharechatter.llm.words import WordBatch, rolling_hash, mix64
from sharechatter.operators.joins import lookup_join
from sharechatter.scratch import StagedResult, stage

_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS

# Reserve the lowest feature indices for word shapes, so hash collisions with rare words do not dilute them.
_NUM_SHAPE_FEATURES = 1 << 14

_WORD_GRAMS, _SHAPE_GRAMS = (1, 2), (1, 2, 3)

_NUM_FOLDS = 3

# A word's shape encodes which of these byte classes it contains and whether it equals the previous word.
_BYTE_CLASSES = (
    bytes(range(ord("a"), ord("z") + 1)),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_CLASS_BITS = np.uint8(
    [
        sum(
            1 << bit
            for bit, byte_class in enumerate(_BYTE_CLASSES)
            if byte in byte_class
        )
        for byte in range(256)
    ]
)


@dataclass(frozen=True)
class QualityModel:
    """Linear model with log-odds ``weights`` and ``intercept``. ``discriminates`` is true if trained on both classes."""

    weights: np.ndarray
    intercept: float
    discriminates: bool

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, based only on the full text. Null or blank text uses just the intercept."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            logits = np.full(len(texts), self.intercept)
            for chunk in slice_by_bytes(texts):
                features, counts = _extract_features(texts[chunk])
                contributions = self.weights[features] * _normalize_features(
                    features, counts
                )
                logits[chunk] += np.bincount(
                    counts_to_row_indices(counts), contributions, len(counts)
                )
            return pa.array(sigmoid(logits))

        return arrow_udf(predict_proba, "double")(text)

    def keep_good(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows whose ``text`` scores at least ``min_score``. Keep all rows unless trained on both classes."""
        return (
            docs.filter(self.score("text") >= min_score) if self.discriminates else docs
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    sample_bytes: int = 24 << 20,
    cost: float = 1.0,
) -> QualityModel:
    """Train a classifier on the ``text`` of documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    Per-class feature counts use all labelled documents. The SVM is trained in a single task on a deterministic
    random sample of at most ``sample_rows`` whole documents, totalling at most ``sample_bytes`` of text.
    ``cost`` is the SVM's C parameter, which trades off hinge loss against regularization.

    Null ids, other label values and ids with conflicting labels are ignored. Duplicate labels count once, while
    duplicate documents each count. Null text is treated as empty, and long text is not truncated. With fewer
    than two classes, every text scores the smoothed prior of label 1.
    """
    mean_labels = (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("share"))
    )
    valid_labels = stage(
        mean_labels.filter("share IN (0, 1)").selectExpr("doc_id", "share = 1 AS good")
    )
    sample_keys = _select_sample_keys(docs, valid_labels, sample_rows, sample_bytes)
    num_negative, num_positive = np.bincount(
        sample_keys["good"].to_numpy(), sample_keys["rows"].to_numpy(), 2
    )
    if not (num_negative and num_positive):
        return QualityModel(
            np.zeros(_NUM_FEATURES, np.float32),
            np.log((num_positive + 1) / (num_negative + 1)),
            False,
        )

    labelled_docs = lookup_join(
        docs.select("doc_id", "text"),
        valid_labels.rows,
        ["doc_id"],
        table_rows=valid_labels.count,
    )
    class_counts = _count_features_by_class(labelled_docs)
    single_group = _build_training_sample(docs, sample_keys).groupBy(lit("sample"))
    model_df = single_group.applyInArrow(
        lambda sample: _fit_calibrated_svm(sample, class_counts, cost),
        "weights binary, intercept double",
    )
    weights, intercept = stage(model_df).rows.first()
    return QualityModel(np.frombuffer(weights, np.float32), intercept, True)


def _fit_calibrated_svm(
    sample: pa.Table, class_counts: np.ndarray, cost: float
) -> pa.Table:
    """Fit the SVM and return a single row with the Platt-scaled ``weights`` and ``intercept``."""
    order = np.argsort(sample["draw"].to_numpy())
    labels = sample["good"].to_numpy()[order]
    features = [sample["features"][i].values.to_numpy() for i in order.tolist()]
    values = [_normalize_features(row, np.array([len(row)])) for row in features]

    def fit_nbsvm(
        train_indices: np.ndarray, feature_counts: np.ndarray
    ) -> tuple[np.ndarray, float]:
        likelihoods = (feature_counts + 1) / (feature_counts + 1).sum(
            axis=1, keepdims=True
        )
        log_ratios = np.log(likelihoods[1] / likelihoods[0]).astype(np.float32)
        scaled_rows = [
            (features[i], values[i] * log_ratios[features[i]]) for i in train_indices
        ]
        weights, bias = fit_linear_svm(
            scaled_rows, labels[train_indices], _NUM_FEATURES, cost
        )
        return weights * log_ratios, bias

    all_indices = np.arange(len(features))
    margins = np.zeros(len(features))
    fold_ids = np.argsort(np.argsort(labels, kind="stable")) % _NUM_FOLDS
    for fold in range(_NUM_FOLDS):
        holdout_indices, train_counts = (
            all_indices[fold_ids == fold],
            class_counts.copy(),
        )
        for i in holdout_indices:
            train_counts[int(labels[i]), features[i]] -= 1
        weights, bias = fit_nbsvm(all_indices[fold_ids != fold], train_counts)
        margins[holdout_indices] = [
            weights[features[i]] @ values[i] + bias for i in holdout_indices
        ]
    slope, offset = fit_platt_scaling(margins, labels)
    weights, bias = fit_nbsvm(all_indices, class_counts)
    weight_bytes = (slope * weights).astype(np.float32).tobytes()
    return pa.table({"weights": [weight_bytes], "intercept": [slope * bias + offset]})


def _sampling_hash() -> Column:
    return xxhash64("doc_id", "text").alias("draw")


def _select_sample_keys(
    docs: DataFrame, labels: StagedResult, max_rows: int, max_bytes: int
) -> pa.Table:
    """Return the keys of the first labelled documents in hash order, skipping any that exceed the remaining budget.

    Sampling runs on a narrow projection, so text is never shuffled, regardless of the number of labels.
    """
    doc_sizes = docs.select(
        "doc_id", _sampling_hash(), expr("coalesce(octet_length(text), 0) AS size")
    )
    grouped = lookup_join(
        doc_sizes, labels.rows, ["doc_id"], table_rows=labels.count
    ).groupBy("draw", "good")
    selected = []
    for sample_key, label, num_rows, num_bytes in (
        grouped.agg(count("*"), F.sum("size")).orderBy("draw").take(max_rows)
    ):
        if num_rows <= max_rows and num_bytes <= max_bytes:
            selected.append({"draw": sample_key, "good": label, "rows": num_rows})
            max_rows = max_rows - num_rows
            max_bytes = max_bytes - num_bytes
    return pa.Table.from_pylist(
        selected,
        pa.schema({"draw": pa.int64(), "good": pa.bool_(), "rows": pa.int64()}),
    )


def _build_training_sample(docs: DataFrame, sample_keys: pa.Table) -> DataFrame:
    def featurize(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {
            "draw": batch["draw"],
            "good": batch["good"],
            "features": to_list_array(*_extract_features(batch["text"])),
        }

    sample = docs.select("text", _sampling_hash()).join(
        broadcast(docs.sparkSession.createDataFrame(sample_keys)), "draw"
    )
    return map_batches(
        sample,
        featurize,
        "draw long, good boolean, features array<int>",
        sized_by="text",
    )


def _count_features_by_class(labelled_docs: DataFrame) -> np.ndarray:
    """Return each feature's document frequency for labels 0 and 1. Counts are pre-aggregated per partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(2 * _NUM_FEATURES, np.int64)
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                features, counts = _extract_features(batch["text"][chunk])
                np.add.at(
                    doc_freqs,
                    features
                    + np.repeat(
                        np.asarray(batch["good"][chunk]) * _NUM_FEATURES, counts
                    ),
                    1,
                )
        yield pa.record_batch(
            {"slot": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    totals = (
        labelled_docs.mapInArrow(count_partition, "slot long, holders long")
        .groupBy("slot")
        .sum("holders")
        .toArrow()
    )
    counts = np.zeros(2 * _NUM_FEATURES)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts.reshape(2, _NUM_FEATURES)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct feature indices as one flat array, and the number of features per text."""
    words = WordBatch(texts)
    hashes = words.hashes()
    doc_indices = counts_to_row_indices(words.counts)
    is_repeated = ~(differs_from_previous(hashes) | differs_from_previous(doc_indices))
    shapes = mix64(
        np.bitwise_or.reduceat(_BYTE_CLASS_BITS[words.data], words.starts) << 1
        | is_repeated
    )

    feature_groups = [
        (shapes, _SHAPE_GRAMS, 0, _NUM_SHAPE_FEATURES),
        (hashes, _WORD_GRAMS, _NUM_SHAPE_FEATURES, _NUM_FEATURES),
    ]
    ngram_keys = []
    for tokens, widths, low, high in feature_groups:
        for width in widths:
            features = low + (rolling_hash(tokens, width) % (high - low)).view(np.int64)
            ngram_keys.append(
                (doc_indices << _FEATURE_BITS | features)[words.starts_window(width)]
            )
    keys = np.sort(np.concatenate(ngram_keys))
    keys = keys[differs_from_previous(keys)]
    return (keys & _NUM_FEATURES - 1).astype(np.int32), np.bincount(
        keys >> _FEATURE_BITS, minlength=len(texts)
    )


def _normalize_features(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return L2-normalized indicator values, normalizing each text's shape and word features separately."""
    group_ids = 2 * counts_to_row_indices(counts) + (features >= _NUM_SHAPE_FEATURES)
    return (np.maximum(np.bincount(group_ids), 1) ** -0.5).astype(np.float32)[group_ids]
