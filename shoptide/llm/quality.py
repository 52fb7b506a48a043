"""Rank documents by quality with a Bradley-Terry model and filter them at a quantile threshold.

A document's strength is linear in its text features, and the odds that one document is preferred
to another are the exponential of the difference of their strengths. The weights are fitted on a
bounded sample. The quantile is computed over all documents, from a histogram of their strengths.

Null or blank texts have null strength: they are excluded from training, score 0 and are rejected.
Null labels and ids are also excluded from training. Documents of equal strength, including
duplicate rows, are kept or dropped together. Without training data, all non-blank texts get the
same score and are kept.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm.arrays import Ragged, lengths_to_offsets
from shoptide.llm.columns import in_fold
from shoptide.llm.text_features import NUM_FEATURES, extract_text_features
from shoptide.llm.words import text_udf
from shoptide.sources.tables import read_table

# The score of a document whose strength is exactly at the quantile threshold.
SCORE_THRESHOLD = 0.3

_L2_PENALTY = 0.1
_NEWTON_STEPS = 30
# Strengths are log odds, clipped to +/- this limit and binned at this resolution for the histogram.
_MAX_STRENGTH = 32
_BINS_PER_UNIT = 256


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _minimise_logistic_loss(signed_features: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression by Newton's method, treating every row as positive."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(signed_features @ weights)).sum()
            + _L2_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(signed_features.shape[1])
    for _ in range(_NEWTON_STEPS):
        error_probs = _sigmoid(-(signed_features @ weights))
        gradient = _L2_PENALTY * weights - signed_features.T @ error_probs
        hessian = (
            signed_features.T * (error_probs * (1 - error_probs))
        ) @ signed_features + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < 1e-6:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    offset: float = 0.0

    def _strengths(self, texts: pa.Array) -> pa.Array:
        features, has_words = extract_text_features(texts)
        strengths = (features * self.weights).sum(axis=1) + self.offset
        return pa.array(strengths.clip(-_MAX_STRENGTH, _MAX_STRENGTH), mask=~has_words)

    def strength(self, text: Column | str) -> Column:
        return text_udf(self._strengths, "double")(text)


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    features, has_words = extract_text_features(texts)
    values = features[has_words].astype(np.float32).ravel()
    return Ragged(values, lengths_to_offsets(has_words * NUM_FEATURES)).to_arrow()


def _deterministic_sample(df: DataFrame, size: int) -> list[tuple]:
    """Collect up to ``size`` distinct rows without nulls, independently of partitioning."""
    distinct = df.dropna().distinct()
    return distinct.orderBy(F.xxhash64(*df.columns), *df.columns).limit(size).collect()


def _features_by_id(documents: DataFrame, ids: set[int]) -> dict[int, np.ndarray]:
    """Return the feature vector for each id, skipping missing and blank documents."""
    id_table = pa.table({"doc_id": pa.array(sorted(ids), pa.int64())})
    feature_table = (
        documents.select("doc_id", "text")
        .join(F.broadcast(documents.sparkSession.createDataFrame(id_table)), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
        .select(
            "doc_id",
            text_udf(_extract_feature_lists, "array<float>")("text").alias("features"),
        )
        .toArrow()
    )
    features = Ragged.from_arrow(feature_table["features"].combine_chunks())
    return {
        doc_id: row
        for doc_id, row in zip(feature_table["doc_id"].to_pylist(), features)
        if len(row)
    }


def _fit_bradley_terry(pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    differences = np.array([winner - loser for winner, loser in pairs], np.float64)
    return _minimise_logistic_loss(differences.reshape(-1, NUM_FEATURES))


def fit_preferences(
    documents: DataFrame, preferences: DataFrame, max_pairs: int = 10_000
) -> QualityModel:
    """Fit a model on up to ``max_pairs`` ``(winner, loser)`` pairs of ids from ``documents``."""
    pairs = _deterministic_sample(preferences.select("winner", "loser"), max_pairs)
    features = _features_by_id(documents, {doc_id for pair in pairs for doc_id in pair})
    feature_pairs = [
        (features[a], features[b]) for a, b in pairs if a in features and b in features
    ]
    return QualityModel(_fit_bradley_terry(feature_pairs))


def fit_labels(
    documents: DataFrame, labels: DataFrame, max_labels: int = 10_000
) -> QualityModel:
    """Fit a model on up to ``max_labels`` ``(doc_id, quality)`` rows, where 1 is preferred to 0.

    Each sampled document is paired with one of the opposite class. Pairs do not determine a
    decision boundary, so the strengths are then scaled and shifted to be the log odds of label 1.
    """
    labelled = _deterministic_sample(labels.select("doc_id", "quality"), max_labels)
    features = _features_by_id(documents, {doc_id for doc_id, _ in labelled})
    positives = [
        features[doc_id]
        for doc_id, quality in labelled
        if quality and doc_id in features
    ]
    negatives = [
        features[doc_id]
        for doc_id, quality in labelled
        if not quality and doc_id in features
    ]
    if not positives or not negatives:
        return QualityModel(np.zeros(NUM_FEATURES), _MAX_STRENGTH)

    pair_indices = range(max(len(positives), len(negatives)))
    weights = _fit_bradley_terry(
        [
            (positives[i % len(positives)], negatives[i % len(negatives)])
            for i in pair_indices
        ]
    )
    strengths = np.array([row @ weights for row in positives + negatives])
    signs = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
    centre = (strengths[signs > 0].mean() + strengths[signs < 0].mean()) / 2
    scale, intercept = _minimise_logistic_loss(
        np.column_stack([signs * (strengths - centre), signs])
    )
    return QualityModel(scale * weights, intercept - scale * centre)


def compute_quantile_threshold(
    documents: DataFrame, model: QualityModel, drop_share: float | None = None
) -> float:
    """Return the ``drop_share`` quantile of non-blank texts' strengths, as closely as ties allow.

    The default is the fraction of this corpus that a model fitted on labels expects to be low
    quality, so nothing is dropped from a clean corpus.
    """
    strength_bin = F.floor(model.strength("text") * _BINS_PER_UNIT).alias("bin")
    histogram = documents.select(strength_bin).groupBy("bin").count().collect()
    bin_counts = sorted(
        (bin_index, count) for bin_index, count in histogram if bin_index is not None
    )
    if not bin_counts:
        return 0.0
    bins, counts = np.array(bin_counts, np.float64).T
    midpoints = (bins + 0.5) / _BINS_PER_UNIT
    drop_count = (
        counts @ _sigmoid(-midpoints)
        if drop_share is None
        else drop_share * counts.sum()
    )
    thresholds = [
        min(midpoints[0] - 1, 0),
        *(midpoints[:-1] + midpoints[1:]) / 2,
        max(midpoints[-1] + 1, 0),
    ]
    return float(thresholds[np.abs(np.cumsum([0, *counts]) - drop_count).argmin()])


def _score(
    documents: DataFrame, model: QualityModel, drop_share: float | None
) -> Column:
    margin = model.strength("text") - compute_quantile_threshold(
        documents, model, drop_share
    )
    log_odds = margin + math.log(SCORE_THRESHOLD / (1 - SCORE_THRESHOLD))
    return F.coalesce(1 / (1 + F.exp(-log_odds)), F.lit(0.0))


def score_quality(
    documents: DataFrame, model: QualityModel, drop_share: float | None = None
) -> DataFrame:
    """Set a ``score`` column from 0 to 1, equal to ``SCORE_THRESHOLD`` at the quantile threshold."""
    return documents.withColumn("score", _score(documents, model, drop_share))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, drop_share: float | None = None
) -> DataFrame:
    """Drop rows below the quantile threshold, leaving the columns unchanged."""
    return documents.filter(_score(documents, model, drop_share) >= SCORE_THRESHOLD)


def _is_held_out() -> Column:
    return in_fold(0, 5)


def fit_stored_labels(spark: SparkSession, sf_dir: str) -> QualityModel:
    """Fit a model on the ``labels`` and ``documents`` tables, holding out 20% for evaluation."""
    labels = read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    return fit_labels(read_table(spark, sf_dir, "documents"), labels)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out."""
    documents = read_table(spark, sf_dir, "documents")
    return score_quality(documents, fit_stored_labels(spark, sf_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted"),
    )
