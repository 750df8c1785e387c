"""A quality classifier trained on trusted and unlabelled documents (positive-unlabelled learning).

See Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (NeurIPS 2017),
and for the class prior Garg et al., "Mixture Proportion Estimation and PU Learning" (NeurIPS 2021).

Training is full-batch, with no sampling. Each iteration is one Spark pass over the staged features
of all documents and returns a few hundred sums.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, exp, floor, lit

from fleetmart.llm.batches import Batches, to_list_array, slice_batches, append_columns
from fleetmart.llm.documents import select_texts
from fleetmart.llm.staging import scratch_tables
from fleetmart.llm.text_features import FEATURES, extract_text_features
from fleetmart.sources.folders import HadoopFolder

DEFAULT_THRESHOLD = 0.7
NUM_WEIGHTS = len(FEATURES) + 1
MAX_ITERATIONS = 40
TOLERANCE = 1e-4
SCORE_BINS = 1000
PRIOR_CONFIDENCE = 0.9
MODEL_FILE = "quality_model.json"


@dataclass(frozen=True)
class QualityModel:
    """Logistic ``weights`` for ``FEATURES`` plus an intercept, and the positive-class ``prior``."""

    weights: tuple[float, ...]
    prior: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality; 0 if null or blank."""
        # Capture only the weights in the UDF closure; this class needs the rest of the library.
        weights = self.weights

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            scores = [np.empty(0)]
            for batch in slice_batches([pa.record_batch({"text": texts})]):
                features, has_words = extract_text_features(batch["text"])
                scores.append(has_words * _sigmoid(_add_intercept(features) @ weights))
            return pa.array(np.concatenate(scores))

        return quality_score(text)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder`` for later crawls, never overwriting an existing model."""
        content = {"features": FEATURES, "weights": self.weights, "prior": self.prior}
        HadoopFolder(spark, folder).publish_text(
            MODEL_FILE, json.dumps(content, indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "QualityModel":
        """The model saved in ``folder``. One that was fitted on other features is refused."""
        content = json.loads(HadoopFolder(spark, folder).read_text(MODEL_FILE))
        if tuple(content["features"]) != FEATURES:
            raise ValueError(f"the model in {folder} was fitted on other features")
        return cls(tuple(content["weights"]), content["prior"])


ACCEPT_ALL_MODEL = QualityModel((0.0,) * len(FEATURES) + (np.inf,), prior=1.0)


def fit_quality_model(docs: DataFrame, trusted: DataFrame) -> QualityModel:
    """Fit a model on ``docs``, using those with a ``doc_id`` in ``trusted`` as positive examples.

    Texts without words are excluded. Duplicate rows of ``docs`` all count, a row with a null id is
    unlabelled, and other columns are ignored. If no positive examples remain, as with empty
    tables, the model accepts every text that has words.
    """
    labels = trusted.select("doc_id", lit(True).alias("is_trusted")).distinct()
    features_df = select_texts(docs).mapInArrow(
        _extract_features, "doc_id long, features array<float>"
    )
    with scratch_tables(docs.sparkSession) as stage:
        examples = stage(
            features_df.join(labels, "doc_id", "left").drop("doc_id").fillna(False)
        )
        num_positives = examples.filter("is_trusted").count()
        if not num_positives:
            return ACCEPT_ALL_MODEL
        # L2 regularisation decays with more positives, to a floor that keeps the weights finite.
        ranking_weights = _minimise_risk(
            examples, np.zeros(NUM_WEIGHTS), 1, 0, 1 / num_positives + 1e-3
        )
        prior = _estimate_prior(examples, ranking_weights)
        weights = _minimise_risk(
            examples, ranking_weights, prior, prior, 0.03 / num_positives + 1e-4
        )
    return QualityModel(tuple(weights.tolist()), prior)


def score_documents(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for each row.

    The score depends only on the full text, and is 0 for null or blank text. Rows with a null or
    duplicate id are scored normally. Other columns are ignored, and empty input gives empty output.
    """
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to the rows that score at least ``threshold``, preserving all columns."""
    return docs.filter(model.score("text") >= threshold)


class _LossStats(NamedTuple):
    """Means over a set of examples: negative-label loss, its gradient and Hessian, and inputs."""

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray
    inputs: np.ndarray


def _minimise_risk(
    examples: DataFrame,
    weights: np.ndarray,
    prior: float,
    correction: float,
    ridge: float,
) -> np.ndarray:
    """Minimise ``prior * P(+) + max(0, U(-) - correction * P(-))`` with damped Newton steps.

    ``P`` and ``U`` are the mean logistic loss for the given label on the trusted examples and on
    all examples. With ``correction`` equal to the prior, the second term is the unbiased
    negative-class risk, clipped at zero. With 0, the model just ranks trusted against unlabelled
    text. Each step weights that term by the ``multiplier`` in [0, 1] that brings it closest to
    zero.
    """
    penalty = np.diag([ridge] * len(FEATURES) + [1e-6])
    best_risk = np.inf
    step = np.zeros(NUM_WEIGHTS)
    multiplier = 1.0
    for _ in range(MAX_ITERATIONS):
        trial_weights = weights + step
        trusted_stats, all_stats = _compute_loss_stats(examples, trial_weights)
        pos_risk = (
            prior * (trusted_stats.loss - trusted_stats.inputs @ trial_weights)
            + trial_weights @ penalty @ trial_weights / 2
        )
        neg_risk = all_stats.loss - correction * trusted_stats.loss
        risk = pos_risk + max(neg_risk, 0)
        if abs(best_risk - risk) < TOLERANCE:
            break
        if risk > best_risk:
            step /= 2
            continue
        best_risk, weights = risk, trial_weights
        pos_grad = (
            prior * (trusted_stats.gradient - trusted_stats.inputs)
            + penalty @ trial_weights
        )
        neg_grad = all_stats.gradient - correction * trusted_stats.gradient
        hessian = (
            (prior - multiplier * correction) * trusted_stats.hessian
            + multiplier * all_stats.hessian
            + penalty
        )
        pos_step, neg_step = np.linalg.solve(
            hessian, np.stack([pos_grad, neg_grad], 1)
        ).T
        multiplier = np.clip(
            (neg_risk - neg_grad @ pos_step) / max(neg_grad @ neg_step, 1e-12), 0, 1
        )
        step = -pos_step - multiplier * neg_step
    return weights


def _estimate_prior(examples: DataFrame, ranking_weights: np.ndarray) -> float:
    """Estimate the class prior as the high-scoring fraction of all examples over that of trusted.

    Above a high enough score nearly all examples are positive. The cutoff with the lowest upper
    confidence bound is used.
    """
    terms = (
        col("features")[i] * weight
        for i, weight in enumerate(ranking_weights[:-1].tolist())
    )
    score = 1 / (1 + exp(-sum(terms, lit(float(ranking_weights[-1])))))
    bins = examples.groupBy(floor(score * SCORE_BINS)).agg(
        count_if("is_trusted"), F.count("*")
    )
    _, trusted_counts, all_counts = np.cumsum(
        sorted(bins.collect(), reverse=True), axis=0
    ).T
    confidence_term = np.log(4 / (1 - PRIOR_CONFIDENCE)) / 2
    error_bound = np.sqrt(confidence_term / trusted_counts[-1]) + np.sqrt(
        confidence_term / all_counts[-1]
    )
    trusted_frac, all_frac = (
        (counts / counts[-1])[trusted_counts > 0]
        for counts in (trusted_counts, all_counts)
    )
    cutoff_idx = np.argmin((all_frac + error_bound) / trusted_frac)
    return float(all_frac[cutoff_idx] / trusted_frac[cutoff_idx])


def _compute_loss_stats(
    examples: DataFrame, weights: np.ndarray
) -> tuple[_LossStats, _LossStats]:
    """Compute loss statistics for the trusted examples and for all examples in one pass."""
    partial_sums = examples.mapInArrow(
        partial(_compute_partial_sums, weights), "place long, value double"
    )
    totals = [
        value
        for _, value in sorted(partial_sums.groupBy("place").sum("value").collect())
    ]

    def to_mean_stats(sums: np.ndarray) -> _LossStats:
        count, loss = sums[:2]
        means = sums[2:].reshape(-1, NUM_WEIGHTS) / count
        return _LossStats(loss / count, means[0], means[1:-1], means[-1])

    return tuple(to_mean_stats(sums) for sums in np.reshape(totals, (2, -1)))


def _compute_partial_sums(
    weights: np.ndarray, batches: Batches
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((2, 2 + (NUM_WEIGHTS + 2) * NUM_WEIGHTS))
    for batch in batches:
        inputs = _add_intercept(
            batch["features"].flatten().to_numpy().reshape(-1, len(FEATURES))
        )
        trusted_inputs = inputs[batch["is_trusted"].to_numpy(zero_copy_only=False)]
        for total, rows in zip(totals, (trusted_inputs, inputs), strict=True):
            margins = rows @ weights
            scores = _sigmoid(margins)
            hessian = (rows.T * (scores * (1 - scores))) @ rows
            total[:2] += len(rows), np.logaddexp(0, margins).sum()
            total[2:] += np.vstack([scores @ rows, hessian, rows.sum(axis=0)]).ravel()
    yield pa.record_batch({"place": np.arange(totals.size), "value": totals.ravel()})


def _extract_features(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        features, has_words = extract_text_features(batch["text"])
        feature_vectors = to_list_array(
            features.ravel(), np.arange(len(batch) + 1) * len(FEATURES)
        )
        yield append_columns(batch.select(["doc_id"]), features=feature_vectors).filter(
            has_words
        )


def _add_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
