"""Bounded-size stratified sampling and linear model training."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.operators.ordered import top_per_group

SparseRow = tuple[np.ndarray, np.ndarray]

MAX_STRATA = 256


def stratified_sample(df: DataFrame, stratum_col: str, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows by `doc_id` hash, with an equal quota per stratum.

    Rows with a null id are sampled by content hash. Strata are counted first so that only about
    twice the sample size is shuffled.
    """
    counts = df.groupBy(stratum_col).count().limit(MAX_STRATA + 1).collect()
    if len(counts) > min(MAX_STRATA, max_rows):
        raise ValueError(
            f"{stratum_col} has more than {min(MAX_STRATA, max_rows)} different values"
        )
    if not counts:
        return df
    quota = max_rows // len(counts)
    fractions = F.create_map(
        *(
            F.lit(item)
            for stratum, count in counts
            for item in (stratum, (2 * quota + 20) / count)
        )
    )
    fallback_hash = F.when(F.isnull("doc_id"), F.xxhash64(*df.columns))
    sample_key = (
        F.pmod(F.xxhash64("doc_id", fallback_hash, stratum_col), F.lit(2**52)) / 2**52
    )
    candidates = df.withColumn("_draw", sample_key).where(
        F.col("_draw") < fractions[F.col(stratum_col)]
    )
    return top_per_group(candidates, [stratum_col], "_draw", quota).select(*df.columns)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * np.asarray(logits, np.float64))


def fit_svm(
    rows: Sequence[SparseRow],
    labels: np.ndarray,
    n_features: int,
    cost: float = 4.0,
    epochs: int = 12,
) -> np.ndarray:
    """Fit a linear SVM with no bias term on labels +1 and -1, and return its weights.

    Uses dual coordinate descent on the squared hinge loss (Hsieh et al., ICML 2008). Class weights
    are balanced, so both classes contribute equally regardless of their row counts.
    """
    weights = np.zeros(n_features, np.float32)
    duals = np.zeros(len(rows))
    class_freqs = np.where(labels > 0, np.mean(labels > 0), np.mean(labels < 0))
    ridge_terms = class_freqs / cost
    hessian_diag = ridge_terms + [values @ values for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            columns, values = rows[i]
            gradient = (
                labels[i] * (weights.take(columns) @ values)
                - 1
                + ridge_terms[i] * duals[i]
            )
            step = max(-duals[i], -gradient / hessian_diag[i])
            if step:
                duals[i] += step
                weights[columns] += float(step * labels[i]) * values
    return weights


@dataclass(frozen=True)
class Logistic:
    """A logistic regression model."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, features: np.ndarray, targets: np.ndarray, ridge: float = 1.0
    ) -> "Logistic":
        """Fit targets in [0, 1] by Newton's method. With no training rows, the model predicts 0.5."""
        design = np.hstack([features, np.ones((len(features), 1), features.dtype)])

        def loss(weights: np.ndarray) -> float:
            logits = (design @ weights.astype(design.dtype)).astype(np.float64)
            penalty = ridge * weights @ weights / 2
            return np.sum(np.logaddexp(0, logits) - targets * logits) + penalty

        weights = np.zeros(design.shape[1])
        for _ in range(30):
            probs = sigmoid(design @ weights.astype(design.dtype))
            gradient = (probs - targets).astype(design.dtype) @ design + ridge * weights
            scaled = design * np.sqrt(probs * (1 - probs)).astype(design.dtype)[:, None]
            step = np.linalg.solve(
                scaled.T @ scaled + ridge * np.eye(len(weights)), gradient
            )
            if gradient @ step < 1e-3:
                break
            current_loss = loss(weights)
            trial_weights = (weights - step / 2**halvings for halvings in range(20))
            weights = next(
                (trial for trial in trial_weights if loss(trial) < current_loss),
                weights,
            )
        return cls(weights[:-1].astype(features.dtype), float(weights[-1]))

    @classmethod
    def calibrate(cls, scores: np.ndarray, labels: np.ndarray) -> "Logistic":
        """Fit Platt scaling on one or more scores. Smoothed targets keep the log odds finite."""
        n_positive = np.count_nonzero(labels)
        n_negative = np.count_nonzero(labels == 0)
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        return cls.fit(scores.astype(np.float64), targets, ridge=0.01)

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds for each row."""
        return features @ self.weights + self.bias
