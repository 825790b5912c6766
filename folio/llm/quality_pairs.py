"""Document quality learned from preferences between pairs of documents.

Each pair says that one document is better than another. The Bradley-Terry
model gives every document a score so that the chance of being preferred is
the logistic function of the difference in scores; with scores linear in text
features, fitting is logistic regression on feature differences. A quantile of
the scores of the labelled documents then separates good from bad.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.labelled import labelled_features
from folio.llm.text_statistics import FEATURES, statistics_frame


@dataclass
class PairModel:
    """Clipped, scaled features times ``weights``, measured from ``threshold``."""

    low: np.ndarray
    high: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0

    def raw(self, x: np.ndarray) -> np.ndarray:
        return ((np.clip(x, self.low, self.high) - self.low) / (self.high - self.low)) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance, from 0 to 1, of being preferred to a document at the threshold."""
        return 1 / (1 + np.exp(-np.clip(self.raw(x) - self.threshold, -50, 50)))


def fit_pairs(better: np.ndarray, worse: np.ndarray, l2: float = 1e-3, steps: int = 25) -> PairModel:
    """Weights that minimise the logistic loss of feature differences, by Newton's method."""
    both = np.concatenate([better, worse])
    low, high = both.min(0), both.max(0)
    high = np.where(high > low, high, low + 1)
    difference = (better - worse) / (high - low)
    w = np.zeros(both.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(np.clip(difference @ w, -50, 50)))
        gradient = difference.T @ p / len(p) - l2 * w
        hessian = (difference * (p * (1 - p))[:, None]).T @ difference / len(p) + l2 * np.eye(len(w))
        step = np.linalg.solve(hessian, gradient)
        w += step * min(1.0, 10 / max(np.abs(step).max(), 1e-12))
    return PairModel(low, high, w)


def quantile_threshold(scores: np.ndarray, good: np.ndarray) -> float:
    """The score quantile that splits good from bad labelled documents with the fewest errors.

    Among equally good cuts the middle one is taken.
    """
    order = np.argsort(scores, kind="stable")
    s, g = scores[order], good[order].astype(int)
    errors = np.concatenate([[0], np.cumsum(g)]) + (1 - g).sum() - np.concatenate([[0], np.cumsum(1 - g)])
    best = np.flatnonzero(errors == errors.min())
    rank = best[len(best) // 2]
    return float((s[max(rank - 1, 0)] + s[min(rank, len(s) - 1)]) / 2)


def fit_quality_pairs(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, n_pairs: int = 200_000,
                      seed: int = 7) -> PairModel:
    """Fit on pairs of a good and a bad document from at most ``max_rows`` labelled ones.

    Pairs are drawn at random up to ``n_pairs``. Without documents of both
    labels every document scores 0.5.
    """
    x, y = labelled_features(docs, labels, "quality", max_rows)
    good, bad = x[y == 1], x[y == 0]
    if not len(good) or not len(bad):
        width = len(FEATURES)
        return PairModel(np.zeros(width), np.ones(width), np.zeros(width))
    rng = np.random.default_rng(seed)
    n = min(n_pairs, 20 * len(x))
    model = fit_pairs(good[rng.integers(len(good), size=n)], bad[rng.integers(len(bad), size=n)])
    model.threshold = quantile_threshold(model.raw(x), y)
    return model


def score_quality(docs: DataFrame, model: PairModel) -> DataFrame:
    """Every row of ``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on).

    NULL text counts as empty and is scored like any other; repeated rows score
    alike. Columns of ``docs`` named like the results are replaced.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(statistics_frame(texts)[FEATURES].to_numpy(float)))

    scored = docs.drop("score", "predicted").withColumn("score", score("text"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
