"""Quality rules: a few fixed limits, then boosted trees over document statistics.

The trees are fitted on the Spark driver from a bounded labelled sample and
flattened into arrays (feature, threshold, children, value), so that a batch of
documents is scored by a few array look-ups per tree level. For chosen
features the score may only fall as the feature grows: more symbols, repeated
lines or repeated passages never make a document better.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.labelled import labelled_features
from folio.llm.text_statistics import COUNTS, FEATURES, statistics_frame

FALLING = ("symbols", "dup_lines", "repeated_words", "exclamations")
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


@dataclass
class Trees:
    """Boosted trees of equal depth in arrays of shape (trees, nodes); node k has children 2k+1 and 2k+2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of each row of features."""
        rows = np.arange(len(x))
        total = np.full(len(x), self.base)
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, falling: tuple[int, ...], n_trees: int = 40, depth: int = 3,
              rate: float = 0.2, bins: int = 64, l2: float = 1.0) -> Trees:
    """Boost trees on the logistic loss with histogram splits.

    A split on a feature in ``falling`` needs a right value no higher than the
    left one, and both sides keep their values on their side of the middle,
    which makes the whole score fall along that feature. Without rows of both
    labels the trees are constant.
    """
    nodes = 2 ** (depth + 1) - 1
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0)
             for f in range(x.shape[1])]
    # Thresholds lie between neighbouring values, so a rule does not hang on one value's last digit.
    cuts = [(e[:-1] + e[1:]) / 2 if len(e) > 1 else e for e in edges]
    binned = np.stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)], 1)
    share = np.clip(y.mean() if len(y) else 1.0, 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    feature = np.zeros((n_trees, nodes), np.int64)
    threshold = np.full((n_trees, nodes), np.inf)
    value = np.zeros((n_trees, nodes))
    total = np.full(len(x), base)
    for t in range(n_trees if 0 < y.sum() < len(y) else 0):
        p = 1 / (1 + np.exp(-total))
        gradient, hessian = y - p, p * (1 - p)
        bounds = {0: (-np.inf, np.inf)}
        members = {0: np.arange(len(x))}
        for node in range(nodes):
            rows, (low, high) = members.pop(node), bounds.pop(node)
            g, h = gradient[rows].sum(), hessian[rows].sum()
            value[t, node] = np.clip(g / (h + l2), low, high)
            if node >= nodes // 2:
                total[rows] += rate * value[t, node]
                continue
            best = (1e-6, 0, -1, 0.0)
            for f, cut in enumerate(cuts if len(rows) > 1 else []):
                if not len(cut):
                    continue
                gl = np.cumsum(np.bincount(binned[rows, f], gradient[rows], len(cut) + 1))[:-1]
                hl = np.cumsum(np.bincount(binned[rows, f], hessian[rows], len(cut) + 1))[:-1]
                left, right = gl / (hl + l2), (g - gl) / (h - hl + l2)
                gain = gl * left + (g - gl) * right - g * g / (h + l2)
                if f in falling:
                    gain = np.where(right <= left, gain, -1)
                k = int(np.argmax(gain))
                if gain[k] > best[0]:
                    middle = np.clip((np.clip(left[k], low, high) + np.clip(right[k], low, high)) / 2, low, high)
                    best = (gain[k], f, k, middle)
            _, f, k, middle = best
            feature[t, node], threshold[t, node] = f, cuts[f][k] if k >= 0 else np.inf
            right = binned[rows, f] > k if k >= 0 else np.zeros(len(rows), bool)
            members[2 * node + 1], members[2 * node + 2] = rows[~right], rows[right]
            fall = k >= 0 and f in falling
            bounds[2 * node + 1] = (middle if fall else low, high)
            bounds[2 * node + 2] = (low, middle if fall else high)
    return Trees(feature, threshold, rate * value, base, depth)


def fit_quality_trees(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Trees:
    """Trees for ``labels.quality``, fitted on at most ``max_rows`` labelled documents."""
    x, y = labelled_features(docs, labels, "quality", max_rows)
    return fit_trees(x, y, tuple(FEATURES.index(f) for f in FALLING))


def apply_quality_rules(docs: DataFrame, trees: Trees) -> DataFrame:
    """Every row of ``docs`` with its counts, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than 10 words, or if more than
    a fifth of its words lie in five-word passages that repeat inside it; the
    trees judge the others. NULL text counts as empty and fails. Repeated rows
    each get the same verdict. Columns of ``docs`` with the names of these
    results are replaced.
    """
    results = [*COUNTS, "base_failed", "kept"]

    @F.pandas_udf(", ".join([f"{c} long" for c in COUNTS] + ["base_failed boolean", "kept boolean"]))
    def judge(texts: pd.Series) -> pd.DataFrame:
        measured = statistics_frame(texts)
        failed = ((measured["n_words"] < MIN_WORDS)
                  | (100 * measured["n_repeat_words"] > MAX_REPEAT_PERCENT * measured["n_words"]))
        good = trees.score(measured[FEATURES].to_numpy(float)) >= 0
        return measured[COUNTS].assign(base_failed=failed, kept=~failed & good)

    rest = docs.drop(*results).columns
    judged = docs.select(*rest, judge("text").alias("_judged"))
    return judged.select(*rest, *[F.col(f"_judged.{c}").alias(c) for c in results])
