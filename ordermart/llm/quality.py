"""Text quality by gradient-boosted trees over statistics of a document."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.labelled import training_texts

#: Bound of the labelled sample whose statistics are fitted at the driver.
TRAINING_ROWS = 20_000
STATISTICS = 20
BINS, TREES, DEPTH, RATE, SMOOTHING = 64, 80, 4, 0.15, 1.0


def statistics(text: str | None) -> list[float]:
    """Sizes, repetition and shares of character classes; zeros for texts
    without words."""
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * STATISTICS
    lines = [line for line in text.split("\n") if line.strip()]
    counts, pairs = Counter(words), Counter(zip(words, words[1:]))
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    share = raw / raw.sum()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = share[65:91].sum() + share[97:123].sum()
    return [
        np.log1p(len(text)), np.log1p(len(words)), lengths.mean(), lengths.max(), lengths.std(),
        len(counts) / len(words), counts.most_common(1)[0][1] / len(words),
        sum(n for n in pairs.values() if n > 1) / len(words),
        len(words) / len(lines), len(set(lines)) / len(lines),
        letters, share[65:91].sum() / max(letters, 1e-9), share[48:58].sum(), share[128:].sum(),
        share[[46, 44, 59, 58]].sum(), share[[33, 63]].sum(), share[[34, 39, 40, 41, 45]].sum(),
        share[[35, 36, 37, 38, 42, 43, 60, 61, 62, 64, 92, 94, 95, 124, 126]].sum(), share[124],
        float(np.mean(lengths == 1)),
    ]


@dataclass
class Trees:
    """Complete binary trees of one depth; node n's children are 2n + 1 and 2n + 2.

    ``feature`` and ``threshold`` have a row per tree and a column per inner
    node, ``value`` a column per leaf.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probabilities; all rows go down all trees one level at a time."""
        node = np.zeros((len(x), len(self.feature)), dtype=np.int64)
        tree, row = np.arange(len(self.feature)), np.arange(len(x))[:, None]
        while node.size and node[0, 0] < self.feature.shape[1]:
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.threshold[tree, node])
        margin = self.base + self.value[tree, node - self.feature.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-margin))


def fit(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boost trees on the logistic loss, splitting at the borders of histogram bins."""
    rows, features = x.shape
    inner, leaves = 2 ** DEPTH - 1, 2 ** DEPTH
    if not rows:
        return Trees(0.0, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)))
    share = (y.sum() + 0.5) / (rows + 1)
    trees = Trees(float(np.log(share / (1 - share))), np.zeros((TREES, inner), int),
                  np.full((TREES, inner), np.inf), np.zeros((TREES, leaves)))
    borders = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(b, c) for b, c in zip(borders, x.T)], axis=1)
    cell = binned + np.arange(features) * BINS
    margin = np.full(rows, trees.base)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(rows, dtype=np.int64)
        for level in range(DEPTH):
            start, width = 2 ** level - 1, 2 ** level
            at = ((node - start)[:, None] * features * BINS + cell).ravel()
            g, h = (np.bincount(at, np.repeat(v, features), width * features * BINS).reshape(width, features, BINS)
                    .cumsum(axis=2) for v in (gradient, weight))
            gain = (g ** 2 / (h + SMOOTHING) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + SMOOTHING)
                    - g[..., -1:] ** 2 / (h[..., -1:] + SMOOTHING))[..., :-1].reshape(width, -1)
            best = gain.argmax(axis=1)
            feature, border = best // (BINS - 1), best % (BINS - 1)
            # A node without gain sends all rows to the left.
            split = np.where(gain.max(axis=1) > 1e-6, border, BINS)
            trees.feature[t, start:start + width] = feature
            trees.threshold[t, start:start + width] = np.where(split < BINS, borders[feature, border], np.inf)
            own = node - start
            node = 2 * node + 1 + (binned[np.arange(rows), feature[own]] > split[own])
        leaf = node - inner
        g, h = (np.bincount(leaf, v, leaves) for v in (gradient, weight))
        trees.value[t] = RATE * g / (h + SMOOTHING)
        margin += trees.value[t][leaf]
    return trees


def _statistics(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])
    return of(text)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = TRAINING_ROWS) -> Trees:
    """Fit on at most ``max_rows`` of the ``labels`` (doc_id and ``label``, 0 or
    1) of ``docs``.  Only the sample's statistics reach the driver."""
    rows = training_texts(docs, labels, label, max_rows).select(_statistics(F.col("text")).alias("x"), "label").toPandas()
    rows = rows.sort_values("x", key=lambda s: s.map(tuple))  # sums don't depend on the order of tasks
    return fit(np.array(rows.x.tolist(), dtype=float).reshape(-1, STATISTICS), rows.label.to_numpy(dtype=float))


def quality_score(text: Column, trees: Trees) -> Column:
    """Probability (0 to 1) that a text is good; NULL scores as an empty text."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(trees.predict(np.array([statistics(t) for t in texts]).reshape(-1, STATISTICS)))
    return score(text)
