"""Toxicity by sparse logistic regression over hashed word n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.labelled import training_texts

#: Bound of the labelled sample, which is fitted in one task.
TRAINING_ROWS = 12_000
BITS = 20
PASSES = 4
ALPHA, BETA, L1, L2 = 3.0, 1.0, 5.0, 0.0

WORDS = re.compile(r"\w+")
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint64)


def features(text: str | None) -> np.ndarray:
    """Hashes (``BITS`` bits, repeats included) of a text's lower-cased words,
    pairs of neighbours, and pairs with one word between them."""
    words = WORDS.findall((text or "").lower())
    h = np.fromiter((crc32(w.encode("utf-8", "replace")) for w in words), np.uint64, len(words))
    one, near, skip = MULTIPLIERS
    mixed = [h * one, (h[:-1] * near + h[1:]) * one, (h[:-2] * skip + h[2:]) * one]
    return ((np.concatenate(mixed) & np.uint64(0xFFFFFFFF)) >> np.uint64(32 - BITS)).astype(np.int32)


@dataclass
class Weights:
    """The features with a weight, and the intercept."""

    index: np.ndarray
    weight: np.ndarray
    intercept: float

    def predict(self, texts: pd.Series) -> np.ndarray:
        table = np.zeros(1 << BITS, dtype=np.float32)
        table[self.index] = self.weight
        margin = np.empty(len(texts))
        for n, text in enumerate(texts):
            own = features(text)
            own = own[table[own] != 0]
            margin[n] = self.intercept + table[np.unique(own)].sum()
        return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def fit(rows: list[np.ndarray], labels: np.ndarray) -> Weights:
    """FTRL-proximal: every coordinate has its own learning rate, and L1 keeps
    the weights of uninformative ones at exactly zero.  Each row lists the
    distinct features that it has."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    def weights(i: np.ndarray | slice) -> np.ndarray:
        w = -(z[i] - np.sign(z[i]) * L1) / ((BETA + np.sqrt(n[i])) / ALPHA + L2)
        return np.where(np.abs(z[i]) > L1, w, 0.0)
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for k in order.permutation(len(rows)):
            i = np.append(rows[k], 1 << BITS)
            w = weights(i)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -50, 50))) - labels[k]
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / ALPHA * w
            n[i] += g * g
    w = weights(slice(None))
    index = np.flatnonzero(w[:-1])
    return Weights(index.astype(np.int32), w[index].astype(np.float32), float(w[-1]))


def _distinct_features(text: Column) -> Column:
    @F.pandas_udf("array<int>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(features(t)) for t in texts])
    return of(text)


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = TRAINING_ROWS) -> Weights:
    """Fit on at most ``max_rows`` of the ``labels`` (doc_id and ``label``, 0 or
    1) of ``docs``.  Features are hashed in parallel, one task then fits them,
    and only the weights reach the driver."""
    def fit_sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"order": [], "x": [], "label": []}), *batches])
        rows = rows.sort_values(["order", "label"])
        w = fit(rows.x.tolist(), rows.label.to_numpy(dtype=float))
        yield pd.DataFrame({"index": np.append(w.index, -1), "weight": np.append(w.weight, w.intercept)})

    sample = training_texts(docs, labels, label, max_rows).select(
        F.xxhash64("text").alias("order"), _distinct_features(F.col("text")).alias("x"), "label")
    fitted = sample.repartition(1).mapInPandas(fit_sample, "index int, weight double").toPandas()
    own = fitted[fitted["index"] >= 0]
    return Weights(own["index"].to_numpy(np.int32), own.weight.to_numpy(np.float32),
                   float(fitted.weight[fitted["index"] < 0].sum()))


def toxicity_score(text: Column, weights: Weights) -> Column:
    """Probability (0 to 1) that a text is toxic; NULL scores as an empty text."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(weights.predict(texts))
    return score(text)


def drop_toxic(docs: DataFrame, weights: Weights, threshold: float = 0.5) -> DataFrame:
    """``docs`` whose text scores below ``threshold``; a NULL text counts as empty,
    and repeated rows stay or go together.  All stay where nothing could be learnt,
    as from a table without labels."""
    if not len(weights.index):
        return docs
    return docs.where(toxicity_score(F.col("text"), weights) < threshold)
