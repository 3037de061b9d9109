import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ordermart.llm import labelled, quality, toxicity


def corpus(spark, spoil):
    r = random.Random(6)
    rows = []
    for i in range(900):
        text = [f"w{int(r.paretovariate(0.5)) % 5000}" for _ in range(r.randrange(5, 80))]
        label = int(r.random() < 0.4)
        rows.append((i, " ".join(spoil(r, text) if label else text), label))
    rows += [(1000, None, 0), (1001, "", 1), (1002, "x", None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, label int")


def held_out_accuracy(rows, score):
    known, unseen = (rows.where((labelled.fold(F.col("doc_id"), 3) == 0) == held) for held in (False, True))
    scored = unseen.where("label is not null and length(text) > 0").withColumn("score", score(known)).collect()
    assert len(scored) > 200 and all(0 <= r.score <= 1 for r in scored)
    return np.mean([(r.score >= 0.5) == r.label for r in scored])


def test_toxic_words_are_learnt(spark):
    def spoil(r, text):
        text.insert(r.randrange(len(text)), r.choice(["badword", "worseword"]))
        return text
    rows = corpus(spark, spoil)
    assert held_out_accuracy(rows, lambda known: toxicity.toxicity_score(
        F.col("text"), toxicity.train(known, known, "label"))) > 0.95
    weights = toxicity.train(rows, rows, "label")
    assert len(weights.index) < 1000
    kept = toxicity.drop_toxic(rows, weights)
    assert kept.columns == rows.columns and kept.where("doc_id = 1000").count() == 1


def test_repetition_is_learnt(spark):
    rows = corpus(spark, lambda r, text: text[:3] * (len(text) // 3 + 1))
    assert held_out_accuracy(rows, lambda known: quality.quality_score(
        F.col("text"), quality.train(known, known, "label"))) > 0.95


def test_trees_fit_an_interaction_and_walk_like_a_loop():
    x = np.random.default_rng(0).normal(size=(3000, 4))
    y = ((x[:, 0] > 0) ^ (x[:, 2] > 0.5)).astype(float)
    trees = quality.fit(x, y)
    assert ((trees.predict(x) > 0.5) == y).mean() > 0.97
    def walk(row):
        margin = trees.base
        for f, t, v in zip(trees.feature, trees.threshold, trees.value):
            node = 0
            while node < len(f):
                node = 2 * node + 1 + (row[f[node]] > t[node])
            margin += v[node - len(f)]
        return 1 / (1 + np.exp(-margin))
    assert np.allclose(trees.predict(x[:20]), [walk(r) for r in x[:20]])


def test_without_labels(spark):
    rows = corpus(spark, lambda r, text: text)
    none = rows.where("false")
    for module, score in ((toxicity, toxicity.toxicity_score), (quality, quality.quality_score)):
        model = module.train(rows, none, "label")
        assert rows.where("doc_id > 990").select(score(F.col("text"), model).alias("s")).where("s between 0 and 1").count() == 3
    assert np.isfinite(quality.statistics("\n")).all() and len(toxicity.features("one")) == 1
    assert toxicity.fit([], np.zeros(0)).predict(pd.Series(["a", None])).tolist() == [0.5, 0.5]


def test_nothing_is_toxic_without_labels(spark):
    rows = corpus(spark, lambda r, text: text)
    weights = toxicity.train(rows, rows.where("false"), "label")
    assert toxicity.drop_toxic(rows, weights).count() == rows.count()
