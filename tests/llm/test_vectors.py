import numpy as np
import pytest

from ordermart.llm import vectors
from tests.llm.graphs import components

SCHEMA = "vec_id bigint, embedding array<float>, label int"


@pytest.mark.parametrize("block", [2048, 16])
def test_links_and_components_equal_brute_force(spark, block, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", block)
    r = np.random.default_rng(5)
    centres = r.normal(size=(12, 48))
    x = np.concatenate([centres[np.zeros(60, int)] + r.normal(size=(60, 48)) * 0.13,
                        centres[r.integers(12, size=60)] + r.normal(size=(60, 48)) * 0.1, centres[:3], centres[:3] * 7])
    x = x.astype(np.float32)
    labels = r.integers(2, size=len(x))
    labels[:60] = 1
    rows = [(i + 10, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, labels))]
    got = {q.vec_id: (q.n_links, q.component_id)
           for q in vectors.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    y = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = (y @ y.T >= 0.98) & (labels[:, None] == labels[None])
    np.fill_diagonal(linked, False)
    root = components(range(len(x)), lambda a, b: linked[a, b])
    assert got == {i + 10: (int(linked[i].sum()), root[i] + 10) for i in range(len(x))}


def test_odd_vectors_link_with_nothing(spark):
    good = [1.0, 2.0, 3.0]
    rows = [(1, good, 1), (2, good, 1), (3, good, None), (4, None, 1), (5, [0.0] * 3, 1), (6, [1.0, None, 3.0], 1),
            (7, [1.0, float("nan"), 3.0], 1), (8, [float("inf"), 0.0, 0.0], 1), (9, [], 1), (10, [1.0, 2.0], 1),
            (11, [5.0], 1), (None, good, 1), (2, good, 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = sorted(((r.vec_id or 0, r.n_links, r.component_id) for r in vectors.near_vectors(table).collect()))
    assert got == [(0, 0, None), (1, 2, 1), (2, 2, 1), (2, 2, 1)] + [(i, 0, i) for i in range(3, 12)]
    assert vectors.near_vectors(table.where("false")).count() == 0


def test_one_id_with_several_vectors(spark):
    near = [[1.0, 2.0, 3.0], [1.0, 2.0, 3.01], [1.0, 2.01, 3.0]]
    rows = [(4, near[0], 1), (4, near[1], 1), (9, near[2], 1), (4, [3.0, -1.0, 0.0], 1), (2, [3.0, -1.0, 0.01], 1)]
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in vectors.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(2, 1, 2), (4, 1, 2), (4, 2, 4), (4, 2, 4), (9, 2, 4)]
