import numpy as np
import pytest

from ordermart.llm import codes

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def plain(vectors, parts=8, entries=16, rounds=6):
    """The same compression with every distance computed for itself."""
    x = np.floor(np.array(vectors, dtype=np.float32).astype(float) * 4096).astype(int).reshape(len(vectors), parts, -1)
    books = [[list(map(int, v[p])) for v in x[:entries]] for p in range(parts)]
    nearest = lambda book, part: min((sum((a - b) ** 2 for a, b in zip(e, part)), i) for i, e in enumerate(book))
    x = x.tolist()
    for _ in range(rounds):
        for p, book in enumerate(books):
            own = {}
            for v in x:
                own.setdefault(nearest(book, v[p])[1], []).append(v[p])
            for i, members in own.items():
                book[i] = [sum(c) // len(members) for c in zip(*members)]
    found = [[nearest(book, part) for book, part in zip(books, v)] for v in x]
    return [("".join(f"{i:02x}" for _, i in f), sum(e for e, _ in f)) for f in found], books


def test_nearest_entries_with_shared_prefixes(monkeypatch):
    r = np.random.default_rng(2)
    for leaves in (1, 7, 4096):
        monkeypatch.setattr(codes, "LEAVES", leaves)
        for width, span in ((1, 3), (4, 3), (5, 1000)):
            parts, entries = r.integers(-span, span, (300, width)), r.integers(-span, span, (9, width))
            far = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
            code, error = codes.nearest(parts, entries)
            assert (code == far.argmin(axis=1)).all() and (error == far.min(axis=1)).all()


def test_codes_equal_plain_rounds(spark):
    r = np.random.default_rng(4)
    x = np.concatenate([r.normal(size=(90, 16)) * 0.3, np.tile(r.normal(size=16), (60, 1)), np.zeros((3, 16))])
    rows = [(i * 3, v.tolist(), None if i % 5 == 0 else i % 3) for i, v in enumerate(x)]
    odd = [(1, None, 1), (2, [1.0, None] * 8, 1), (4, [float("nan")] * 16, 1), (5, [float("-inf")] * 16, None)]
    table = spark.createDataFrame([rows[i] for i in r.permutation(len(rows))] + odd, SCHEMA).repartition(4)
    coded, books = codes.compress(table)
    want, want_books = plain([v for _, v, _ in rows])
    assert books.tolist() == want_books
    got = coded.orderBy("vec_id").collect()
    assert [(g.vec_id, g.label, g.code, g.error) for g in got] == [(i, k, *w) for (i, _, k), w in zip(rows, want)]


def test_few_vectors_repeated_rows_and_none(spark):
    table = spark.createDataFrame([(7, [0.5] * 8, None), (7, [0.5] * 8, None), (None, [0.0] * 8, 1)], SCHEMA)
    coded, books = codes.compress(table)
    assert sorted((r.code, r.error) for r in coded.collect()) == [("00" * 8, 0), ("00" * 8, 0), ("02" * 8, 0)]
    assert books.shape == (8, 3, 1)
    coded, books = codes.compress(table.where("false"))
    assert coded.count() == 0 and books.size == 0
    with pytest.raises(Exception, match="too large"):
        codes.compress(spark.createDataFrame([(1, [1e9] * 8, 1)], SCHEMA))
