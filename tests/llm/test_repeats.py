import random
from collections import Counter

import numpy as np
import pytest

from ordermart.llm import repeats


def cut(texts, length):
    """What stays of each text, by counting every string of ``length`` bytes."""
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        yield (bytes(b for b, g in zip(t, gone) if not g), len(t), sum(gone),
               sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)))


def texts(r):
    words = ["a", "b", "ab", "é", "the ", "cat ", "漢字", " ", "x" * 9]
    said = lambda n: "".join(r.choice(words) for _ in range(n))
    shared = [said(r.randrange(5, 40)) for _ in range(12)]
    mixed = ["".join(r.choice([said(r.randrange(12)), r.choice(shared)]) for _ in range(r.randrange(8))) for _ in range(150)]
    # One very frequent passage between different texts, and texts of one repeated letter or pair.
    frequent = ["".join(chr(97 + r.randrange(26)) for _ in range(40)) + shared[0] * 2
                + "".join(chr(97 + r.randrange(26)) for _ in range(40)) for _ in range(40)]
    return mixed + frequent + ["", None, "q" * 300, "q" * 29, "xy" * 70, mixed[3], mixed[3], frequent[0]]


@pytest.mark.parametrize(("length", "group"), [(30, 4096), (30, 5), (7, 4096), (2, 3)])
def test_equals_counting_every_string(spark, length, group, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP", group)
    monkeypatch.setattr(repeats, "BLOCK", 4 * group)
    rows = list(enumerate(texts(random.Random(length))))
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id bigint, text string, n_bytes int")
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans)
           for r in repeats.remove_repeated_bytes(docs.repartition(3), length).collect()}
    want = cut([(t or "").encode() for _, t in rows], length)
    assert got == {i: w for (i, _), w in zip(rows, want)}


def test_texts_longer_than_a_chunk(spark):
    r = random.Random(3)
    long = "".join(chr(97 + r.randrange(26)) for _ in range(150_000))
    rows = [(1, long[:90_000] + "-" + long[60_000:]), (2, "z" * 70_000), (None, long[65_300:65_700])]
    got = {x.doc_id: x for x in repeats.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert bytes(got[1].kept).decode() == long[:60_000] + "-" + long[90_000:]
    assert (got[2].n_removed, got[None].n_removed, got[1].n_spans) == (70_000, 400, 2)


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "w " * 150 + "end"), (1, "w " * 150 + "end"), (1, "short")], "doc_id bigint, text string")
    assert sorted(bytes(r.kept) for r in repeats.remove_repeated_bytes(docs).collect()) == [b"", b"", b"short"]
    assert repeats.remove_repeated_bytes(docs.where("false")).count() == 0


def test_anchors_depend_on_the_string_alone():
    data = np.frombuffer(random.Random(1).randbytes(70_000) * 2, np.uint8)
    found = {}
    for h, place, first, end, _ in repeats.anchors(data, np.array([len(data)]), 200):
        for hash_, p, a, b in zip(h, place, first, end):
            for start in range(a, b):
                assert found.setdefault(start % 70_000, (hash_, p - start)) == (hash_, p - start)
    assert len(found) == 70_000
