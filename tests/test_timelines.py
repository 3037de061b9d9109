"""Operators on timelines, against plain loops over small random tables with one frequent key."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ordermart.operators.timelines import as_of_join, before, from_seconds, overlap_join, to_seconds

START = dt.datetime(2017, 10, 29, 0, 30)


def _rows(r, n):
    return [(r.choice("aaaaab"), r.randrange(60), r.choice([None, r.randrange(9)])) for _ in range(n)]


@pytest.mark.parametrize("slot", [1, 7, 1000])
@pytest.mark.parametrize("how", ["max", "sum"])
def test_before(spark, how, slot):
    rows = _rows(random.Random(slot), 80)
    got = before(spark.createDataFrame(rows, "k string, at int, v int"), "so_far", how, F.col("v"), ["k"], "at", slot)
    assert got.columns == ["k", "at", "v", "so_far"]
    for k, at, _, so_far in got.collect():
        earlier = [v for q, t, v in rows if q == k and t < at and v is not None]
        assert so_far == (sum(earlier) if how == "sum" else max(earlier, default=None))
    assert got.count() == len(rows)


def test_as_of_join(spark):
    r = random.Random(3)
    time = lambda s: START + dt.timedelta(minutes=s)
    left = [(k, time(t), i) for i, (k, t, _) in enumerate(_rows(r, 60))] + [(None, time(5), 60), ("a", None, 61)]
    right = [(k, time(t), i, v) for i, (k, t, v) in enumerate(_rows(r, 60))] + [(None, time(1), 60, 1), ("a", None, 61, 2)]
    got = as_of_join(spark.createDataFrame(left, "k string, t timestamp_ntz, n int"),
                     spark.createDataFrame(right, "k string, t timestamp_ntz, o int, v int"), "k", "t", "o", slot=600)
    found = {x.n: x.found for x in got.collect()}
    assert len(found) == got.count() == len(left)
    for k, t, n in left:
        best = max(((b, o, v) for q, b, o, v in right if q and q == k and b and t and b < t), key=lambda x: x[:2], default=None)
        assert (found[n] and tuple(found[n])) == best


@pytest.mark.parametrize("slot", [1, 5, 1000])
def test_overlap_join_gives_each_pair_once(spark, slot):
    r = random.Random(slot)
    spans = [[(k, i, s, s + r.randrange(-1, 15)) for i, (k, s, _) in enumerate(_rows(r, 50))] for _ in range(2)]
    left, right = (spark.createDataFrame(x, f"k string, {n} int, {n}1 int, {n}2 int") for x, n in zip(spans, "lr"))
    got = sorted((x.l, x.r) for x in overlap_join(left, right, "k", ("l1", "l2"), ("r1", "r2"), slot).collect())
    assert got == sorted((i, j) for k, i, a, b in spans[0] for q, j, c, d in spans[1]
                         if k == q and max(a, c) < min(b, d))


def test_seconds_ignore_clock_changes(spark):
    times = [dt.datetime(2017, 3, 26, 2, 30), dt.datetime(1969, 12, 31, 23, 59, 59), None]
    t = spark.createDataFrame([(x,) for x in times], "t timestamp_ntz")
    got = t.select(to_seconds(F.col("t")), from_seconds(to_seconds(F.col("t")))).collect()
    assert [g[1] for g in got] == times and got[1][0] == -1
