"""Differences between table versions, against plain comparison of their rows."""

import random
from collections import Counter, defaultdict

from ordermart.operators.changes import table_changes
from ordermart.plans.changes import warehouse_changes
from ordermart.plans.warehouse import build_warehouse
from ordermart.sources.feeds import Staged
from tests.feeds import order, standard_feeds, write_feeds

SCHEMA = "id string, b int, a string, c double"


def plain(old, new):
    sides = [defaultdict(list), defaultdict(list)]
    for side, rows in zip(sides, (old, new)):
        for r in rows:
            side[r[0]].append(r[1:])
    for i in {*sides[0], *sides[1]}:
        a, b = sides[0].get(i, []), sides[1].get(i, [])
        if Counter(a) != Counter(b):
            names = [n for n, k in (("a", 1), ("b", 0), ("c", 2)) if Counter(x[k] for x in a) != Counter(x[k] for x in b)]
            yield i, "changed" if a and b else "added" if b else "removed", ",".join(names) if a and b else None


def test_changes_equal_plain_comparison(spark):
    r = random.Random(1)
    row = lambda i: (i, r.choice([None, 1, 2]), r.choice([None, "", "x"]), r.choice([None, 0.5]))
    old = [row(f"i{n}") for n in range(150)] + [row(None) for _ in range(5)] + [("twice", 1, "x", None)] * 2
    new = [o if r.random() < 0.6 else row(o[0]) for o in old if r.random() < 0.9] + [row(f"n{n}") for n in range(9)]
    new += [("swapped", None, "1", None)]
    old += [("swapped", 1, None, None)]
    got = table_changes(spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new[::-1], SCHEMA).repartition(3), "id")
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, plain(old, new)))


def test_reordered_and_empty_tables_do_not_differ(spark):
    t = spark.createDataFrame([("a", 1, "x", 0.0), ("a", 2, None, 0.0), (None, None, None, None)], SCHEMA)
    assert table_changes(t, t.orderBy("b"), "id").count() == 0
    assert table_changes(t.where("false"), t.where("false"), "id").count() == 0


def test_rows_are_shuffled_once(spark):
    t = spark.createDataFrame([("a", 1, "x", 0.0)], SCHEMA)
    plan = table_changes(t, t.where("b > 1"), "id")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_warehouse_versions(spark, tmp_path):
    feeds = standard_feeds()
    old = build_warehouse(Staged(spark, write_feeds(spark, str(tmp_path / "old"), **feeds)))
    feeds["orders"] = [order("o0", "c0", ord_=9), *feeds["orders"][1:2], order("o3", "c3", status="shipped", ord_=2)]
    feeds["order_items"] = [(*x[:-1], x[-1] + 5) for x in feeds["order_items"]] + [("o0", "1", "p", "s1", None, "1", "1", 1)]
    feeds["customers"] = [("c0", "u0", "01001", "x", "xx", 5), *feeds["customers"]]
    new = build_warehouse(Staged(spark, write_feeds(spark, str(tmp_path / "new"), **feeds)))
    got = {tuple(r) for r in warehouse_changes(old, new).collect()}
    late = "delivery_time_days,delivery_time_difference_days,is_late_delivery_flag,order_status"
    changed = {r for r in got if r[2] == "changed"}
    assert got - changed == {("dim_customer", "c0", "added", None), ("fact_order_delivery", "o0", "added", None),
                             ("fact_order_delivery", "o1", "removed", None)}
    assert [r[:2] for r in changed] == [("fact_order_delivery", "o3")] and set(changed.pop()[3].split(",")) >= set(late.split(","))
    assert warehouse_changes(old, old).count() == 0
