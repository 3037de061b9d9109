"""Streaming jobs on feeds that arrive in files, stopped and restarted."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ordermart.plans.fact import delivery_measures, parse_order_timestamps
from ordermart.sources import store
from ordermart.sources.feeds import stage_rows
from ordermart.streaming.hours import count_hours_continuously, hourly_orders
from ordermart.streaming.orders import count_orders_continuously, order_feed_stream, stage_orders_continuously
from ordermart.streaming.sold_lines import join_lines_continuously, still_waiting, with_arrival
from tests.feeds import feed_frame, item, order


def _feed(spark):
    rows = [order(f"o{i}", "c", purchased=f"2017-03-{1 + i % 5:02d} 10:00:00",
                  delivered="2017-03-20 10:00:00" if i % 3 else "NA", ord_=i) for i in range(30)]
    rows.append(order("bad", "c", purchased="not-a-date", ord_=30))
    return feed_frame(spark, "raw_orders", rows)


def test_stage_and_count_exactly_once_across_restart(spark, tmp_path):
    feed = _feed(spark)
    src, sink, ck1 = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ck1")
    root, ck2 = str(tmp_path / "counts"), str(tmp_path / "ck2")
    feed.where("_ord < 12").coalesce(1).write.parquet(src)
    for _ in range(2):  # second start right after the first: nothing new, nothing repeated
        stage_orders_continuously(order_feed_stream(spark, src, feed.schema), sink, ck1).awaitTermination()
        count_orders_continuously(order_feed_stream(spark, src, feed.schema), root, "daily", ck2).awaitTermination()
    feed.where("_ord >= 12").repartition(3).write.mode("append").parquet(src)
    stage_orders_continuously(order_feed_stream(spark, src, feed.schema), sink, ck1).awaitTermination()
    count_orders_continuously(order_feed_stream(spark, src, feed.schema), root, "daily", ck2).awaitTermination()

    staged = spark.read.parquet(sink).drop("_load_timestamp")
    batch = stage_rows(feed, "stg_orders", None).drop("_load_timestamp")
    assert sorted(staged.collect()) == sorted(batch.collect())

    p = parse_order_timestamps(batch).select("_ord", F.col("purchased_at").cast("date").alias("d"),
                                             F.col("delivered_at").isNotNull().alias("dl"))
    m = delivery_measures(batch).select("_ord", "is_late_delivery_flag")
    exp = (p.join(m, "_ord").where("d IS NOT NULL").groupBy("d")
           .agg(F.count(F.lit(1)), F.count_if("dl"), F.count_if("is_late_delivery_flag")))
    got = store.read_table(spark, root, "daily")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in exp.collect())


def _batches(checkpoint):
    return len([f for f in (checkpoint / "commits").iterdir() if f.name.isdigit()])


def test_small_files_that_wait_are_counted_in_one_batch(spark, tmp_path):
    feed = _feed(spark)
    src, root, ckpt = str(tmp_path / "src"), str(tmp_path / "counts"), tmp_path / "ckpt"
    feed.repartition(6).write.parquet(src)
    count_orders_continuously(order_feed_stream(spark, src, feed.schema), root, "daily", str(ckpt)).awaitTermination()
    assert _batches(ckpt) == 1
    assert store.read_table(spark, root, "daily").agg(F.sum("orders")).first()[0] == 30
    one_each = order_feed_stream(spark, src, feed.schema, files_per_batch=1)
    count_orders_continuously(one_each, root, "by_file", str(tmp_path / "by_file")).awaitTermination()
    assert _batches(tmp_path / "by_file") == 6
    assert sorted(store.read_table(spark, root, "by_file").collect()) == sorted(store.read_table(spark, root, "daily").collect())


def _in_batches(spark, folder, feed, sizes):
    """Writes ``feed`` as one file per size and yields after each."""
    rows = feed.orderBy("_ord").collect()
    for n in sizes:
        spark.createDataFrame(rows[:n], feed.schema).coalesce(1).write.mode("append").parquet(folder)
        rows = rows[n:]
        yield
    assert not rows


def test_hours_close_once_whatever_the_batches(spark, tmp_path):
    r = random.Random(5)
    start = dt.datetime(2017, 1, 1)
    times = [start + dt.timedelta(hours=3 * i - (r.random() < 0.3) * r.randrange(200), minutes=r.randrange(60)) for i in range(120)]
    feed = feed_frame(spark, "raw_orders", [order(f"o{i}", "c", purchased=str(t), ord_=i * 30_000)
                                            for i, t in enumerate(times)] + [order("bad", "c", purchased="?", ord_=120 * 30_000)])
    clock, want = None, {}
    for t in times:
        hour = t.replace(minute=0)
        late = clock is not None and clock >= hour + dt.timedelta(hours=73)
        want.setdefault(hour, [0, 0])[late] += 1
        clock = max(clock or t, t)
    for name, sizes in (("one", [121]), ("many", [1, 40, 3, 50, 27])):
        src, root, ckpt = (str(tmp_path / f"{name}-{x}") for x in ("src", "root", "ckpt"))
        published = {}
        for _ in _in_batches(spark, src, feed, sizes):
            count_hours_continuously(order_feed_stream(spark, src, feed.schema), root, "hours", ckpt).awaitTermination()
            closed = {x.purchase_hour: x.orders for x in hourly_orders(store.read_table(spark, root, "hours")).collect()}
            assert published.items() <= closed.items()
            published = closed
        state = store.read_table(spark, root, "hours")
        assert {x.purchase_hour: [x.orders, x.late_orders] for x in hourly_orders(state, closed_only=False).collect()} == want
        assert 0 < len(published) < len(want)


def _sold(rows):
    return sorted((x.order_ord if x.order_ord is not None else -1, x.line_ord if x.line_ord is not None else -1, x.outcome, x.order_id or "")
                  for x in rows)


def test_orders_and_lines_meet_whichever_comes_first(spark, tmp_path):
    orders = feed_frame(spark, "raw_orders", [order(f"o{i}", "c", ord_=i) for i in range(20)])
    sold = [f"o{i * 7 % 26}" for i in range(30)] + [None, None, "NA"]
    lines = feed_frame(spark, "raw_order_items", [item(o, "1", "s", ord_=i) for i, o in enumerate(sold)])
    want = [(int(o[1:]), i, "matched", o) for i, o in enumerate(sold) if o and o != "NA" and int(o[1:]) < 20]
    want += [(i, -1, "no_lines", f"o{i}") for i in range(20) if f"o{i}" not in sold]
    want += [(-1, i, "no_order", o if o and o != "NA" else "") for i, o in enumerate(sold) if not o or o == "NA" or int(o[1:]) >= 20]
    a, b, sink, ckpt = (str(tmp_path / x) for x in ("orders", "lines", "sink", "ckpt"))
    for _ in zip(_in_batches(spark, a, orders, [2, 13, 5]), _in_batches(spark, b, lines, [20, 3, 10])):
        streams = [with_arrival(order_feed_stream(spark, folder, t.schema)) for folder, t in ((a, orders), (b, lines))]
        join_lines_continuously(*streams, sink, ckpt).awaitTermination()
    given_out = spark.read.parquet(sink)
    assert given_out.where("outcome <> 'matched'").count() == 0
    assert _sold(given_out.unionByName(still_waiting(orders, lines, given_out)).collect()) == sorted(want)


def test_waiting_rows_are_kept_on_disk(spark, tmp_path):
    orders = feed_frame(spark, "raw_orders", [order(f"o{i}", "c", ord_=i) for i in range(4)])
    lines = feed_frame(spark, "raw_order_items", [item("o1", "1", "s", ord_=1)])
    a, b, sink, ckpt = (str(tmp_path / x) for x in ("orders", "lines", "sink", "ckpt"))
    orders.write.parquet(a)
    lines.write.parquet(b)
    kind = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(kind)
    join_lines_continuously(*(with_arrival(order_feed_stream(spark, x, t.schema)) for x, t in ((a, orders), (b, lines))),
                            sink, ckpt).awaitTermination()
    assert spark.conf.get(kind) == before
    assert list((tmp_path / "ckpt" / "state").rglob("*.zip"))  # tables on disk, packed; rows in memory leave none


def test_unmatched_rows_come_out_when_their_time_is_up(spark, tmp_path):
    day = lambda n: F.lit(f"2024-01-{n:02d} 00:00:00").cast("timestamp")
    orders = feed_frame(spark, "raw_orders", [order("o1", "c", ord_=1), order("o2", "c", ord_=2), order("o9", "c", ord_=9)])
    lines = feed_frame(spark, "raw_order_items", [item("o2", "1", "s", ord_=5), item("ox", "1", "s", ord_=6), item("o9", "1", "s", ord_=7)])
    a, b, sink, ckpt = (str(tmp_path / x) for x in ("orders", "lines", "sink", "ckpt"))
    for late in (False, True):
        for folder, feed, first in ((a, orders, 9), (b, lines, 7)):
            part = feed.where((F.col("_ord") >= first) if late else (F.col("_ord") < first))
            part.withColumn("arrived", day(9 if late else 1)).write.mode("append").parquet(folder)
        schemas = [spark.read.parquet(x).schema for x in (a, b)]
        streams = [order_feed_stream(spark, x, s) for x, s in zip((a, b), schemas)]
        join_lines_continuously(*streams, sink, ckpt, wait="3 days").awaitTermination()
    assert _sold(spark.read.parquet(sink).collect()) == [(-1, 6, "no_order", "ox"), (1, -1, "no_lines", "o1"),
                                                         (2, 5, "matched", "o2"), (9, 7, "matched", "o9")]
