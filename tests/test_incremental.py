"""Batch-by-batch merges against a full rebuild, on small built feeds."""

from ordermart.operators.rows import materialize
from ordermart.plans.calendar import build_dim_date
from ordermart.plans.dimensions import build_dim_customer, build_dim_seller, build_geo_map
from ordermart.plans.fact import build_fact_order_delivery
from ordermart.plans.incremental import BUCKET, MONTH, _bucket, merge_dim_customer_batch, merge_fact_batch
from ordermart.schemas import FACT
from ordermart.sources import store
from ordermart.sources.feeds import DEFAULT_LOAD_TS, stage_rows
from tests.feeds import customer, feed_frame, item, order, standard_feeds


def _staged(spark, feed, rows):
    table = {"raw_orders": "stg_orders", "raw_order_items": "stg_order_items",
             "raw_customers": "stg_customers", "raw_sellers": "stg_sellers",
             "raw_geolocation": "stg_geolocation"}[feed]
    return stage_rows(feed_frame(spark, feed, rows), table, DEFAULT_LOAD_TS)


def _rows(df, drop):
    return sorted(tuple(r) for r in df.drop(*drop).collect())


def test_fact_merge_equals_rebuild(spark, tmp_path):
    feeds = standard_feeds()
    orders = feeds["orders"] + [order("o5", "c2", ord_=4)]
    items = feeds["order_items"] + [item("o5", "1", "s1", "4.00", "1.00", 4), item("o1", "3", "s1", "1.00", "0", 5),
                                    item("o4", "1", "s2", "2.00", "0", 6)]
    geo = materialize(build_geo_map(_staged(spark, "raw_geolocation", feeds["geolocation"])))
    cal = materialize(build_dim_date(spark))
    cust = build_dim_customer(_staged(spark, "raw_customers", feeds["customers"]), geo, DEFAULT_LOAD_TS)
    sell = build_dim_seller(_staged(spark, "raw_sellers", feeds["sellers"]), geo, DEFAULT_LOAD_TS)
    o, i = _staged(spark, "raw_orders", orders), _staged(spark, "raw_order_items", items)
    root = str(tmp_path)
    # Batch 1: o5's line arrives before o5; batch 2: o5, o1's third line, o4's first line; then batch 2 again.
    batches = [(o.where("_ord < 4"), i.where("_ord <= 4")), (o.where("_ord >= 4"), i.where("_ord > 4")),
               (o.where("_ord >= 4"), i.where("_ord > 4"))]
    keys = {}
    for bo, bi in batches:
        merged = merge_fact_batch(spark, root, bo, bi, cal, cust, sell, DEFAULT_LOAD_TS)
        now = {r.order_id: r.order_delivery_key for r in merged.collect()}
        assert len(now) == merged.count()  # one row per order id
        assert all(now[k] == v for k, v in keys.items() if k in now)  # keys never change
        keys.update(now)
    full = build_fact_order_delivery(o, i, cal, cust, sell, DEFAULT_LOAD_TS)
    open_cols = ["order_delivery_key", "dw_load_timestamp"]
    assert _rows(merged, open_cols) == _rows(full, open_cols)
    assert sorted(keys.values()) == list(range(1, len(keys) + 1))


def test_fact_merge_reads_only_touched_parts(spark, tmp_path):
    feeds = standard_feeds()
    may = order("m1", "c1", purchased="2017-05-01 10:00:00", ord_=9)
    geo = materialize(build_geo_map(_staged(spark, "raw_geolocation", feeds["geolocation"])))
    cal = materialize(build_dim_date(spark))
    cust = materialize(build_dim_customer(_staged(spark, "raw_customers", feeds["customers"]), geo, DEFAULT_LOAD_TS))
    sell = materialize(build_dim_seller(_staged(spark, "raw_sellers", feeds["sellers"]), geo, DEFAULT_LOAD_TS))
    root = str(tmp_path)

    def merge(orders, items):
        merge_fact_batch(spark, root, _staged(spark, "raw_orders", orders), _staged(spark, "raw_order_items", items),
                         cal, cust, sell, DEFAULT_LOAD_TS)
    merge([*feeds["orders"], may], [*feeds["order_items"], item("m1", "1", "s1", "2.00", "1.00", 9)])
    bucket = _bucket(spark.createDataFrame([("m1",)], "order_id string"), "order_id").first()[BUCKET]
    untouched = [f for log in ("seen_orders", "seen_items") for f in (tmp_path / log).glob(f"{BUCKET}=*/*.parquet")
                 if f.parent.name != f"{BUCKET}={bucket}"]
    untouched += (tmp_path / "fact_order_delivery").glob(f"_parts/*/{MONTH}=201703/*.parquet")
    assert len(untouched) > 2
    for f in untouched:
        f.write_bytes(b"corrupted on purpose for this test, so that reading it fails")
    # A second line, then the order itself changes its month.
    merge([], [item("m1", "2", "s1", "3.00", "1.00", 10)])
    merge([order("m1", "c1", purchased="2017-06-01 10:00:00", ord_=11)], [])
    fact = store.read_parts(spark, root, "fact_order_delivery", MONTH, FACT, {201705, 201706})
    assert [(r.order_id, r.order_delivery_key, r.purchase_date_key, r.item_count, str(r.total_price))
            for r in fact.collect()] == [("m1", 1, 20170601, 2, "5.00")]


def test_customer_merge_keeps_keys_and_takes_latest(spark, tmp_path):
    geo = materialize(build_geo_map(_staged(spark, "raw_geolocation", standard_feeds()["geolocation"])))
    root = str(tmp_path)
    b1 = _staged(spark, "raw_customers", [customer("c2", "u2", "01001", ord_=1), customer("c1", "u1", "02002", ord_=2)])
    b2 = _staged(spark, "raw_customers", [customer("c1", "u1", "01001", ord_=5), customer("c0", "u0", "9", ord_=6),
                                          customer("c2", "u2", "02002", ord_=0)])  # an older c2 version
    first = {r.customer_id: r.customer_key for r in merge_dim_customer_batch(spark, root, b1, geo, DEFAULT_LOAD_TS).collect()}
    out = {r.customer_id: r for r in merge_dim_customer_batch(spark, root, b2, geo, DEFAULT_LOAD_TS).collect()}
    assert {k: out[k].customer_key for k in first} == first
    assert out["c0"].customer_key == 3
    assert out["c1"].customer_zip_code_prefix == "01001" and out["c1"].customer_city == "são paulo"
    assert out["c2"].customer_zip_code_prefix == "01001"  # the older record lost
    assert all(r.is_current and r.effective_end_date is None for r in out.values())


def test_customer_merge_keeps_the_null_id(spark, tmp_path):
    geo = materialize(build_geo_map(_staged(spark, "raw_geolocation", standard_feeds()["geolocation"])))
    batches = [[customer(None, "u0", "01001", ord_=1), customer("c1", "u1", "01001", ord_=2)],
               [customer(None, "u0", "02002", ord_=3)]]
    for batch in batches:
        out = merge_dim_customer_batch(spark, str(tmp_path), _staged(spark, "raw_customers", batch), geo, DEFAULT_LOAD_TS)
    assert sorted((r.customer_key, r.customer_id, r.customer_zip_code_prefix) for r in out.collect()) == \
        [(1, None, "02002"), (2, "c1", "01001")]


def test_customer_history_keeps_versions(spark, tmp_path):
    import datetime as dt

    from ordermart.plans.dimensions import build_geo_map
    from ordermart.plans.incremental import merge_customer_history
    from tests.feeds import customer, feed_frame, geo
    geo_map = build_geo_map(feed_frame(spark, "raw_geolocation", [geo("1", "A", "x"), geo("2", "B", "y")]))
    loads = [[customer("c1", "u1", "1", ord_=0), customer(None, "u0", "1", ord_=1)],
             [customer("c1", "u1", "1", ord_=2), customer("c2", "u2", None, ord_=3)],                # c1 unchanged
             [customer("c1", "u1", "9", ord_=4), customer("c1", "u1", "2", ord_=5), customer(None, "u9", "1", ord_=6)]]
    days = [dt.datetime(2018, 1, d) for d in (1, 2, 3)]
    for rows, day in zip(loads, days):
        for _ in range(2):  # repeated at once
            out = merge_customer_history(spark, str(tmp_path), feed_frame(spark, "raw_customers", rows), geo_map, day)
    got = {(r.customer_id, r.effective_start_date): (r.customer_unique_id, r.customer_city, r.effective_end_date, r.is_current)
           for r in out.collect()}
    assert got == {("c1", days[0]): ("u1", "a", days[2], False), ("c1", days[2]): ("u1", "b", None, True),
                   (None, days[0]): ("u0", "a", days[2], False), (None, days[2]): ("u9", "a", None, True),
                   ("c2", days[1]): ("u2", "Unknown", None, True)}
    assert out.count() == 5 and {r.customer_key for r in out.collect()} == {1, 2, 3, 4, 5}
