"""Small raw feeds built inside the tests (all values made up for the tests)."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ordermart.schemas import STAGING_COLUMNS

FEED_TABLES = {
    "raw_orders": "stg_orders",
    "raw_order_items": "stg_order_items",
    "raw_customers": "stg_customers",
    "raw_sellers": "stg_sellers",
    "raw_geolocation": "stg_geolocation",
}


def feed_frame(spark: SparkSession, feed: str, rows: list[tuple]):
    cols = list(STAGING_COLUMNS[FEED_TABLES[feed]])
    schema = ", ".join(f"{c} string" for c in cols) + ", _ord long"
    return spark.createDataFrame(rows, schema)


def write_feeds(spark: SparkSession, folder: str, **feeds: list[tuple]) -> str:
    """Write each given feed (keyword = feed name without 'raw_') as Parquet."""
    for short, rows in feeds.items():
        feed = f"raw_{short}"
        feed_frame(spark, feed, rows).coalesce(1).write.parquet(f"{folder}/{feed}.parquet")
    return folder


def order(oid, cust, purchased="2017-03-01 10:00:00", approved="2017-03-01 11:00:00",
          carrier="2017-03-02 10:00:00", delivered="2017-03-05 10:00:00",
          estimated="2017-03-10 00:00:00", status="delivered", ord_=0):
    return (oid, cust, status, purchased, approved, carrier, delivered, estimated, ord_)


def item(oid, n, seller, price="10.00", freight="1.00", ord_=0, product="p1"):
    return (oid, n, product, seller, "2017-03-02 00:00:00", price, freight, ord_)


def customer(cid, uid, zip_, city="x", state="xx", ord_=0):
    return (cid, uid, zip_, city, state, ord_)


def seller(sid, zip_, city="x", state="xx", ord_=0):
    return (sid, zip_, city, state, ord_)


def geo(zip_, city, state, ord_=0):
    return (zip_, "0", "0", city, state, ord_)


def standard_feeds():
    """A small clean marketplace: three orders with lines, one without."""
    return dict(
        orders=[order("o1", "c1", ord_=0), order("o2", "c2", ord_=1),
                order("o3", "c3", delivered="2017-03-12 10:00:00", ord_=2),
                order("o4", "c1", ord_=3)],
        order_items=[item("o1", "1", "s1", "10.00", "1.00", 0), item("o1", "2", "s2", "5.50", "0.50", 1),
                     item("o2", "1", "s2", "7.25", "2.00", 2), item("o3", "1", "s1", "3.00", "1.00", 3)],
        customers=[customer("c1", "u1", "01001", ord_=0), customer("c2", "u2", "02002", ord_=1),
                   customer("c3", "u1", "09999", ord_=2)],
        sellers=[seller("s1", "01001", ord_=0), seller("s2", "02002", ord_=1)],
        geolocation=[geo("01001", " São Paulo ", "sp", 0), geo("02002", " RIO\t", "rj", 1),
                     geo("01001", "SAO PAULO", "SP", 2)],
    )
