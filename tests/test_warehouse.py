"""Dimensions and fact on small built feeds."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermart.operators.rows import materialize
from ordermart.plans.calendar import build_dim_date
from ordermart.plans.dimensions import build_dim_customer, build_geo_map
from ordermart.plans.fact import item_rollup
from ordermart.plans.warehouse import build_warehouse
from ordermart.sources.feeds import DEFAULT_LOAD_TS, Staged
from tests.feeds import customer, feed_frame, geo, item, order, standard_feeds, write_feeds


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feeds"))
    write_feeds(spark, folder, **standard_feeds())
    staged = Staged(spark, folder)
    return staged, build_warehouse(staged)


def test_calendar(spark):
    cal = build_dim_date(spark)
    assert cal.count() == 1461
    assert cal.where("is_weekend").count() == 418
    first = cal.orderBy("date_key").first()
    assert (first.date_key, first.day_name, first.day_of_week, first.week_of_year, first.year,
            first.month_name) == (20160101, "Friday", 5, 53, 2016, "January")
    assert cal.where(F.col("is_weekend") == F.col("is_weekday")).count() == 0


def test_geo_map_first_row_per_prefix(spark):
    g = feed_frame(spark, "raw_geolocation", [
        geo("12345", " São Paulo ", " SP", 0), geo("54321", "rio de janeiro", "rj", 1),
        geo("12345", " SAO PAULO", "sp", 2), geo("99999", "Belo Horizonte", "MG ", 3),
        geo("1234", "short", "xx", 4), geo("77777", None, "ba", 5), geo("77777", "later", "BA", 6)])
    got = {r["zip_code_prefix"]: (r["city"], r["state"]) for r in build_geo_map(g).collect()}
    assert got == {"12345": ("são paulo", "SP"), "54321": ("rio de janeiro", "RJ"),
                   "99999": ("belo horizonte", "MG"), "1234": ("short", "XX"), "77777": (None, "BA")}


def test_customer_location_comes_from_geo_map_only(spark):
    g = materialize(build_geo_map(feed_frame(spark, "raw_geolocation", [geo("01001", "Sé", "sp", 0),
                                                                          geo("03003", None, "mg", 1)])))
    c = feed_frame(spark, "raw_customers", [
        customer("a", "u", "01001", "Own City", "ZZ", 0), customer("b", "u", "1001", "x", "y", 1),
        customer("c", "u", None, "x", "y", 2), customer("d", "u", "03003", "x", "y", 3),
        customer("a", "u", "03003", "x", "y", -1)])
    got = {r["customer_id"]: (r["customer_key"], r["customer_zip_code_prefix"], r["customer_city"],
                              r["customer_state"]) for r in build_dim_customer(c, g, DEFAULT_LOAD_TS).collect()}
    assert got == {"a": (1, "01001", "sé", "SP"), "b": (2, "1001", "Unknown", "NA"),
                   "c": (3, "None", "Unknown", "NA"), "d": (4, "03003", "Unknown", "MG")}


def test_item_rollup_money_and_counts(spark):
    items = feed_frame(spark, "raw_order_items", [
        item("o", "1", None, "1.5", "0.005", 0), item("o", "2", "s2", " 2 ", "0.005", 1),
        item("o", None, "s3", "1e2", "abc", 2), item("o", "4", "s4", "abc", "NaN", 3),
        item("o", "5", "s5", "NaN", None, 4), item(None, "1", "s9", "9", "9", 5)])
    r = item_rollup(items).collect()
    assert len(r) == 1
    r = r[0]
    assert (r.item_count, r.total_price, r.total_freight_value, r.seller_id) == (
        4, Decimal("103.50"), Decimal("0.01"), "s2")


def test_fact_rows_keys_and_measures(small):
    staged, w = small
    fact = {r["order_id"]: r for r in w.fact.collect()}
    assert set(fact) == {"o1", "o2", "o3"}  # o4 has no lines
    assert [fact[o]["order_delivery_key"] for o in ("o1", "o2", "o3")] == [1, 2, 3]
    o1 = fact["o1"]
    assert (o1.item_count, o1.total_price, o1.total_freight_value) == (2, Decimal("15.50"), Decimal("1.50"))
    assert o1.seller_key == 1 and fact["o2"].seller_key == 2
    assert o1.purchase_date_key == 20170301 and o1.estimated_delivery_date_key == 20170310
    assert fact["o3"].is_late_delivery_flag is True and fact["o3"].delivery_time_difference_days == 2
    assert o1.dw_load_timestamp == dt.datetime(2024, 1, 1) and o1.order_count == 1
    cust = {r["customer_id"]: r for r in w.dim_customer.collect()}
    assert cust["c1"]["customer_city"] == "são paulo" and cust["c3"]["customer_city"] == "Unknown"
    assert o1.customer_key == cust["c1"]["customer_key"]


def test_unknown_customer_and_out_of_calendar_dates(spark, tmp_path):
    feeds = standard_feeds()
    feeds["orders"] = [order("o1", "nobody", delivered="2020-01-01 10:00:00", ord_=0)]
    feeds["order_items"] = [item("o1", "1", None, ord_=0), item("ghost", "1", "s1", ord_=1)]
    write_feeds(spark, str(tmp_path), **feeds)
    w = build_warehouse(Staged(spark, str(tmp_path)))
    rows = w.fact.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.customer_key, r.seller_key) == (-1, -1)
    assert r.delivered_customer_date_key is None and r.delivery_time_days == 1036


def test_null_id_is_one_dimension_row_keyed_first(spark):
    g = materialize(build_geo_map(feed_frame(spark, "raw_geolocation", [geo("01001", "x", "sp", 0)])))
    c = feed_frame(spark, "raw_customers", [customer(None, "u1", "01001", ord_=0), customer(None, "u2", None, ord_=1),
                                            customer("a", "u3", "01001", ord_=2)])
    rows = {r.customer_id: (r.customer_key, r.customer_unique_id, r.customer_zip_code_prefix)
            for r in build_dim_customer(c, g, DEFAULT_LOAD_TS).collect()}
    assert rows == {None: (1, "u2", "None"), "a": (2, "u3", "01001")}
