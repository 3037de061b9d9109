"""Column functions, checked on small rows built here."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermart.functions import (
    hours_between,
    normalize_city,
    normalize_state,
    null_if_token,
    round_hours,
    to_number,
    to_timestamp,
)
from ordermart.functions.text import NULL_TOKENS, lengthen, shorten
from ordermart.plans.fact import delivery_measures


def test_city_and_state_keep_accents(spark):
    df = spark.createDataFrame([("\tFLORIANÓPOLIS ", " sc"), ("Maceió", "aL\n"), (None, None)], "city string, state string")
    got = [tuple(r) for r in df.select(normalize_city(F.col("city")), normalize_state(F.col("state"))).collect()]
    assert got == [("florianópolis", "SC"), ("maceió", "AL"), (None, None)]


def test_normalising_twice_changes_nothing(spark):
    df = spark.createDataFrame([("  Ça  Va\t",), ("　x y ",)], "c string")
    once = df.select(normalize_city(F.col("c")).alias("c"))
    twice = once.select(normalize_city(F.col("c")).alias("c"))
    assert once.collect() == twice.collect() == [("ça  va",), ("x y",)]


def test_short_ids_stand_for_their_texts(spark):
    ids = ["00ff", "00FF", "0ff", "ff", "", "x", "é", "00", "0123456789abcdef0123456789abcdef", None]
    texts = spark.createDataFrame([(i,) for i in ids], "id string")
    short = shorten(texts, "id")
    assert [r[0] for r in lengthen(shorten(short, "id"), "id").collect()] == ids
    assert short.distinct().count() == len(ids)
    assert len(short.collect()[8][0]) == 17


def test_null_tokens_exact_match_only(spark):
    rows = [(t,) for t in NULL_TOKENS] + [(" NA",), ("na",), ("Null",), ("x",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(null_if_token(F.col("v"))).collect()]
    assert got[:len(NULL_TOKENS)] == [None] * len(NULL_TOKENS)
    assert got[len(NULL_TOKENS):] == [" NA", "na", "Null", "x"]


def test_lenient_money_parse(spark):
    vals = ["1.5", " 2 ", "1e2", "abc", "NaN", "-5.00", "12,50", "1.234.56", "R$ 19,90", ".5", "Infinity",
            "1e30", "0.0000005", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(to_number(F.col("v"))).collect()]
    assert got == [Decimal("1.5"), Decimal("2"), Decimal("100"), None, None, Decimal("-5"), None, None, None,
                   Decimal("0.5"), None, None, Decimal("0.000001"), None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_number_raises_under_either_setting(spark, ansi):
    from ordermart.functions.parse import strict_number
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        read = lambda *v: [r[0] for r in spark.createDataFrame([(x,) for x in v], "v string").select(strict_number(F.col("v"))).collect()]
        assert read(" 1.50 ", None) == [Decimal("1.5"), None]
        for junk in ("abc", "", "9" * 30):
            with pytest.raises(Exception, match="not a number"):
                read(junk)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_strict_timestamp_layout(spark):
    vals = ["2018-01-02 03:04:05", "2018-01-02", "2018-02-30 00:00:00", "x", "2018-01-02T03:04:05",
            "2018-01-02 03:04:05.5", "2018-1-02 03:04:05", "0000-00-00 00:00:00", "2018-01-02 24:00:00",
            "2018-01-02 03:04:05\n", " 2018-01-02 03:04:05", "2021-06-30 23:59:59", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(to_timestamp(F.col("v")).cast("string")).collect()]
    assert got == ["2018-01-02 03:04:05", None, None, None, None, None, None, None, None, None, None,
                   "2021-06-30 23:59:59", None]


def test_hours_round_half_to_even_on_scaled_double(spark):
    secs = [18, 90, 1962, 2070, -18, -19]
    df = spark.createDataFrame([(s,) for s in secs], "s long")
    got = [r[0] for r in df.select(round_hours(F.col("s") / F.lit(3600.0))).collect()]
    assert got[:4] == [0.0, 0.02, 0.55, 0.57]
    assert got[4] == 0.0 and got[5] == -0.01


MILESTONES = [
    # order, purchased, approved, carrier, delivered, estimated (January 2018)
    ("plain", "03 08:30:00", "03 09:00:00", "05 21:00:00", "11 06:15:00", "09 00:00:00"),
    ("carrier_first", "07 22:10:00", "09 04:10:00", "08 12:00:00", "12 12:30:00", "30 00:00:00"),
    ("not_approved", "14 00:00:00", None, "14 18:00:00", "14 20:24:00", "14 00:00:00"),
    ("on_its_way", "21 13:00:00", "21 13:00:36", "28 13:00:36", None, "22 00:00:00"),
]


def _orders(spark, rows):
    def ts(v):
        return None if v is None else f"2018-01-{v}"
    data = [(o, "c", "delivered", ts(p), ts(a), ts(c), ts(d), ts(e), i) for i, (o, p, a, c, d, e) in enumerate(rows)]
    return spark.createDataFrame(data, "order_id string, customer_id string, order_status string, "
                                 "order_purchase_timestamp string, order_approved_at string, "
                                 "order_delivered_carrier_date string, order_delivered_customer_date string, "
                                 "order_estimated_delivery_date string, _ord long")


def test_measures_follow_the_milestones(spark):
    got = {r["order_id"]: r for r in delivery_measures(_orders(spark, MILESTONES)).collect()}
    want = {  # days from approval to delivery and to the estimate, and their difference; late; approval, processing and shipping hours
        "plain": (8, 6, 2, True, "0.50", "60.00", "129.25"),
        "carrier_first": (3, 21, None, False, "30.00", None, "96.50"),
        "not_approved": (None, None, 0, False, None, None, "2.40"),
        "on_its_way": (None, 1, None, False, "0.01", "168.00", None),
    }
    columns = ("delivery_time_days", "estimated_delivery_time_days", "delivery_time_difference_days",
               "is_late_delivery_flag", "time_to_approve_hours", "seller_processing_hours", "carrier_shipping_hours")
    assert {k: tuple(str(r[c]) if isinstance(r[c], Decimal) else r[c] for c in columns) for k, r in got.items()} == want


def test_hours_ignore_the_session_time_zone(spark):
    # Clocks went forward in Sao Paulo at the start of 2017-10-15.
    rows = spark.sql("select timestamp_ntz '2017-10-15 00:30:00' e, timestamp_ntz '2017-10-14 23:30:00' s")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for z in ("UTC", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", z)
            assert rows.select(hours_between(F.col("e"), F.col("s"))).first()[0] == 1.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_lateness_by_calendar_date(spark):
    rows = [
        ("early", "01 10:00:00", "01 10:00:00", "02 10:00:00", "09 23:00:00", "10 00:00:00"),
        ("on_day", "01 10:00:00", "01 10:00:00", "02 10:00:00", "10 23:59:59", "10 00:00:00"),
        ("late", "01 10:00:00", "01 10:00:00", "02 10:00:00", "11 00:00:01", "10 00:00:00"),
        ("never", "01 10:00:00", "01 10:00:00", "02 10:00:00", None, "03 00:00:00"),
    ]
    got = {r["order_id"]: r for r in delivery_measures(_orders(spark, rows)).collect()}
    assert [got[k]["delivery_time_difference_days"] for k in ("early", "on_day", "late", "never")] == [None, 0, 1, None]
    assert [got[k]["is_late_delivery_flag"] for k in ("early", "on_day", "late", "never")] == [False, False, True, False]


def test_short_negative_durations(spark):
    rows = [("a", "01 10:00:18", "01 10:00:00", "01 10:00:00", None, "02 00:00:00"),
            ("b", "01 10:00:19", "01 10:00:00", "01 10:00:00", None, "02 00:00:00")]
    got = {r["order_id"]: r["time_to_approve_hours"] for r in delivery_measures(_orders(spark, rows)).collect()}
    assert got == {"a": Decimal("0.00"), "b": None}
