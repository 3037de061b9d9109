"""Delivery-time forecasts: what they learn, what they may not see, and how good they are."""

import datetime as dt
import random
from statistics import mean, median

from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.plans import forecast

SCHEMA = ("order_id string, purchased_on date, delivered_on date, actual_days int, promised_days int, "
          + ", ".join(f"{t} string" for t in forecast.TRAITS))
FROM = dt.date(2018, 7, 1)


def purchase(n, day, took, **traits):
    return (f"o{n}", day, None if took is None else day + dt.timedelta(took), took, 20,
            *[traits.get(t) for t in forecast.TRAITS])


def test_corrections_are_learnt_and_kept(spark, scratch_dir):
    r = random.Random(1)
    far_away = {"0": 5, "9": 25}
    past = [purchase(i, dt.date(2018, 1, 1) + dt.timedelta(i % 90), far_away[d] + r.choice([-1, 0, 0, 1]) + 300 * (i % 50 == 0),
                     distance=d, route=r.choice(["SP>RJ", "SP>SP", None])) for i, d in enumerate("09" * 1500)]
    new = [purchase(9000, FROM, None, distance="0"), purchase(9001, FROM, 3, distance="9"),
           purchase(9002, FROM, 3, distance="never seen"), purchase(9003, FROM, None)]
    orders = spark.createDataFrame(past + new, SCHEMA)
    path = f"{scratch_dir}/model"
    got = {x.order_id: x for x in forecast.forecast_from(orders, FROM, path).collect()}
    assert set(got) == {"o9000", "o9001", "o9002", "o9003"}
    assert got["o9000"].predicted_days < 8 and got["o9001"].predicted_days > 22
    assert got["o9002"].predicted_days == got["o9003"].predicted_days
    assert (got["o9001"].actual_days, got["o9000"].actual_days, got["o9000"].promised_days) == (3, None, 20)
    again = forecast.predict_delivery_days(spark.createDataFrame(new[:1], SCHEMA), path).first()
    assert again == got["o9000"]


def test_nothing_to_learn_from(spark, scratch_dir):
    new = purchase(1, FROM, 4)
    late = spark.createDataFrame([new, (*new[:4], None, *new[5:])], SCHEMA)
    rows = forecast.forecast_from(late, FROM, f"{scratch_dir}/model").collect()
    assert sorted(x.predicted_days for x in rows) == [0.0, 20.0]


def test_held_out_quality_and_no_look_ahead(spark, data_dir, scratch_dir):
    source = f"{data_dir}/sf0.01"
    rows = {x.order_id: x for x in jobs.predict_delivery_days(spark, source).collect()}
    fact = jobs.build_fact_order_delivery(spark, source).select("order_id", "purchase_date_key", "delivered_customer_date_key").collect()
    assert set(rows) == {x.order_id for x in fact if (x.purchase_date_key or 0) >= 20180701}

    def day(key):
        return dt.datetime.strptime(str(key), "%Y%m%d").date()
    past = [(day(x.delivered_customer_date_key) - day(x.purchase_date_key)).days for x in fact
            if x.purchase_date_key and (x.delivered_customer_date_key or 99999999) < 20180701]
    constant = median(d for d in past if d >= 0)
    known = [x for x in rows.values() if x.actual_days is not None]
    assert mean(abs(x.predicted_days - x.actual_days) for x in known) <= 1.02 * mean(abs(constant - x.actual_days) for x in known)
    assert all(x.predicted_days >= 0 for x in rows.values())

    # Other later times and another status of the predicted orders change no prediction.
    for feed in ("order_items", "customers", "sellers", "geolocation"):
        spark.read.parquet(f"{source}/raw_{feed}.parquet").write.parquet(f"{scratch_dir}/raw_{feed}.parquet")
    new = F.col("order_purchase_timestamp") >= "2018-07-01"
    orders = spark.read.parquet(f"{source}/raw_orders.parquet")
    changed = {"order_approved_at": None, "order_delivered_carrier_date": None,
               "order_delivered_customer_date": "2018-12-30 00:00:00", "order_status": "shipped"}
    orders.withColumns({c: F.when(new, F.lit(v)).otherwise(F.col(c)) for c, v in changed.items()}) \
        .write.parquet(f"{scratch_dir}/raw_orders.parquet")
    other = {x.order_id: x.predicted_days for x in jobs.predict_delivery_days(spark, scratch_dir).collect()}
    assert other == {i: x.predicted_days for i, x in rows.items()}
