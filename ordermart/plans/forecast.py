"""Delivery times predicted at purchase from past deliveries.

The model is a table of small corrections: the median delivery time, and for each
trait of an order (distance, route, promised time, season, goods) how much later or
earlier orders with that value usually arrive.  Corrections are medians too, so
parcels that were lost for months don't move them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.rows import materialize
from ordermart.plans.logistics import BAND_KM, with_places
from ordermart.plans.warehouse import Warehouse
from ordermart.sources.paths import join

#: A correction counts half when it rests on this many deliveries, and more with more of them.
HALF_TRUSTED = 200


#: What is known at purchase, in the order in which corrections are learnt.
#: Amounts fall into bands, each twice as wide as the one before.
TRAITS = {
    "distance": f"floor(km / {BAND_KM})",
    "promised_week": "floor(promised_days / 7)",
    "route": "concat(seller_state, '>', customer_state)",
    "month": "month(purchased_on)",
    "weekday": "weekday(purchased_on)",
    "freight": "floor(log(2, greatest(total_freight_value, 0) + 1))",
    "price": "floor(log(2, greatest(total_price, 0) + 1))",
    "lines": "least(item_count, 10)",
}


def purchases(w: Warehouse, geo: DataFrame) -> DataFrame:
    """Per order with a purchase date: order_id, purchased_on, delivered_on,
    actual_days (NULL if negative or not delivered), promised_days, and the value
    of each trait as text, NULL where it is unknown."""
    def day(key: str) -> Column:
        return F.to_date(F.col(key).cast("string"), "yyyyMMdd")

    dated = w.fact.where("purchase_date_key IS NOT NULL").select(
        "order_id", "customer_key", "seller_key", "total_price", "total_freight_value", "item_count",
        day("purchase_date_key").alias("purchased_on"), day("delivered_customer_date_key").alias("delivered_on"),
        day("estimated_delivery_date_key").alias("estimated_on"))
    days = F.datediff("delivered_on", "purchased_on")
    timed = dated.withColumns({"actual_days": F.when(days >= 0, days),
                               "promised_days": F.datediff("estimated_on", "purchased_on")})
    return with_places(timed, w, geo).select(
        "order_id", "purchased_on", "delivered_on", "actual_days", "promised_days",
        *[F.expr(value).cast("string").alias(trait) for trait, value in TRAITS.items()])


def _corrected(orders: DataFrame, corrections: DataFrame, trait: str) -> DataFrame:
    """``orders`` with the trait's correction added to ``tenths``.  An unknown or
    new value has none."""
    own = corrections.select(F.col("value").alias(trait), F.col("tenths").alias("_more"))
    return (orders.join(own, trait, "left")
            .withColumn("tenths", F.col("tenths") + F.coalesce("_more", F.lit(0))).drop("_more"))


def learn_delivery_days(delivered: DataFrame, path: str) -> None:
    """Learn from ``delivered`` (rows of ``purchases`` with actual_days) and store
    the model in the new folder ``path``: trait, value, tenths (of a day) and the
    number of deliveries behind each correction.

    The trait ``any`` holds the overall median.  Each further trait explains what
    those before it leave over.  Corrections are whole tenths of a day, so a group's
    remainders take few different values, and exact medians stay small to compute
    however many orders there are.  The result depends on the orders alone, not on
    their sequence or partitions.
    """
    spark = delivered.sparkSession
    rest = materialize(delivered.where("actual_days IS NOT NULL").select("actual_days", *TRAITS, F.lit("").alias("any")))
    rest = rest.withColumn("tenths", F.lit(0))
    for trait in ("any", *TRAITS):
        left_over = F.median(F.col("actual_days") * 10 - F.col("tenths"))
        n = F.count(F.lit(1))
        trust = F.lit(1.0) if trait == "any" else n / (n + HALF_TRUSTED)
        folder = join(path, f"trait={trait}")
        (rest.where(F.col(trait).isNotNull()).groupBy(F.col(trait).alias("value"))
         .agg(F.round(left_over * trust).cast("int").alias("tenths"), n.alias("deliveries"))
         .coalesce(1).write.parquet(folder))  # one row per value of the trait
        rest = _corrected(rest, spark.read.parquet(folder), trait)


def predict_delivery_days(orders: DataFrame, path: str) -> DataFrame:
    """``orders`` (rows of ``purchases``) as order_id, predicted_days, actual_days
    and promised_days, by the model stored in ``path``.

    Only traits known at purchase are used.  A model that was learnt from no
    delivery at all predicts the promised time.
    """
    spark = orders.sparkSession
    median = spark.read.parquet(join(path, "trait=any")).first()
    start = F.lit(median.tenths) if median else F.coalesce(F.col("promised_days") * 10, F.lit(0))
    out = orders.withColumn("tenths", start)
    for trait in TRAITS:
        out = _corrected(out, spark.read.parquet(join(path, f"trait={trait}")), trait)
    return out.select("order_id", F.greatest(F.col("tenths") / 10, F.lit(0.0)).alias("predicted_days"),
                      "actual_days", "promised_days")


def forecast_from(orders: DataFrame, first_day: dt.date, path: str) -> DataFrame:
    """Learn from all deliveries before ``first_day``, keep the model in ``path``
    and predict every order purchased from that day on."""
    orders = materialize(orders)
    learn_delivery_days(orders.where(F.col("delivered_on") < F.lit(first_day)), path)
    return predict_delivery_days(orders.where(F.col("purchased_on") >= F.lit(first_day)), path)
