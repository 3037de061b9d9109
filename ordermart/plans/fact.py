"""The order-delivery fact and the steps it is built from.

Lines are rolled up to order grain before they meet the orders (aggregate
before join), durations are pure column arithmetic, calendar lookups are
broadcast joins against a bounded calendar, and entity lookups are plain joins
whose strategy Spark picks by size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ordermart.functions.dates import days_between, hours_between, round_hours
from ordermart.functions.parse import to_number, to_timestamp
from ordermart.functions.text import lengthen, long_id, shorten
from ordermart.operators.joins import lookup_date_keys
from ordermart.operators.rows import assign_keys, conform, first_non_null
from ordermart.schemas import FACT, MONEY, ORD
from ordermart.sources.feeds import load_ts_literal

MILESTONES = {
    "purchased_at": "order_purchase_timestamp",
    "approved_at": "order_approved_at",
    "carrier_at": "order_delivered_carrier_date",
    "delivered_at": "order_delivered_customer_date",
    "estimated_at": "order_estimated_delivery_date",
}

DATE_ROLES = {
    "purchase_date_key": "purchased_at",
    "approved_date_key": "approved_at",
    "delivered_carrier_date_key": "carrier_at",
    "delivered_customer_date_key": "delivered_at",
    "estimated_delivery_date_key": "estimated_at",
}

MEASURES = [
    "delivery_time_days",
    "estimated_delivery_time_days",
    "delivery_time_difference_days",
    "time_to_approve_hours",
    "seller_processing_hours",
    "carrier_shipping_hours",
]


def parse_item_money(items: DataFrame) -> DataFrame:
    """Exact decimal price and freight per line; unreadable text is NULL."""
    return items.select(
        ORD, "order_id",
        to_number(F.col("price")).alias("price_amount"),
        to_number(F.col("freight_value")).alias("freight_amount"),
    )


def parse_order_timestamps(orders: DataFrame) -> DataFrame:
    """The five milestone texts as wall-clock timestamps, strictly by layout."""
    return orders.select(
        ORD, "order_id",
        *[to_timestamp(F.col(src)).alias(dst) for dst, src in MILESTONES.items()])


def _cents(total: Column, money: DecimalType) -> Column:
    # Half away from zero to 2 places, then the stored type; an overflow is NULL
    # so the load-time constraints, not a cast error, refuse it.
    return F.round(total, 2).try_cast(money)


def item_rollup(items: DataFrame, money: DecimalType = MONEY) -> DataFrame:
    """Per order id: lines with an item number, exact price and freight totals
    (unreadable amounts count 0; NULL if too large for the type ``money``) and
    the first named seller by feed position.

    A hash aggregate with a partial step on each task, so large orders and the
    hot seller are reduced before the shuffle.
    """
    amounts = items.where(F.col("order_id").isNotNull()).select(
        "order_id", "order_item_id", "seller_id", ORD,
        F.coalesce(to_number(F.col("price")), F.lit(0)).alias("price_amount"),
        F.coalesce(to_number(F.col("freight_value")), F.lit(0)).alias("freight_amount"),
    )
    return amounts.groupBy("order_id").agg(
        F.count("order_item_id").cast("int").alias("item_count"),
        _cents(F.sum("price_amount"), money).alias("total_price"),
        _cents(F.sum("freight_amount"), money).alias("total_freight_value"),
        first_non_null("seller_id", ORD).alias("seller_id"),
    )


def _not_negative(c: Column) -> Column:
    return F.when(c >= 0, c)


def measure_columns(purchased: Column, approved: Column, carrier: Column,
                    delivered: Column, estimated: Column) -> dict[str, Column]:
    """Six durations and the late flag, in the order: compute, round, flag,
    then store negatives as NULL (zero stays)."""
    diff = days_between(delivered, estimated)
    return {
        "delivery_time_days": _not_negative(days_between(delivered, approved)),
        "estimated_delivery_time_days": _not_negative(days_between(estimated, approved)),
        "delivery_time_difference_days": _not_negative(diff),
        "is_late_delivery_flag": F.coalesce(diff > 0, F.lit(False)),
        "time_to_approve_hours": _not_negative(round_hours(hours_between(approved, purchased))).try_cast(MONEY),
        "seller_processing_hours": _not_negative(round_hours(hours_between(carrier, approved))).try_cast(MONEY),
        "carrier_shipping_hours": _not_negative(round_hours(hours_between(delivered, carrier))).try_cast(MONEY),
    }


def _measures_of(parsed: DataFrame) -> dict[str, Column]:
    return measure_columns(*(F.col(c) for c in MILESTONES))


def delivery_measures(orders: DataFrame) -> DataFrame:
    """Per order row: durations in days and hours and the late flag."""
    parsed = parse_order_timestamps(orders)
    m = _measures_of(parsed)
    return parsed.select(ORD, "order_id", *[c.alias(n) for n, c in m.items()])


def date_key_lookup(orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per order row, the calendar key of each milestone's date, or NULL."""
    parsed = parse_order_timestamps(orders)
    roles = {k: F.col(v) for k, v in DATE_ROLES.items()}
    return lookup_date_keys(parsed, dim_date, roles).select(ORD, "order_id", *DATE_ROLES)


def orders_with_items(orders: DataFrame, rollup: DataFrame) -> DataFrame:
    """Order rows whose id has a rollup row, joined to it (inner join)."""
    return orders.join(rollup, "order_id", "inner")


def order_cost_and_lateness(orders: DataFrame, items: DataFrame) -> DataFrame:
    """For each order with lines: cost, delivery time and lateness."""
    parsed = parse_order_timestamps(orders)
    m = _measures_of(parsed)
    base = parsed.select("order_id", *[m[k].alias(k) for k in (
        "delivery_time_days", "delivery_time_difference_days", "is_late_delivery_flag")])
    return orders_with_items(base, item_rollup(items)).select(
        "order_id", "item_count", "total_price", "total_freight_value", "seller_id",
        "delivery_time_days", "delivery_time_difference_days", "is_late_delivery_flag")


def current_keys(dim: DataFrame, id_col: str, key_col: str) -> DataFrame:
    return dim.where(F.col("is_current")).select(id_col, key_col)


def entity_keys(base: DataFrame, dim_customer: DataFrame | None, dim_seller: DataFrame | None) -> DataFrame:
    """Add customer_key and seller_key (for the dimensions given) from the
    current dimension rows, −1 when the lookup fails (a NULL id never
    matches)."""
    out = base
    if dim_customer is not None:
        out = out.join(current_keys(dim_customer, "customer_id", "customer_key"), "customer_id", "left") \
            .withColumn("customer_key", F.coalesce(F.col("customer_key"), F.lit(-1)).cast("int"))
    if dim_seller is not None:
        out = out.join(current_keys(dim_seller, "seller_id", "seller_key"), "seller_id", "left") \
            .withColumn("seller_key", F.coalesce(F.col("seller_key"), F.lit(-1)).cast("int"))
    return out


def entity_key_lookup(orders: DataFrame, items: DataFrame, dim_customer: DataFrame,
                      dim_seller: DataFrame) -> DataFrame:
    base = orders_with_items(orders.select("order_id", "customer_id"),
                             item_rollup(items).select("order_id", "seller_id"))
    return entity_keys(base, dim_customer, dim_seller).select("order_id", "customer_key", "seller_key")


def fact_rows(orders: DataFrame, items: DataFrame, dim_date: DataFrame, load_ts: dt.datetime,
              dim_customer: DataFrame | None = None, dim_seller: DataFrame | None = None,
              money: DecimalType = MONEY, order_keys: DataFrame | None = None) -> DataFrame:
    """The fact's rows: cost, counts, milestone date keys, durations and
    lateness, plus customer_key and seller_key for the dimensions given
    (omitted otherwise) and order_delivery_key if ``order_keys`` has them.  Lazy: nothing runs until used, so
    a caller that reads a few columns lets Catalyst drop the rest.

    Customers are looked up while the orders are still narrow, and only short ids and
    the parsed milestones travel through the joins; what follows from them is computed at the end."""
    parsed = shorten(orders.select(
        ORD, "order_id", "customer_id", "order_status",
        *[to_timestamp(F.col(src)).alias(dst) for dst, src in MILESTONES.items()]), "order_id", "customer_id")
    if dim_customer is not None:
        parsed = entity_keys(parsed, shorten(dim_customer, "customer_id"), None)
    own_key = []
    if order_keys is not None:
        own_key = ["order_delivery_key"]
        # A range, not an equality, on the feed position: so this join and that with
        # the lines both part the orders by order_id alone, in one shuffle.
        parsed = (parsed.join(shorten(order_keys, "order_id").withColumnRenamed(ORD, "_at"), "order_id")
                  .where(F.col(ORD).between(F.col("_at"), F.col("_at"))).drop("_at"))
    rollup = item_rollup(shorten(items, "order_id", "seller_id"), money)
    base = orders_with_items(parsed, rollup)
    if dim_seller is not None:
        base = entity_keys(base, None, shorten(dim_seller, "seller_id"))
    m = _measures_of(base)
    base = base.withColumns(m)
    base = lookup_date_keys(base, dim_date, {k: F.col(v) for k, v in DATE_ROLES.items()})
    keys = [k for k, d in (("customer_key", dim_customer), ("seller_key", dim_seller)) if d is not None]
    return lengthen(base, "order_id").select(
        ORD, "order_id", *own_key, *DATE_ROLES, *keys, "order_status", *m.keys(), "item_count",
        "total_freight_value", "total_price",
        F.lit(1).cast("short").alias("order_count"), load_ts_literal(load_ts).alias("dw_load_timestamp"))


def order_keys(orders: DataFrame, items: DataFrame) -> DataFrame:
    """order_delivery_key, 1..N by order id, for every order row with lines.

    Only ids and feed positions are sorted and written here, not the fact."""
    orders, items = shorten(orders.select("order_id", ORD), "order_id"), shorten(items.select("order_id"), "order_id")
    matched = orders.join(items, "order_id", "left_semi")
    return lengthen(assign_keys(matched, "order_delivery_key", [long_id(F.col("order_id")), ORD], key_type="bigint"), "order_id")


def build_fact_order_delivery(orders: DataFrame, items: DataFrame, dim_date: DataFrame,
                              dim_customer: DataFrame, dim_seller: DataFrame,
                              load_ts: dt.datetime, keys: DataFrame | None = None) -> DataFrame:
    """One row per order row with lines: cost, counts, milestone date keys,
    durations, lateness and dimension keys; ``order_delivery_key`` is 1..N by
    order id.  Rows that break a load constraint are kept for the loader to
    refuse.  The rows are computed when they are used; the keys at once, unless
    ``keys`` holds the result of ``order_keys``."""
    keys = order_keys(orders, items) if keys is None else keys
    return conform(fact_rows(orders, items, dim_date, load_ts, dim_customer, dim_seller, order_keys=keys), FACT)
