"""Reports that follow products, sellers and buyers through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.parse import to_number
from ordermart.operators.rows import keep_first
from ordermart.operators.timelines import DAY, as_of_join, before, from_seconds, overlap_join, to_seconds
from ordermart.plans.fact import item_rollup, orders_with_items, parse_order_timestamps
from ordermart.plans.warehouse import Warehouse
from ordermart.schemas import ORD

SPREE_GAP_DAYS = 30
TREND_DAYS = 28


def _times_by_order(orders: DataFrame) -> DataFrame:
    """Milestone times, one row per order_id: its first row in the feed."""
    return keep_first(parse_order_timestamps(orders), ["order_id"], ORD).drop(ORD)


def previous_sale_prices(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per sold line (with a product and a purchase time): its price, and when and
    at what price the same product was last sold before.

    Lines sold in the same second aren't each other's previous sale; of several
    lines sold at the latest earlier second, the last in the feed counts.
    Unreadable prices are skipped.
    """
    lines = (items.where("product_id IS NOT NULL AND order_id IS NOT NULL")
             .select(ORD, "product_id", "order_id", to_number(F.col("price")).alias("price"))
             .join(_times_by_order(orders).select("order_id", F.col("purchased_at").alias("sold_at")), "order_id")
             .where("sold_at IS NOT NULL").withColumn("_at", to_seconds(F.col("sold_at"))))
    sale = F.when(F.col("price").isNotNull(), F.struct("sold_at", ORD, "price"))
    return before(lines, "previous", "max", sale, ["product_id"], "_at", 30 * DAY).select(
        ORD, "product_id", "sold_at", "price", F.col("previous.price").alias("previous_price"),
        F.col("previous.sold_at").alias("previous_sold_at"))


def _waiting_parcels(orders: DataFrame, items: DataFrame) -> DataFrame:
    """(seller_id, order_id, start, end): the seconds from approval to hand-over of
    each order's parcel per seller, where both times are known and in order."""
    spans = _times_by_order(orders).where("approved_at < carrier_at").select(
        "order_id", to_seconds(F.col("approved_at")).alias("start"), to_seconds(F.col("carrier_at")).alias("end"))
    return (items.where("order_id IS NOT NULL AND seller_id IS NOT NULL").select("order_id", "seller_id").distinct()
            .join(spans, "order_id"))


def _peaks(parcels: DataFrame) -> DataFrame:
    """Per seller: parcels, peak_parcels, and the seconds from which to which the peak lasted.

    Each parcel adds 1 when it starts to wait and takes it away at its end.  These
    changes are summed per second and then up to each second, so no pair of
    parcels is compared.
    """
    change = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                               F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))))
    changes = (parcels.select("seller_id", change.alias("c")).select("seller_id", "c.*").groupBy("seller_id", "at")
               .agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("begun"))
               .withColumn("_back", -F.col("at")))
    waiting = before(changes, "waiting", "sum", F.col("change"), ["seller_id"], "at", 30 * DAY)
    # Looking back from the end finds the next second at which the number changes.
    waiting = before(waiting, "next", "max", F.when(F.col("change") != 0, F.col("_back")), ["seller_id"], "_back", 30 * DAY)
    peak = F.max(F.struct((F.col("waiting") + F.col("change")).alias("n"), F.col("_back").alias("from"), F.col("next").alias("until")))
    return (waiting.groupBy("seller_id").agg(F.sum("begun").alias("parcels"), peak.alias("peak"))
            .select("seller_id", "parcels", F.col("peak.n").alias("peak_parcels"), (-F.col("peak.from")).alias("peak_from"),
                    (-F.col("peak.until")).alias("peak_until")))


def seller_handover_peaks(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: parcels that ever waited for hand-over to the carrier, the most
    that waited at once, and the first period in which so many did.

    A parcel waits from its approval, included, to its hand-over, excluded.
    """
    return _peaks(_waiting_parcels(orders, items)).withColumns(
        {c: from_seconds(F.col(c)) for c in ("peak_from", "peak_until")})


def seller_peak_parcels(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The parcels that waited during each seller's peak (see
    ``seller_handover_peaks``), with the times between which they did."""
    parcels = _waiting_parcels(orders, items)
    peaks = _peaks(parcels).select("seller_id", "peak_from", "peak_until")
    return overlap_join(parcels, peaks, "seller_id", ("start", "end"), ("peak_from", "peak_until")).select(
        "seller_id", "order_id", from_seconds(F.col("start")).alias("approved_at"),
        from_seconds(F.col("end")).alias("carrier_at"))


def _purchases(orders: DataFrame, items: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Orders with lines, a purchase time and a known person (customer_unique_id)."""
    people = dim_customer.where("is_current AND customer_unique_id IS NOT NULL").select("customer_id", "customer_unique_id")
    times = parse_order_timestamps(orders).drop("order_id").where("purchased_at IS NOT NULL")
    return (orders_with_items(orders.select(ORD, "order_id", "customer_id"), item_rollup(items).select("order_id", "total_price"))
            .join(times, ORD).join(people, "customer_id"))


def purchase_sprees(orders: DataFrame, items: DataFrame, dim_customer: DataFrame,
                    gap_days: int = SPREE_GAP_DAYS) -> DataFrame:
    """Each person's purchases in sprees: a purchase belongs to the spree of the
    one before it if less than ``gap_days`` lie between them.

    Purchases of one day are always in one spree, so they are summed up first, and
    a frequent buyer has at most one row per day in the windows.
    """
    days = (_purchases(orders, items, dim_customer).groupBy("customer_unique_id", F.col("purchased_at").cast("date").alias("day"))
            .agg(F.min("purchased_at").alias("first"), F.max("purchased_at").alias("last"), F.count(F.lit(1)).alias("orders"),
                 F.sum("total_price").alias("spent")))
    person = Window.partitionBy("customer_unique_id").orderBy("day")
    pause = to_seconds(F.col("first")) - to_seconds(F.lag("last").over(person))
    numbered = (days.withColumn("begins", F.coalesce(pause >= gap_days * DAY, F.lit(True)).cast("int"))
                .withColumn("spree_number", F.sum("begins").over(person).cast("int")))
    return numbered.groupBy("customer_unique_id", "spree_number").agg(
        F.min("first").alias("first_purchase"), F.max("last").alias("last_purchase"), F.sum("orders").alias("orders"),
        F.sum("spent").cast("decimal(20,2)").alias("total_spent"))


def purchases_after_delivery(orders: DataFrame, items: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per purchase of a known person: the parcel that this person received last
    before it, and whether that one was late.  So one sees whether people come
    back after a late delivery, and how soon."""
    bought = _purchases(orders, items, dim_customer)
    received = bought.where("delivered_at IS NOT NULL").select(
        "customer_unique_id", F.col("delivered_at").alias("time"), ORD, "order_id",
        F.coalesce(F.to_date("delivered_at") > F.to_date("estimated_at"), F.lit(False)).alias("late"))
    purchases = bought.select("customer_unique_id", F.col("purchased_at").alias("time"), ORD, "order_id")
    return as_of_join(purchases, received, "customer_unique_id", "time", ORD).select(
        ORD, "order_id", "customer_unique_id", F.col("time").alias("purchased_at"), F.col("found.order_id").alias("received_order_id"),
        F.col("found.time").alias("received_at"), F.col("found.late").alias("received_late"))


def seller_late_trend(w: Warehouse, days: int = TREND_DAYS) -> DataFrame:
    """Per seller and day, from its first delivery to its last: deliveries and late
    ones on that day and the ``days`` - 1 days before, days without any included."""
    calendar = F.broadcast(w.dim_date.select(F.col("date_key").alias("delivered_customer_date_key"), "full_date"))
    per_day = (w.fact.where("seller_key <> -1").select("seller_key", "delivered_customer_date_key", "is_late_delivery_flag")
               .join(calendar, "delivered_customer_date_key").groupBy("seller_key", "full_date")
               .agg(F.count(F.lit(1)).alias("deliveries"), F.count_if("is_late_delivery_flag").alias("late")))
    every_day = (per_day.groupBy("seller_key").agg(F.min("full_date").alias("a"), F.max("full_date").alias("b"))
                 .select("seller_key", F.explode(F.sequence("a", "b")).alias("full_date")))
    recent = (Window.partitionBy("seller_key").orderBy(F.datediff("full_date", F.lit("1970-01-01").cast("date")))
              .rangeBetween(1 - days, 0))
    trend = every_day.join(per_day, ["seller_key", "full_date"], "left").select(
        "seller_key", "full_date", F.coalesce(F.sum("deliveries").over(recent), F.lit(0)).alias(f"deliveries_{days}d"),
        F.coalesce(F.sum("late").over(recent), F.lit(0)).alias(f"late_{days}d"))
    deliveries, late = F.col(f"deliveries_{days}d"), F.col(f"late_{days}d")
    return trend.join(w.dim_seller.where("is_current").select("seller_key", "seller_id"), "seller_key").select(
        "seller_id", "full_date", deliveries, late, F.when(deliveries > 0, late / deliveries).alias(f"late_share_{days}d"))
