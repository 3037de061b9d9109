"""Reports on delays, distances, categories and the open-order backlog.

They need more than the warehouse tables hold (hand-over deadlines, zip
coordinates, products), so they read staged feeds beside the warehouse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import days_between
from ordermart.functions.parse import to_number, to_timestamp
from ordermart.functions.text import normalize_city, strip_whitespace
from ordermart.operators.joins import lookup_known
from ordermart.operators.rows import keep_first, keep_last
from ordermart.plans.fact import parse_order_timestamps
from ordermart.plans.warehouse import Warehouse
from ordermart.schemas import ORD

EARTH_RADIUS_KM = 6371.0
BAND_KM = 250
INACTIVE_STATUSES = ("canceled", "unavailable")


def late_delivery_causes(orders: DataFrame, items: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Late orders per purchase month and cause: the 'seller' handed the parcel
    over after the order's earliest hand-over deadline, or did so in time and
    the 'carrier' was late; 'unknown' if either time is missing.

    Only late orders meet the lines, which are reduced to one deadline each.
    """
    deadlines = (items.where(F.col("order_id").isNotNull()).groupBy("order_id")
                 .agg(F.min(to_timestamp(F.col("shipping_limit_date"))).alias("deadline")))
    late = parse_order_timestamps(orders).select(
        "order_id", "carrier_at", F.col("purchased_at").cast("date").alias("full_date"),
        days_between(F.col("delivered_at"), F.col("estimated_at")).alias("days_late")).where("days_late > 0")
    cause = (F.when(F.col("carrier_at") > F.col("deadline"), "seller")
             .when(F.col("carrier_at") <= F.col("deadline"), "carrier").otherwise("unknown"))
    months = F.broadcast(dim_date.select("full_date", "year", "month_number"))  # one row per day
    per = (late.join(deadlines, "order_id").join(months, "full_date")
           .groupBy("year", "month_number", cause.alias("cause"))
           .agg(F.count(F.lit(1)).alias("late_orders"), F.avg("days_late").alias("avg_days_late")))
    month = Window.partitionBy("year", "month_number")  # at most three rows each
    return per.select("year", "month_number", "cause", "late_orders",
                      (F.col("late_orders") / F.sum("late_orders").over(month)).alias("share"), "avg_days_late")


def product_categories(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """(product_id, category, weight_g) by each product's last record.  The
    category has its English name where there is one, else its own name in lower
    case, and is 'unknown' when the product has none."""
    english = keep_last(
        category_names.select(normalize_city(F.col("product_category_name")).alias("name"),
                              F.col("product_category_name_english").alias("english"), ORD)
        .where(F.col("name").isNotNull()), ["name"], ORD).select("name", "english")
    latest = keep_last(products.select("product_id", "product_category_name", "product_weight_g", ORD)
                       .where(F.col("product_id").isNotNull()), ["product_id"], ORD)
    name = F.nullif(normalize_city(F.col("product_category_name")), F.lit(""))
    named = latest.select("product_id", name.alias("name"), to_number(F.col("product_weight_g")).alias("weight_g"))
    return named.join(english, "name", "left").select(
        "product_id", F.when(F.col("name").isNull(), "unknown")
        .otherwise(F.coalesce("english", "name")).alias("category"), "weight_g")


def category_delivery_report(fact: DataFrame, items: DataFrame, products: DataFrame,
                             category_names: DataFrame) -> DataFrame:
    """Per product category: lines, orders, lateness, delivery time, revenue and
    freight, over all lines of the orders in ``fact``.

    Lines are summed per order and category before they meet the orders, so an
    order counts once in each of its categories.
    """
    lines = items.where(F.col("order_id").isNotNull()).select(
        "order_id", "product_id", F.coalesce(to_number(F.col("price")), F.lit(0)).alias("price"),
        F.coalesce(to_number(F.col("freight_value")), F.lit(0)).alias("freight"))
    weighed = F.col("weight_g") > 0
    per_order = (lines.join(product_categories(products, category_names), "product_id", "left")
                 .groupBy("order_id", F.coalesce("category", F.lit("unknown")).alias("category"))
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("price"),
                      F.sum("freight").alias("freight"),
                      F.sum(F.when(weighed, F.col("freight"))).alias("weighed_freight"),
                      F.sum(F.when(weighed, F.col("weight_g"))).alias("grams")))
    # One row per order_id, so that one that comes twice in the feed counts once.
    orders = (fact.groupBy("order_id").agg(F.max(F.struct("is_late_delivery_flag", "delivery_time_days")).alias("o"))
              .select("order_id", "o.*"))
    per = (per_order.join(orders, "order_id")
           .groupBy("category")
           .agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders"),
                F.count_if("is_late_delivery_flag").alias("late_orders"),
                F.avg("delivery_time_days").alias("avg_delivery_time_days"),
                F.round(F.sum("price"), 2).cast("decimal(20,2)").alias("revenue"),
                F.round(F.sum("freight"), 2).cast("decimal(20,2)").alias("freight"),
                (F.sum("weighed_freight").cast("double") * 1000 / F.sum("grams").cast("double"))
                .alias("freight_per_kg")))
    return per.select("category", "lines", "orders", "late_orders",
                      (F.col("late_orders") / F.col("orders")).alias("late_share"),
                      "avg_delivery_time_days", "revenue", "freight", "freight_per_kg")


def daily_order_backlog(orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per calendar day: open orders, the stage at which they wait, and those
    past their promised date.

    Each order adds 1 to a count on the day a stage begins and takes it away on
    the day it ends.  These changes are summed per day, and a running total over
    the calendar's days gives the counts, so no order is repeated per open day.
    """
    day = {c: F.col(c).cast("date") for c in
           ("purchased_at", "approved_at", "carrier_at", "delivered_at", "estimated_at")}
    bought, approved, carried, delivered = (day[c] for c in ("purchased_at", "approved_at", "carrier_at", "delivered_at"))
    active = ~F.coalesce(F.lower(strip_whitespace(F.col("order_status"))).isin(*INACTIVE_STATUSES), F.lit(False))
    dated = parse_order_timestamps(orders.where(active)).where(bought.isNotNull())

    def from_(start: Column) -> Column:  # greatest() skips NULL, but a missing start means never
        return F.when(start.isNotNull(), F.greatest(bought, start))

    spans = {  # first day, and first day after; a missing end means still open
        "open_orders": (bought, delivered),
        "awaiting_approval": (bought, F.least(approved, carried, delivered)),
        "awaiting_handover": (from_(approved), F.least(carried, delivered)),
        "in_transit": (from_(carried), delivered),
        "overdue_orders": (from_(F.date_add(day["estimated_at"], 1)), delivered),
    }
    span = F.explode(F.array(*[F.struct(F.lit(n).alias("measure"), a.alias("start"), b.alias("end"))
                               for n, (a, b) in spans.items()]))
    running = dated.select(span.alias("s")).select("s.*").where("start < end OR (start IS NOT NULL AND end IS NULL)")
    change = F.explode(F.array(F.struct(F.col("start").alias("full_date"), F.lit(1).alias("n")),
                               F.struct(F.col("end").alias("full_date"), F.lit(-1).alias("n"))))
    changes = (running.select("measure", change.alias("c")).select("measure", "c.*").where("full_date IS NOT NULL")
               .groupBy("full_date").agg(*[F.sum(F.when(F.col("measure") == n, F.col("n"))).alias(n) for n in spans]))
    # A full join keeps the changes before the calendar's first day, which its totals include.
    days = dim_date.select("full_date", F.lit(True).alias("in_calendar")).join(changes, "full_date", "full")
    so_far = Window.orderBy("full_date")  # one row per day
    return days.select("full_date", "in_calendar", *[
        F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in spans]).where("in_calendar").drop("in_calendar")


def zip_points(geo: DataFrame) -> DataFrame:
    """(zip_code_prefix, lat, lng) in degrees from each prefix's first row; only
    prefixes whose coordinates are readable and on the globe."""
    first = keep_first(geo.where(F.col("geolocation_zip_code_prefix").isNotNull()).select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"), "geolocation_lat", "geolocation_lng", ORD),
        ["zip_code_prefix"], ORD)
    return first.select("zip_code_prefix", to_number(F.col("geolocation_lat")).cast("double").alias("lat"),
                        to_number(F.col("geolocation_lng")).cast("double").alias("lng")) \
        .where("lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180")


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Haversine distance on a sphere; equal points give exactly 0."""
    a = (F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lng2 - lng1) / 2), 2))
    return F.asin(F.sqrt(F.when(a > 1, 1.0).otherwise(a))) * (2 * EARTH_RADIUS_KM)


def with_places(orders: DataFrame, w: Warehouse, geo: DataFrame) -> DataFrame:
    """``orders`` (order_id, customer_key, seller_key, ...) with customer_state,
    seller_state and km, the distance between both, NULL where a location is missing.

    The coordinates are joined to the dimensions, not to the orders.
    """
    points = zip_points(geo)

    def located(dim: DataFrame, entity: str) -> DataFrame:
        p = points.select(F.col("zip_code_prefix").alias(f"{entity}_zip_code_prefix"),
                          F.col("lat").alias(f"{entity}_lat"), F.col("lng").alias(f"{entity}_lng"))
        return dim.where("is_current").join(p, f"{entity}_zip_code_prefix", "left") \
            .select(f"{entity}_key", f"{entity}_state", f"{entity}_lat", f"{entity}_lng")

    f = lookup_known(orders, located(w.dim_customer, "customer"), "customer_key")
    f = lookup_known(f, located(w.dim_seller, "seller"), "seller_key")
    km = great_circle_km(F.col("seller_lat"), F.col("seller_lng"), F.col("customer_lat"), F.col("customer_lng"))
    return f.withColumn("km", km).drop("seller_lat", "seller_lng", "customer_lat", "customer_lng")


def delivery_by_distance(w: Warehouse, geo: DataFrame) -> DataFrame:
    """Orders, lateness, delivery time and freight per band of 250 km between
    seller and customer; band NULL where a location is missing."""
    f = with_places(w.fact.select("order_id", "customer_key", "seller_key", "is_late_delivery_flag", "delivery_time_days",
                                  "total_freight_value"), w, geo)
    return (f.groupBy((F.floor(F.col("km") / BAND_KM) * BAND_KM).cast("int").alias("band_km"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if("is_late_delivery_flag").alias("late_orders"),
                 F.avg("delivery_time_days").alias("avg_delivery_time_days"),
                 F.avg(F.col("total_freight_value").cast("double")).alias("avg_freight"))
            .select("band_km", "orders", "late_orders", (F.col("late_orders") / F.col("orders")).alias("late_share"),
                    "avg_delivery_time_days", "avg_freight"))


def delivery_cube(w: Warehouse, items: DataFrame, products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Orders and lateness by customer state, product category and purchase month,
    with all subtotals.  A column that is totalled is NULL and its ``all_`` flag
    true; with the flag false, NULL is a value of its own.

    An order counts in each of its categories, but once where these are totalled.
    So there are two tables of counts, with and without categories, and the
    subtotals are taken from these, not from the orders.
    """
    months = F.broadcast(w.dim_date.select(F.col("date_key").alias("purchase_date_key"),
                                           F.trunc("full_date", "month").alias("purchase_month")))  # one row per day
    f = w.fact.select("order_id", "customer_key", "purchase_date_key", F.col("is_late_delivery_flag").alias("late"),
                      F.col("delivered_customer_date_key").isNotNull().alias("delivered")).join(months, "purchase_date_key", "left")
    f = lookup_known(f, w.dim_customer.where("is_current").select("customer_key", "customer_state"), "customer_key")
    categories = (items.where("order_id IS NOT NULL").select("order_id", "product_id")
                  .join(product_categories(products, category_names), "product_id", "left")
                  .select("order_id", F.coalesce("category", F.lit("unknown")).alias("category")).distinct())

    def totals(rows: DataFrame, kept: list[str]) -> DataFrame:
        """Counts with and without state and month; ``kept`` columns are never totalled."""
        s, m = "customer_state", "purchase_month"
        finest = rows.groupBy(s, m, *kept).agg(F.count(F.lit(1)).alias("orders"), F.count_if("delivered").alias("delivered_orders"),
                                               F.count_if("late").alias("late_orders"))
        sets = [[F.col(c) for c in [*own, *kept]] for own in ([s, m], [s], [m], [])]
        return finest.groupingSets(sets, s, m, *kept).agg(
            (F.grouping(s) == 1).alias("all_states"), (F.grouping(m) == 1).alias("all_months"),
            *[F.sum(c).alias(c) for c in ("orders", "delivered_orders", "late_orders")])

    both = (totals(f.join(categories, "order_id"), ["category"]).withColumn("all_categories", F.lit(False))
            .unionByName(totals(f, []).withColumns({"category": F.lit(None).cast("string"), "all_categories": F.lit(True)})))
    return both.select("customer_state", "category", "purchase_month", "all_states", "all_categories", "all_months", "orders",
                       "delivered_orders", "late_orders",
                       F.when(F.col("delivered_orders") > 0, F.col("late_orders") / F.col("delivered_orders")).alias("late_share"))


def category_bestsellers(orders: DataFrame, items: DataFrame, products: DataFrame, category_names: DataFrame,
                         n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue in each category, ties by
    product_id, and their share of the category's revenue.

    Lines are summed per product first.  Spark keeps only the ``n`` best of each
    task and category before the shuffle by category.
    """
    sold = (items.where("product_id IS NOT NULL").join(orders.select("order_id"), "order_id", "left_semi")
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"),
                                       F.coalesce(F.round(F.sum(to_number(F.col("price"))), 2), F.lit(0)).cast("decimal(20,2)").alias("revenue")))
    named = (sold.join(product_categories(products, category_names), "product_id", "left")
             .withColumn("category", F.coalesce("category", F.lit("unknown"))))
    rank = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("revenue"), "product_id"))
    best = named.withColumn("sales_rank", rank).where(F.col("sales_rank") <= n)
    totals = named.groupBy("category").agg(F.sum("revenue").alias("total"))
    return best.join(totals, "category").select(
        "category", "sales_rank", "product_id", "lines", "revenue",
        F.when(F.col("total") != 0, F.col("revenue").cast("double") / F.col("total").cast("double")).alias("revenue_share"))
