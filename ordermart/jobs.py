"""Jobs over a folder of raw feeds: one function per job, each taking
``(spark, source_dir)`` and returning a DataFrame.

``source_dir`` holds ``raw_orders.parquet``, ``raw_order_items.parquet``,
``raw_customers.parquet``, ``raw_sellers.parquet`` and
``raw_geolocation.parquet``.  Intermediate and output tables go to new
folders below the session's checkpoint folder (``spark.checkpoint.dir``).
Warehouse-level jobs build the warehouse from the feeds on each call; in
production, point the report and check functions of ``ordermart.plans`` at
the published tables instead (``plans.refresh.published_warehouse``).
"""

from __future__ import annotations

import datetime as dt
import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ordermart.operators import constraints as C
from ordermart.operators.checks import results_frame, run_checks, sql_check, summarize
from ordermart.operators.concurrent import run_all
from ordermart.operators.rows import materialize, sample_rows
from ordermart.plans import (calendar, dimensions, fact, forecast, logistics, profile, quality, quarantine, refresh, reports,
                             staging, timelines)
from ordermart.plans.warehouse import Warehouse, build_warehouse
from ordermart.schemas import FEEDS, LOAD_TS, MONEY, ORD
from ordermart.sources import catalog, paths, store
from ordermart.sources.feeds import DEFAULT_LOAD_TS, Staged, reference_feed


def _staged(spark: SparkSession, source_dir: str) -> Staged:
    return Staged(spark, source_dir, DEFAULT_LOAD_TS)


def _warehouse(spark: SparkSession, source_dir: str) -> tuple[Warehouse, Staged]:
    s = _staged(spark, source_dir)
    return build_warehouse(s, DEFAULT_LOAD_TS), s


def _calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar, after confirming it covers every parsed purchase date of
    the orders (the fact would otherwise lose those orders' date keys)."""
    cal = calendar.build_dim_date(spark)
    purchased = fact.parse_order_timestamps(_staged(spark, source_dir).orders).select(
        F.col("purchased_at").cast("date").alias("d"))
    lo, hi = calendar.CALENDAR_START, calendar.CALENDAR_END
    outside = purchased.where((F.col("d") < F.lit(lo)) | (F.col("d") > F.lit(hi))).count()
    if outside:
        logging.getLogger(__name__).warning("%d purchase dates fall outside the calendar %s..%s",
                                            outside, lo, hi)
    return cal


# Staging and parsing

def stage_raw_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_raw_files(spark, source_dir, paths.fresh_dir(spark, "staging"), DEFAULT_LOAD_TS)


def parse_order_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact.parse_order_timestamps(_staged(spark, source_dir).orders)


def parse_item_money(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact.parse_item_money(_staged(spark, source_dir).items)


def normalize_geo_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.normalize_geo_text(_staged(spark, source_dir).geolocation)


# Building blocks of the dimensions and the fact

def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _calendar(spark, source_dir).orderBy("date_key")


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return sample_rows(_calendar(spark, source_dir), 10, ["date_key"])


def build_geo_map(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.build_geo_map(_staged(spark, source_dir).geolocation)


def latest_customer_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.latest_rows(_staged(spark, source_dir).customers, "customer_id")


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.surrogate_keys(_staged(spark, source_dir).sellers, "seller_id", "seller_key")


def build_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    geo = materialize(dimensions.build_geo_map(s.geolocation))
    return dimensions.build_dim_customer(s.customers, geo, DEFAULT_LOAD_TS)


def build_dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    geo = materialize(dimensions.build_geo_map(s.geolocation))
    return dimensions.build_dim_seller(s.sellers, geo, DEFAULT_LOAD_TS)


def item_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact.item_rollup(_staged(spark, source_dir).items)


def delivery_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact.delivery_measures(_staged(spark, source_dir).orders)


def order_cost_and_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return fact.order_cost_and_lateness(s.orders, s.items)


def date_key_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact.date_key_lookup(_staged(spark, source_dir).orders, materialize(calendar.build_dim_date(spark)))


def entity_key_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    geo = materialize(dimensions.build_geo_map(s.geolocation))
    cust = dimensions.build_dim_customer(s.customers, geo, DEFAULT_LOAD_TS)
    sell = dimensions.build_dim_seller(s.sellers, geo, DEFAULT_LOAD_TS)
    return fact.entity_key_lookup(s.orders, s.items, cust, sell)


def build_fact_order_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_warehouse(_staged(spark, source_dir), DEFAULT_LOAD_TS, materialized=False).fact


def unmatched_orders_and_items(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return reports.unmatched_orders_and_items(s.orders, s.items)


def unknown_location_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    geo = materialize(dimensions.build_geo_map(s.geolocation))
    cust = dimensions.build_dim_customer(s.customers, geo, DEFAULT_LOAD_TS)
    sell = dimensions.build_dim_seller(s.sellers, geo, DEFAULT_LOAD_TS)
    return reports.unknown_location_entities(cust, sell, geo)


# Load-time constraints over freshly built tables

def constraint_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    w, _ = _warehouse(spark, source_dir)
    return C.check_not_null(dict(w.items()))


def constraint_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    w, _ = _warehouse(spark, source_dir)
    return C.check_unique(dict(w.items()))


def constraint_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    w, _ = _warehouse(spark, source_dir)
    return C.check_foreign_key(dict(w.items()), allow_unknown=False)


def constraint_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.check_range(_calendar(spark, source_dir))


def constraint_fits(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    # Totals in a wider type, since those that don't fit the fact's are NULL there.
    w = _partial_warehouse(s, True, True, money=DecimalType(38, 2))
    stg = {t: s.table(t) for t in ("stg_orders", "stg_order_items", "stg_customers", "stg_sellers",
                                   "stg_geolocation")}
    return C.check_fits(stg, dict(w.items()))


# Refresh, checks and summary

def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    r = refresh.refresh_warehouse(spark, source_dir, paths.fresh_dir(spark, "warehouse"), DEFAULT_LOAD_TS)
    return r.tables_frame(spark)


def refresh_with_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refreshes the warehouse without the orders that can't be published, and lists these with the reason."""
    root = paths.fresh_dir(spark, "warehouse")
    result = refresh.refresh_warehouse(spark, source_dir, root, DEFAULT_LOAD_TS, quarantine=True)
    if result.warehouse is None:
        raise RuntimeError(f"a feed could not be loaded: {result.staging}")
    dwh = paths.join(root, "dwh")
    version = store.completed_versions(spark, dwh, quarantine.REJECTED, result.run_id)[0]
    s = _staged(spark, source_dir)
    return quarantine.rejected_orders(store.read_version(spark, dwh, quarantine.REJECTED, version), s.orders, s.items)


def profile_raw_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    feeds = {f: s.table(t) for f, t in FEEDS.items()}
    feeds |= {f: reference_feed(spark, source_dir, f) for f in ("raw_products", "raw_category_names")}
    return profile.profile_feeds({f: (df, [c for c in df.columns if c not in (ORD, LOAD_TS)]) for f, df in feeds.items()})


def create_warehouse_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.create_warehouse_tables(spark, source_dir, paths.fresh_dir(spark, "catalog"))


def _context(spark: SparkSession, source_dir: str) -> quality.CheckContext:
    w, s = _warehouse(spark, source_dir)
    return quality.CheckContext(w, s)


def run_quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.quality_report(_context(spark, source_dir))


def run_quality_checks_with(spark: SparkSession, source_dir: str, added: list[tuple]) -> DataFrame:
    """The built-in checks and a user's own, each given as (name, kind, SQL) or,
    to compare two values, (name, kind, SQL, SQL); see ``operators.checks.sql_check``.
    The texts read the tables by name (``dwh.dim_seller``, ``staging.stg_orders``),
    which stand for the warehouse built here, whether or not its load constraints
    hold.  Tables of these names that exist already are neither read nor changed."""
    root = paths.fresh_dir(spark, "warehouse")
    result = refresh.refresh_warehouse(spark, source_dir, root, DEFAULT_LOAD_TS, allow_unknown=True)
    if result.warehouse is None:
        raise RuntimeError(f"a feed could not be loaded: {result.staging}")
    layers = refresh.name_run(spark, root, result.run_id)
    layer = re.compile(rf"\b({'|'.join(layers)})\.(?=\w)")
    try:
        own = run_checks([sql_check(spark, name, kind, *[layer.sub(lambda m: f"{layers[m[1]]}.", text) for text in texts])
                          for name, kind, *texts in added], None)
    finally:
        for name in layers.values():  # the names only; the tables' files stay
            spark.sql(f"DROP DATABASE {name} CASCADE")
    return results_frame(spark, result.checks + own)


def quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return summarize(run_quality_checks(spark, source_dir))


def _partial_warehouse(s: Staged, customers: bool, sellers: bool, money: DecimalType = MONEY) -> Warehouse:
    """Calendar, the dimensions asked for, and the fact's rows with the keys of
    those dimensions.  The fact has no surrogate key of its own and stays a
    lazy plan, so Catalyst prunes whatever the caller does not read."""
    cal = materialize(calendar.build_dim_date(s.spark))
    cust = sell = None
    if customers or sellers:
        geo = materialize(dimensions.build_geo_map(s.geolocation))
        cust, sell = run_all([
            lambda: dimensions.build_dim_customer(s.customers, geo, DEFAULT_LOAD_TS) if customers else None,
            lambda: dimensions.build_dim_seller(s.sellers, geo, DEFAULT_LOAD_TS) if sellers else None])
    return Warehouse(cal, cust, sell, fact.fact_rows(s.orders, s.items, cal, DEFAULT_LOAD_TS, cust, sell, money))


def _check_job(name: str, customers: bool = False, sellers: bool = False):
    """A single check over the tables that it reads."""
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        s = _staged(spark, source_dir)
        return quality.check_frame(name, quality.CheckContext(_partial_warehouse(s, customers, sellers), s))
    job.__name__ = name
    job.__doc__ = f"The '{name}' check over a warehouse built from ``source_dir``: " \
                  f"{quality.CHECKS_BY_NAME[name].description}."
    return job


count_fact_vs_staging_orders = _check_job("count_fact_vs_staging_orders")
count_dim_customer_vs_staging = _check_job("count_dim_customer_vs_staging", customers=True)
count_dim_seller_vs_staging = _check_job("count_dim_seller_vs_staging", sellers=True)
agg_fact_vs_staging_items = _check_job("agg_fact_vs_staging_items")
key_null_purchase_date = _check_job("key_null_purchase_date")
key_null_estimated_date = _check_job("key_null_estimated_date")
key_null_customer = _check_job("key_null_customer", customers=True)
key_unknown_customer = _check_job("key_unknown_customer", customers=True)
key_null_seller = _check_job("key_null_seller", sellers=True)
key_unknown_seller = _check_job("key_unknown_seller", sellers=True)
key_orphan_customer = _check_job("key_orphan_customer", customers=True)
key_orphan_seller = _check_job("key_orphan_seller", sellers=True)
key_orphan_approved_date = _check_job("key_orphan_approved_date")
duplicate_current_customers = _check_job("duplicate_current_customers", customers=True)
duplicate_current_sellers = _check_job("duplicate_current_sellers", sellers=True)
duplicate_fact_orders = _check_job("duplicate_fact_orders")
rule_negative_delivery_time = _check_job("rule_negative_delivery_time")
rule_negative_processing_hours = _check_job("rule_negative_processing_hours")
rule_negative_shipping_hours = _check_job("rule_negative_shipping_hours")
rule_negative_approve_hours = _check_job("rule_negative_approve_hours")
rule_approved_before_purchase = _check_job("rule_approved_before_purchase")
rule_carrier_before_approved = _check_job("rule_carrier_before_approved")
rule_negative_total_price = _check_job("rule_negative_total_price")
rule_distinct_order_statuses = _check_job("rule_distinct_order_statuses")
null_order_status = _check_job("null_order_status")
null_item_count = _check_job("null_item_count")
null_total_price = _check_job("null_total_price")
null_total_freight = _check_job("null_total_freight")


# Reports

def _report(fn, customers: bool = True, sellers: bool = True):
    """A report over a warehouse with the dimensions that it reads."""
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(_partial_warehouse(_staged(spark, source_dir), customers, sellers))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


monthly_delivery_performance = _report(reports.monthly_delivery_performance, False, False)
late_rate_by_customer_state = _report(reports.late_rate_by_customer_state, True, False)
seller_delivery_scorecard = _report(reports.seller_delivery_scorecard, False, True)
top_late_sellers = _report(reports.top_late_sellers, False, True)
weekday_purchase_profile = _report(reports.weekday_purchase_profile, False, False)
repeat_buyers = _report(reports.repeat_buyers, True, False)
late_rate_by_route = _report(reports.late_rate_by_route, True, True)
approx_delivery_time_quantiles = _report(reports.approx_delivery_time_quantiles, False, False)
approx_distinct_buyers_by_month = _report(reports.approx_distinct_buyers_by_month, True, False)
delivery_estimate_accuracy = _report(reports.delivery_estimate_accuracy, False, False)
freight_ratio_by_customer_state = _report(reports.freight_ratio_by_customer_state, True, False)
order_status_by_month = _report(reports.order_status_by_month, False, False)


def late_delivery_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return logistics.late_delivery_causes(s.orders, s.items, calendar.build_dim_date(spark))


def category_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return logistics.category_delivery_report(
        _partial_warehouse(s, False, False).fact, s.items, reference_feed(spark, source_dir, "raw_products"),
        reference_feed(spark, source_dir, "raw_category_names"))


def daily_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    return logistics.daily_order_backlog(_staged(spark, source_dir).orders, calendar.build_dim_date(spark))


def delivery_by_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return logistics.delivery_by_distance(_partial_warehouse(s, True, True), s.geolocation)


def predict_delivery_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicts the delivery time of the orders since July 2018, learnt from the deliveries before."""
    s = _staged(spark, source_dir)
    orders = forecast.purchases(_partial_warehouse(s, True, True), s.geolocation)
    return forecast.forecast_from(orders, dt.date(2018, 7, 1), paths.fresh_dir(spark, "delivery-model"))


def _product_feeds(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return reference_feed(spark, source_dir, "raw_products"), reference_feed(spark, source_dir, "raw_category_names")


def delivery_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return logistics.delivery_cube(_partial_warehouse(s, True, False), s.items, *_product_feeds(spark, source_dir))


def category_bestsellers(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return logistics.category_bestsellers(s.orders, s.items, *_product_feeds(spark, source_dir))


# Timelines

seller_late_trend = _report(timelines.seller_late_trend, False, True)


def previous_sale_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return timelines.previous_sale_prices(s.orders, s.items)


def seller_handover_peaks(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return timelines.seller_handover_peaks(s.orders, s.items)


def seller_peak_parcels(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return timelines.seller_peak_parcels(s.orders, s.items)


def purchase_sprees(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return timelines.purchase_sprees(s.orders, s.items, _customers(s))


def purchases_after_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return timelines.purchases_after_delivery(s.orders, s.items, _customers(s))


def _customers(s: Staged) -> DataFrame:
    """The current customers and the person behind each; no keys or places are needed."""
    return dimensions.latest_rows(s.customers, "customer_id").withColumn("is_current", F.lit(True))
