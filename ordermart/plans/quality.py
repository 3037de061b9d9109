"""The 28 data-quality checks of the warehouse, in the order they run.

They reconcile the warehouse with staging (counts and money totals), look for
missing, unknown and dangling keys, duplicates, impossible durations and
missing measures, and report the order statuses present.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.parse import strict_number, to_number
from ordermart.functions.text import lengthen, short_id, shorten
from ordermart.operators.checks import (
    COMPARE_AGGREGATES,
    COMPARE_COUNT,
    EXPECT_EMPTY_DATAFRAME,
    EXPECT_ZERO,
    EXPECT_ZERO_OR_WARNING,
    REPORT_COUNT,
    REPORT_DATAFRAME,
    Check,
    CheckResult,
    compare_aggregates_frame,
    compare_count_frame,
    results_frame,
    run_checks,
)
from ordermart.plans.warehouse import Warehouse

MONEY_TOLERANCE = Decimal("0.01")


@dataclass
class CheckContext:
    """What the checks read: the warehouse tables and the staged feeds."""

    warehouse: Warehouse
    staged: object  # anything with .orders, .items, .customers, .sellers frames
    strict: bool = False

    def table(self, name: str) -> DataFrame:
        return self.warehouse.table(name)

    @property
    def fact(self) -> DataFrame:
        return self.warehouse.fact


def _fact_orders_vs_staging(ctx: CheckContext) -> DataFrame:
    dwh = ctx.fact.agg(F.count_distinct(short_id(F.col("order_id"))))
    lines = shorten(ctx.staged.items.select("order_id"), "order_id")
    staged = shorten(ctx.staged.orders.select("order_id"), "order_id").join(lines, "order_id", "left_semi")
    return compare_count_frame("count_fact_vs_staging_orders", dwh, staged.agg(F.count_distinct("order_id")))


def _current_vs_staging(entity: str, dim: str, staged_attr: str, name: str):
    def compare(ctx: CheckContext) -> DataFrame:
        dwh = ctx.table(dim).agg(F.count_if(F.col("is_current")))
        stg = getattr(ctx.staged, staged_attr).agg(F.count_distinct(short_id(F.col(f"{entity}_id"))))
        return compare_count_frame(name, dwh, stg)
    return compare


def _fact_vs_staging_items(ctx: CheckContext) -> DataFrame:
    fact = ctx.fact
    dwh = fact.agg(
        F.coalesce(F.sum("total_price"), F.lit(0)).alias("total_price"),
        F.coalesce(F.sum("total_freight_value"), F.lit(0)).alias("total_freight_value"),
        F.coalesce(F.sum("item_count"), F.lit(0)).alias("item_count"),
    )
    parse = strict_number if ctx.strict else to_number
    loaded = shorten(ctx.staged.items, "order_id").join(shorten(fact.select("order_id"), "order_id"), "order_id", "left_semi")
    stg = loaded.agg(
        F.coalesce(F.sum(F.coalesce(parse(F.col("price")), F.lit(0))), F.lit(0)).alias("total_price"),
        F.coalesce(F.sum(F.coalesce(parse(F.col("freight_value")), F.lit(0))), F.lit(0))
        .alias("total_freight_value"),
        F.count(F.lit(1)).alias("item_count"),
    )
    return compare_aggregates_frame(dwh, stg, MONEY_TOLERANCE)


def _orphans(fk: str, dim: str, pk: str):
    def rows(ctx: CheckContext) -> DataFrame:
        fact = ctx.fact.where(F.col(fk).isNotNull() & (F.col(fk) != -1))
        keys = ctx.table(dim).select(F.col(pk).alias(fk))
        if dim == "dim_date":
            return fact.join(F.broadcast(keys), fk, "left_anti").select("order_id", fk)  # one row per day
        return fact.join(keys, fk, "left_anti").select("order_id", fk)
    return rows


def _duplicates(table: str, key: str, current_only: bool):
    def rows(ctx: CheckContext) -> DataFrame:
        t = ctx.table(table)
        if current_only:
            t = t.where(F.col("is_current"))
        return lengthen(shorten(t, key).groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
                        .where(F.col("row_count") > 1), key)
    return rows


def _dates_out_of_order(earlier_key: str, later_key: str, earlier_name: str, later_name: str):
    """Rows whose ``later_key`` date is before their ``earlier_key`` date."""
    def rows(ctx: CheckContext) -> DataFrame:
        cal = F.broadcast(ctx.table("dim_date").select("date_key", "full_date"))
        e = cal.select(F.col("date_key").alias(earlier_key), F.col("full_date").alias(earlier_name))
        later = cal.select(F.col("date_key").alias(later_key), F.col("full_date").alias(later_name))
        j = ctx.fact.select("order_id", earlier_key, later_key).join(e, earlier_key).join(later, later_key)
        return j.where(F.col(later_name) < F.col(earlier_name)).select("order_id", earlier_name, later_name)
    return rows


def _statuses(ctx: CheckContext) -> DataFrame:
    return ctx.fact.select("order_status").distinct().orderBy(F.col("order_status").asc_nulls_last())



def _is_null(name: str):
    return lambda ctx: F.col(name).isNull()


def _negative(name: str):
    return lambda ctx: F.col(name) < 0


CHECKS: list[Check] = [
    Check("count_fact_vs_staging_orders", COMPARE_COUNT,
          "Distinct fact orders equal distinct staged orders that have lines",
          compare=_fact_orders_vs_staging),
    Check("count_dim_customer_vs_staging", COMPARE_COUNT,
          "Current customers equal distinct staged customer ids",
          compare=_current_vs_staging("customer", "dim_customer", "customers",
                                      "count_dim_customer_vs_staging")),
    Check("count_dim_seller_vs_staging", COMPARE_COUNT,
          "Current sellers equal distinct staged seller ids",
          compare=_current_vs_staging("seller", "dim_seller", "sellers", "count_dim_seller_vs_staging")),
    Check("agg_fact_vs_staging_items", COMPARE_AGGREGATES,
          "Price, freight and line totals match the staged lines of loaded orders within one cent",
          compare=_fact_vs_staging_items),
    Check("key_null_purchase_date", EXPECT_ZERO, "Purchase date found no calendar key",
          predicate=_is_null("purchase_date_key")),
    Check("key_null_estimated_date", EXPECT_ZERO, "Estimated delivery date found no calendar key",
          predicate=_is_null("estimated_delivery_date_key")),
    Check("key_null_customer", EXPECT_ZERO_OR_WARNING, "Customer key is NULL",
          predicate=_is_null("customer_key")),
    Check("key_unknown_customer", REPORT_COUNT, "Orders pointing to the unknown customer (-1)",
          predicate=lambda ctx: F.col("customer_key") == -1),
    Check("key_null_seller", EXPECT_ZERO_OR_WARNING, "Seller key is NULL",
          predicate=_is_null("seller_key")),
    Check("key_unknown_seller", REPORT_COUNT, "Orders pointing to the unknown seller (-1)",
          predicate=lambda ctx: F.col("seller_key") == -1),
    Check("key_orphan_customer", EXPECT_ZERO, "Customer key matches no customer row",
          rows=_orphans("customer_key", "dim_customer", "customer_key")),
    Check("key_orphan_seller", EXPECT_ZERO, "Seller key matches no seller row",
          rows=_orphans("seller_key", "dim_seller", "seller_key")),
    Check("key_orphan_approved_date", EXPECT_ZERO, "Approval date key matches no calendar day",
          rows=_orphans("approved_date_key", "dim_date", "date_key")),
    Check("duplicate_current_customers", EXPECT_EMPTY_DATAFRAME,
          "Customer ids with more than one current row",
          rows=_duplicates("dim_customer", "customer_id", True)),
    Check("duplicate_current_sellers", EXPECT_EMPTY_DATAFRAME,
          "Seller ids with more than one current row",
          rows=_duplicates("dim_seller", "seller_id", True)),
    Check("duplicate_fact_orders", EXPECT_EMPTY_DATAFRAME, "Order ids in more than one fact row",
          rows=_duplicates("fact_order_delivery", "order_id", False)),
    Check("rule_negative_delivery_time", EXPECT_EMPTY_DATAFRAME, "Negative delivery days",
          predicate=_negative("delivery_time_days"), columns=("order_id", "delivery_time_days")),
    Check("rule_negative_processing_hours", EXPECT_EMPTY_DATAFRAME, "Negative seller processing hours",
          predicate=_negative("seller_processing_hours"), columns=("order_id", "seller_processing_hours")),
    Check("rule_negative_shipping_hours", EXPECT_EMPTY_DATAFRAME, "Negative carrier shipping hours",
          predicate=_negative("carrier_shipping_hours"), columns=("order_id", "carrier_shipping_hours")),
    Check("rule_negative_approve_hours", EXPECT_EMPTY_DATAFRAME, "Negative time-to-approve hours",
          predicate=_negative("time_to_approve_hours"), columns=("order_id", "time_to_approve_hours")),
    Check("rule_approved_before_purchase", EXPECT_EMPTY_DATAFRAME, "Approval date before purchase date",
          rows=_dates_out_of_order("purchase_date_key", "approved_date_key", "purchase_date", "approved_date")),
    Check("rule_carrier_before_approved", EXPECT_EMPTY_DATAFRAME, "Carrier date before approval date",
          rows=_dates_out_of_order("approved_date_key", "delivered_carrier_date_key",
                                   "approved_date", "carrier_date")),
    Check("rule_negative_total_price", EXPECT_EMPTY_DATAFRAME, "Negative order total price",
          predicate=_negative("total_price"), columns=("order_id", "total_price")),
    Check("rule_distinct_order_statuses", REPORT_DATAFRAME, "Distinct order statuses in the fact",
          rows=_statuses),
    Check("null_order_status", EXPECT_ZERO, "Order status is NULL", predicate=_is_null("order_status")),
    Check("null_item_count", EXPECT_ZERO, "Item count is NULL or not positive",
          predicate=lambda ctx: F.col("item_count").isNull() | (F.col("item_count") <= 0)),
    Check("null_total_price", EXPECT_ZERO, "Total price is NULL", predicate=_is_null("total_price")),
    Check("null_total_freight", EXPECT_ZERO, "Total freight is NULL", predicate=_is_null("total_freight_value")),
]

CHECKS_BY_NAME = {c.name: c for c in CHECKS}


def check_frame(name: str, ctx: CheckContext) -> DataFrame:
    """One check's own result frame (see ``Check.frame``)."""
    return CHECKS_BY_NAME[name].frame(ctx)


def run_quality_checks(ctx: CheckContext) -> list[CheckResult]:
    return run_checks(CHECKS, ctx)


def quality_report(ctx: CheckContext) -> DataFrame:
    """One row per check: name, check_type, status, found, message, duration."""
    return results_frame(ctx.fact.sparkSession, run_quality_checks(ctx))
