"""Fact rows that can't be published, set aside with the reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.constraints import decimal_overflow
from ordermart.operators.rows import keep_first
from ordermart.plans.fact import item_rollup
from ordermart.schemas import FACT_DECIMALS, ORD, WAREHOUSE_TEXT_LIMITS, required_columns
from ordermart.sources.feeds import too_long

FACT = "fact_order_delivery"
REJECTED = "fact_order_delivery_rejected"
#: The staged text behind a fact column.
SOURCES = {
    "purchase_date_key": "order_purchase_timestamp",
    "estimated_delivery_date_key": "order_estimated_delivery_date",
    "customer_key": "customer_id",
    "seller_key": "seller_id",
}


def split_fact(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that can be published, and the others with ``rejected_columns``:
    required columns that are NULL, customers and sellers that aren't known (-1), and
    values that don't fit their column.  Every row is in one of the two."""
    faults = {c: F.col(c).isNull() for c in required_columns(FACT)}
    more = {c: F.col(c) == -1 for c in ("customer_key", "seller_key")}
    more |= {c: too_long(F.col(c), n) for c, n in WAREHOUSE_TEXT_LIMITS[FACT].items()}
    more |= {c: decimal_overflow(c) for c in FACT_DECIMALS}
    for c, fault in more.items():
        faults[c] = faults.get(c, F.lit(False)) | F.coalesce(fault, F.lit(False))
    marked = fact.withColumn("rejected_columns", F.array_compact(F.array(*[F.when(f, c) for c, f in faults.items()])))
    good = F.size("rejected_columns") == 0
    return marked.where(good).drop("rejected_columns"), marked.where(~good)


def rejected_orders(rejected: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per rejected order and column at fault: order_id, column_name and
    source_value, the staged text that the value comes from (NULL where it comes from several).
    Few orders are rejected as a rule, so only their rows are sought out before any is shuffled."""
    ids = rejected.select("order_id")
    orders, items = orders.join(ids, "order_id", "left_semi"), items.join(ids, "order_id", "left_semi")
    texts = keep_first(orders.select("order_id", ORD, *[c for c in SOURCES.values() if c != "seller_id"]), ["order_id"], ORD)
    source = F.coalesce(*[F.when(F.col("column_name") == c, F.col(text)) for c, text in SOURCES.items()])
    return (rejected.select("order_id", F.explode("rejected_columns").alias("column_name")).distinct()
            .join(texts, "order_id", "left").join(item_rollup(items).select("order_id", "seller_id"), "order_id", "left")
            .select("order_id", "column_name", source.alias("source_value")))
