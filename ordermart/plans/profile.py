"""A profile of every column of the raw feeds, to look at before a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.parse import to_number, to_timestamp

TIMES = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
         "order_estimated_delivery_date", "shipping_limit_date"]
NUMBERS = ["price", "freight_value", "geolocation_lat", "geolocation_lng", "product_weight_g", "product_length_cm",
           "product_height_cm", "product_width_cm"]


def profile_columns(table: str, rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per text column: rows, NULLs, distinct values, the smallest and
    largest value by code point, the longest value's length, and how many values can't be
    read as the time or number that the column should hold (NULL for other columns).

    Equal values are counted together first, so each is looked at once, and a very
    frequent one is a single row after the shuffle.  All columns are then summed up side by
    side: grouped by column, Spark would sort the values to find the smallest and largest.
    """
    name, value = F.col("column_name"), F.col("value")
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    values = rows.select(pairs.alias("p")).select("p.*").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))

    def summary(c: str) -> Column:
        own = lambda x: F.when(name == c, x)
        readable = to_timestamp(value) if c in TIMES else to_number(value) if c in NUMBERS else value
        return F.struct(
            F.lit(c).alias("column_name"), F.sum(own(F.col("n"))).alias("row_count"),
            F.sum(F.when((name == c) & value.isNull(), F.col("n"))).alias("null_count"),
            F.count(own(value)).alias("distinct_count"), F.min(own(value)).alias("min_value"), F.max(own(value)).alias("max_value"),
            F.max(own(F.length(value))).alias("max_length"),
            F.sum(own(F.when(value.isNotNull() & readable.isNull(), F.col("n")))).alias("unreadable"))
    found = values.agg(F.array(*[summary(c) for c in columns]).alias("found")).select(F.inline("found"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return found.select(
        F.lit(table).alias("table_name"), "column_name", count("row_count"), count("null_count"), count("distinct_count"),
        "min_value", "max_value", "max_length",
        F.when(name.isin(TIMES + NUMBERS), F.coalesce("unreadable", F.lit(0))).cast("bigint").alias("unreadable_count"))


def profile_feeds(feeds: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """The profiles of several tables, each given as its rows and the columns to look at."""
    return reduce(DataFrame.unionByName, [profile_columns(t, rows, columns) for t, (rows, columns) in feeds.items()])
