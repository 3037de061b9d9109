"""Lookups of keys in dimensions and in the calendar.

Dimensions grow with the data, so no join here forces a broadcast of one: Spark
broadcasts a side when its size in bytes is below its threshold, by estimate or
as measured at run time, and otherwise shuffles.  Adaptive execution then splits
the partitions of hot keys, so a key that holds a third of all rows is shared
out between tasks and the big side is still read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNMATCHED_KEYS = 1 << 20


def lookup_known(big: DataFrame, dim: DataFrame, key: str, unknown: int = -1,
                 spread_by: str = "order_id") -> DataFrame:
    """Left join on the integer ``key`` for data in which many rows hold the
    ``unknown`` key or NULL.  ``dim`` has positive keys only.

    Such rows match nothing, so they get one of many other negative keys for the
    join, which spreads them over all tasks.  The result keeps ``key`` as it was.
    """
    absent = F.col(key).isNull() | (F.col(key) == unknown)
    spread = (F.lit(-2) - F.pmod(F.xxhash64(spread_by), F.lit(UNMATCHED_KEYS))).cast("int")
    keyed = dim.withColumnRenamed(key, "_key")
    return big.join(keyed, F.when(absent, spread).otherwise(F.col(key)) == F.col("_key"), "left").drop("_key")


def lookup_date_keys(df: DataFrame, dim_date: DataFrame, roles: dict[str, Column]) -> DataFrame:
    """For each role (output key column -> timestamp), the ``date_key`` of the
    calendar row whose ``full_date`` is that timestamp's date, or NULL.

    The calendar is small by construction (one row per day of a fixed range),
    so each role is a broadcast hash join that keeps the big side in place.
    """
    cal = F.broadcast(dim_date.select("date_key", "full_date"))
    out = df
    for key_col, ts in roles.items():
        tmp = f"_d_{key_col}"
        out = out.withColumn(tmp, ts.cast("date"))
        c = cal.select(F.col("full_date").alias(tmp), F.col("date_key").alias(key_col))
        out = out.join(c, tmp, "left").drop(tmp)
    return out
