"""The calendar dimension: one row per day of a fixed range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.dates import date_key, date_names, date_parts, iso_weekday

CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2019, 12, 31)


def date_series(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, generated in
    parallel from a range rather than exploded from a single row."""
    days = (end - start).days + 1
    return spark.range(0, max(days, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))


def build_dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
                   end: dt.date = CALENDAR_END) -> DataFrame:
    """13-column calendar: key yyyyMMdd, ISO weekday and week, names, parts and
    weekend marks.  Sort by ``date_key`` when order matters."""
    d = F.col("full_date")
    day_name, month_name = date_names(d)
    parts = date_parts(d)
    dow = iso_weekday(d)
    return date_series(spark, start, end).select(
        date_key(d).alias("date_key"),
        d,
        dow.alias("day_of_week"),
        day_name.alias("day_name"),
        parts["day_of_month"].alias("day_of_month"),
        parts["day_of_year"].alias("day_of_year"),
        parts["week_of_year"].alias("week_of_year"),
        month_name.alias("month_name"),
        parts["month_number"].alias("month_number"),
        parts["quarter"].alias("quarter"),
        parts["year"].alias("year"),
        dow.isin(6, 7).alias("is_weekend"),
        (~dow.isin(6, 7)).alias("is_weekday"),
    )
