"""Calendar parts and duration arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """yyyyMMdd as an integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_weekday(d: Column) -> Column:
    """Monday = 1 ... Sunday = 7."""
    return (F.weekday(d) + 1).cast("short")


def date_names(d: Column) -> tuple[Column, Column]:
    """Full English day and month names, unpadded."""
    return F.date_format(d, "EEEE"), F.date_format(d, "MMMM")


def date_parts(d: Column) -> dict[str, Column]:
    """Day of month and year, ISO week, month, quarter and calendar year."""
    return {
        "day_of_month": F.dayofmonth(d).cast("short"),
        "day_of_year": F.dayofyear(d).cast("short"),
        "week_of_year": F.weekofyear(d).cast("short"),
        "month_number": F.month(d).cast("short"),
        "quarter": F.quarter(d).cast("short"),
        "year": F.year(d).cast("int"),
    }


def days_between(end: Column, start: Column) -> Column:
    """Difference of calendar dates: 23:59 to 00:01 the next day is one day."""
    return F.datediff(end.cast("date"), start.cast("date"))


def hours_between(end: Column, start: Column) -> Column:
    """Elapsed wall-clock hours as a double, from whole seconds; a time zone's
    clock changes don't count."""
    elapsed = end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
    return elapsed.cast("interval second").cast("bigint") / F.lit(3600.0)


def round_hours(h: Column) -> Column:
    """Two places, ties to even on the scaled double (18 s -> 0.00, 90 s -> 0.02)."""
    return F.rint(h * 100.0) / 100.0
