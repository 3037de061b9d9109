"""What happened before, beside and around each row of a timeline.

A window per key would put all rows of a very frequent key into one task.  So a
key's timeline is cut into slots of equal length: a window looks back within a
slot, and one row per slot carries on what came before it.  A slot count depends
on the span of time, not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86400


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def to_seconds(time: Column) -> Column:
    """Whole seconds since 1970 by the wall clock."""
    return (time.cast("timestamp_ntz") - _epoch()).cast("interval second").cast("bigint")


def from_seconds(seconds: Column) -> Column:
    return _epoch() + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def _sum(a: Column, b: Column) -> Column:
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


_TOTALS = {"max": (F.max, F.greatest), "sum": (F.sum, _sum)}


def before(df: DataFrame, name: str, how: str, value: Column, keys: Sequence[str], at: str, slot: int) -> DataFrame:
    """Add ``name``: the 'max' or 'sum' of ``value`` over all rows of the same
    ``keys`` whose ``at`` is smaller.  Rows with an equal ``at`` don't count.

    ``keys`` and ``at`` (an integer) aren't NULL.  NULL values are skipped; with
    nothing before a row, the maximum is NULL and the sum 0.
    """
    total, both = _TOTALS[how]
    rows = df.withColumns({"_value": value, "_slot": F.floor(F.col(at) / slot)})
    here = Window.partitionBy(*keys, "_slot").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy(*keys, "_slot").agg(total("_value").alias("_total"))
               .select(*keys, "_slot", total("_total").over(earlier).alias("_carried")))
    return (rows.withColumn("_here", total("_value").over(here)).join(carried, [*keys, "_slot"])
            .select(*[c for c in df.columns if c != name], both(F.col("_here"), F.col("_carried")).alias(name)))


def as_of_join(left: DataFrame, right: DataFrame, key: str, time: str, order: str, slot: int = 30 * DAY) -> DataFrame:
    """``left`` with ``found``, the row of ``right`` (as a struct, without ``key``)
    that was the latest strictly before it: same ``key``, the largest smaller
    ``time``, and of several the one with the largest ``order``.  NULL if there is none.

    Both have ``key`` and ``time`` (a timestamp in whole seconds).  Rows of
    ``left`` without either stay and find nothing.
    """
    rest = [c for c in right.columns if c not in (key, time, order)]
    event = F.struct(time, order, *rest)
    usable = F.col(key).isNotNull() & F.col(time).isNotNull()
    own = F.struct(*left.columns)
    found = right.where(usable).select(F.col(key).alias("_key"), to_seconds(F.col(time)).alias("_at"), event.alias("_event"))
    rows = (left.where(usable).select(F.col(key).alias("_key"), to_seconds(F.col(time)).alias("_at"), own.alias("_row"))
            .unionByName(found, allowMissingColumns=True))
    joined = before(rows, "found", "max", F.col("_event"), ["_key"], "_at", slot).where("_row IS NOT NULL")
    return joined.select("_row.*", "found").unionByName(left.where(~usable), allowMissingColumns=True)


def overlap_join(left: DataFrame, right: DataFrame, key: str, left_span: tuple[str, str],
                 right_span: tuple[str, str], slot: int = 7 * DAY) -> DataFrame:
    """Pairs of rows with the same ``key`` whose spans of time share a moment.

    A span includes its start and excludes its end, both in seconds; an empty one
    meets nothing.  Rows meet in the slots that their spans touch, so a frequent
    key is spread over time, and a pair is given out only in the first slot that
    both touch.  Apart from ``key``, the two have different column names.
    """
    def slotted(df: DataFrame, span: tuple[str, str], first: str) -> DataFrame:
        start, end = map(F.col, span)
        begin = F.floor(start / slot)
        return (df.where(start < end).withColumn(first, begin)
                .withColumn("_slot", F.explode(F.sequence(begin, F.floor((end - 1) / slot)))))

    (a, b), (c, d) = left_span, right_span
    meet = slotted(left, left_span, "_first").join(slotted(right, right_span, "_other"), [key, "_slot"])
    return (meet.where((F.col("_slot") == F.greatest("_first", "_other")) & (F.col(a) < F.col(d)) & (F.col(c) < F.col(b)))
            .drop("_slot", "_first", "_other"))
