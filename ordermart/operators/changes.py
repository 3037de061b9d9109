"""What differs between two versions of a table, repeated rows counted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HALF = (1 << 32) - 1


def _differs(*columns: str) -> Column:
    """Aggregate: whether the rows of the two versions hold different values, each
    as often as it occurs.  Hashes are summed up, one version's with a minus, in
    two halves that can't overflow.  A NULL differs from every value."""
    digest = F.xxhash64(*[x for c in columns for x in (F.isnull(c), F.col(c))])
    return ((F.sum(F.col("_sign") * digest.bitwiseAND(F.lit(HALF))) != 0)
            | (F.sum(F.col("_sign") * F.shiftright(digest, 32)) != 0))


def table_changes(old: DataFrame, new: DataFrame, record_id: str) -> DataFrame:
    """One row per id whose rows differ: record_id, change ('added' and 'removed'
    if only the new or the old version has the id, else 'changed'), and
    changed_columns, the names of the columns that differ in alphabetical order
    (NULL unless 'changed').

    NULL is an id too.  An id may have several rows; these are compared as a whole,
    whatever their order, so a row that comes once more changes every column.
    Rows are shuffled once, by id, and only sums are kept of them.  Both versions have
    the same columns.
    """
    columns = sorted(c for c in new.columns if c != record_id)
    both = (old.select(F.lit(-1).alias("_sign"), F.col(record_id).alias("_id"), *columns)
            .unionByName(new.select(F.lit(1).alias("_sign"), F.col(record_id).alias("_id"), *columns)))
    change = F.when(F.min("_sign") == 1, "added").when(F.max("_sign") == -1, "removed").otherwise("changed")
    named = F.array_join(F.array(*[F.when(_differs(c), c) for c in columns]), ",")
    # Without the repartition, a sum per column and row would be shuffled instead of the row.
    return (both.repartition("_id").groupBy(F.col("_id").alias("record_id"))
            .agg(change.alias("change"), named.alias("_named"), (_differs(*columns) | (F.sum("_sign") != 0)).alias("_differs"))
            .where("_differs").select("record_id", "change", F.when(F.col("change") == "changed", F.col("_named"))
                                      .alias("changed_columns")))
