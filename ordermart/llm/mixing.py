"""A training mix in which every source gets its target share of words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.tables import saved

WORD = r"[^\x20\x09-\x0D]+"
SLOT_BITS = 13


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, cap: float) -> DataFrame:
    """``sizes`` (source, source_size; one row per source) with each source's target.

    Sources in code-point order, NULL last, take ``weights`` in turn.  They
    share ``share`` times the total size by weight.  A target stops at ``cap``
    times its source's size, and the rest is shared again by weight until no
    target exceeds its limit.  With sources in order of limit per weight, the
    words per weight left after filling all before one rise up to the first
    source that can't be filled, and fall after it; so the level is their maximum.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    full_first = Window.orderBy("fill", F.col("source").asc_nulls_last())
    rest = full_first.rowsBetween(0, Window.unboundedFollowing)
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    return (sizes
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
            .withColumn("limit", F.lit(cap) * F.col("source_size"))
            .withColumn("fill", F.col("limit") / F.col("weight"))
            .withColumn("level", (F.lit(share) * F.sum("source_size").over(everything)
                                  - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                        / F.sum("weight").over(rest))
            .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "target"))


def schedule(docs: DataFrame, size: Column, weights: Sequence[float], share: float = 1.5, cap: int = 2) -> DataFrame:
    """``docs`` with size, source_size, target (of its source), copies (how often
    the mix takes the document, 0 to ``cap``) and finish, the virtual time at
    which its first copy is done.

    Weighted fair queueing: each source's documents stand in a fixed shuffled
    order, and one is done when its source's words so far, divided by the
    source's target, have passed.  The queue starts again at its head after the
    last document.  All sources reach their targets at time 1, when the total
    budget is spent.  What is at least half done by then is the mix, so each
    source's total is as near to its target as whole documents allow.

    Running sums are made in two steps, within and between thousands of slots
    per source, so a source may hold most documents.  NULL sources are one
    source.  Repeated rows are documents of their own.  ``docs`` may have
    columns of the same names; the new ones replace them.
    """
    order = F.xxhash64(F.lit("mix"), F.col("doc_id"))
    rows = (docs.withColumn("size", size)
            .drop("source_size", "target", "copies", "finish", "_queue", "_slot", "_order")
            .withColumn("_queue", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
            .withColumn("_order", order)
            .withColumn("_slot", F.shiftrightunsigned("_order", 64 - SLOT_BITS)))
    slots = saved(rows.groupBy("_queue", "_slot").agg(F.first("source").alias("source"), F.sum("size").alias("n")),
                  "slots")
    sizes = slots.groupBy("_queue", "source").agg(F.sum("n").alias("source_size"))
    targets = source_targets(sizes.drop("_queue"), weights, share, float(cap))
    queue = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    earlier = Window.partitionBy("_queue").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slots.select("_queue", "_slot", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_start"))
              .join(targets.select(queue.alias("_queue"), "source_size", "target"), "_queue"))
    so_far = (Window.partitionBy("_queue", "_slot").orderBy("_order", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    done = F.col("_start") + F.sum("size").over(so_far)
    half = F.col("_done") - F.col("size") / 2
    taken = sum(((F.lit(n) * F.col("source_size") + half <= F.col("target")).cast("int")
                 for n in range(1, cap)), (half <= F.col("target")).cast("int"))
    return (rows.join(starts, ["_queue", "_slot"]).withColumn("_done", done)
            .withColumn("copies", taken)
            .withColumn("finish", F.when(F.col("target") > 0, F.col("_done") / F.col("target")).otherwise(F.lit(0.0)))
            .drop("_queue", "_slot", "_order", "_start", "_done"))


def mix(docs: DataFrame, weights: Sequence[float], share: float = 1.5, cap: int = 2) -> DataFrame:
    """The mix itself: ``docs`` once per copy taken, with finish, the copy's
    virtual finish time, and sorted by it over all files."""
    planned = schedule(docs, word_count(F.col("text")), weights, share, cap)
    copies = planned.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    finish = F.when(F.col("target") > 0, F.col("finish") + F.col("_copy") * F.col("source_size") / F.col("target")) \
        .otherwise(F.lit(0.0))
    return (copies.withColumn("finish", finish)
            .select(*[c for c in docs.columns if c != "finish"], "finish").orderBy("finish", "doc_id"))
