"""Hourly order counts from the stream, each final once its hour is closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.functions.parse import to_timestamp
from ordermart.operators.timelines import before, from_seconds, to_seconds
from ordermart.schemas import ORD
from ordermart.sources import store
from ordermart.sources.feeds import stage_rows

HOUR = 3600
#: Rows of the feed that one window looks back over.
SLOT = 1 << 16
STATE = "hour bigint, orders bigint, late_orders bigint, latest bigint, closed_in bigint, batch bigint"


def counted_hours(rows: DataFrame, clock: int | None, delay_hours: int) -> DataFrame:
    """Per purchase hour of a batch (in seconds): its orders in time, its late ones and the latest purchase.

    The clock at a row is the latest purchase before it in the feed; ``clock`` is
    where earlier batches left it.  A row is late if the clock had then
    reached the end of its hour plus the delay.
    """
    bought = (stage_rows(rows, "stg_orders", None)
              .select(ORD, to_seconds(to_timestamp(F.col("order_purchase_timestamp"))).alias("at")).where("at IS NOT NULL"))
    seen = F.greatest("latest", F.lit(clock).cast("bigint"))
    hour = F.col("at") - F.pmod("at", F.lit(HOUR))
    late = F.coalesce(seen >= hour + (1 + delay_hours) * HOUR, F.lit(False))
    return (before(bought, "latest", "max", F.col("at"), [], ORD, SLOT).groupBy(hour.alias("hour"))
            .agg(F.count_if(~late).alias("orders"), F.count_if(late).alias("late_orders"), F.max("at").alias("latest")))


def count_hours_continuously(stream: DataFrame, table_root: str, table: str, checkpoint_dir: str, delay_hours: int = 72,
                             available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` under ``table_root`` as the state of all hours (see ``hourly_orders``).

    An hour closes ``delay_hours`` after its end by the purchases seen so far.  From
    then on its orders stay as they are, and later rows only count as late.  What is
    late depends on the rows' order in the feed (``_ord``), not on how they fall into batches.

    The table has one row per hour, however many orders there are.  It is replaced at
    once after each batch and names the batch, so one that runs again after
    a stop isn't counted twice.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = store.read_table(spark, table_root, table)
        if state is None:
            state = spark.createDataFrame([], STATE)
        done, clock = state.agg(F.max("batch"), F.max("latest")).first()
        if done is not None and done >= batch_id:
            return
        new = counted_hours(batch, clock, delay_hours)
        hours = state.unionByName(new, allowMissingColumns=True).groupBy("hour").agg(
            F.sum("orders").alias("orders"), F.sum("late_orders").alias("late_orders"), F.max("latest").alias("latest"),
            F.min("closed_in").alias("closed_in"))
        now = F.max("latest").over(Window.partitionBy())  # one row per hour
        closes = F.when(now >= F.col("hour") + (1 + delay_hours) * HOUR, F.lit(batch_id).cast("bigint"))
        store.replace_table(hours.select(
            "hour", "orders", "late_orders", "latest", F.coalesce("closed_in", closes).alias("closed_in"),
            F.lit(batch_id).cast("bigint").alias("batch")), table_root, table)

    w = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(apply)
    return (w.trigger(availableNow=True) if available_now else w).start()


def hourly_orders(state: DataFrame, closed_only: bool = True) -> DataFrame:
    """purchase_hour, orders and late_orders from the state table: hours that are
    closed, whose orders are final, or also those still open."""
    hours = state.where("closed_in IS NOT NULL") if closed_only else state
    return hours.select(from_seconds(F.col("hour")).alias("purchase_hour"), "orders", "late_orders")
