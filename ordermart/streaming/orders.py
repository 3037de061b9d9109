"""Streaming jobs over the order feed.

Both jobs read the feed as a file stream and keep their progress in a
checkpoint folder, so a stopped job resumes where it left off: the staging
job appends through Spark's file sink, whose commit log makes each batch's
files visible exactly once; the counting job keeps one state row per purchase
day (a bound that does not grow with order volume) and replaces its output
table whole after every batch, which is idempotent if a batch is replayed.
No watermark is set because a late row must still count on its own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.plans.fact import measure_columns
from ordermart.functions.parse import to_timestamp
from ordermart.schemas import LOAD_TS
from ordermart.sources import store
from ordermart.sources.feeds import stage_rows


def order_feed_stream(spark: SparkSession, source_dir: str, schema, files_per_batch: int | None = None,
                      batch_bytes: int = 256 << 20) -> DataFrame:
    """The raw order feed as a stream of Parquet files arriving in ``source_dir``.

    Each batch takes the waiting files up to ``batch_bytes`` together, since a batch
    has a fixed cost, however small its files are; with ``files_per_batch``, so many files instead.
    """
    limit = ("maxBytesPerTrigger", batch_bytes) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(source_dir)


def staged_order_stream(stream: DataFrame) -> DataFrame:
    """Stage each arriving row as the batch load does; the load time is the
    batch's time."""
    rows = stage_rows(stream, "stg_orders", None).drop(LOAD_TS)
    return rows.withColumn(LOAD_TS, F.current_timestamp().cast("timestamp_ntz"))


def stage_orders_continuously(stream: DataFrame, sink_dir: str, checkpoint_dir: str,
                              available_now: bool = True) -> StreamingQuery:
    """Append staged order rows to ``sink_dir`` (Parquet) exactly once."""
    w = (staged_order_stream(stream).writeStream.format("parquet").outputMode("append")
         .option("path", sink_dir).option("checkpointLocation", checkpoint_dir))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def daily_order_counts(stream: DataFrame) -> DataFrame:
    """Per purchase date: orders, orders whose delivery time parses, and late
    orders.  Rows whose purchase time does not parse are left out."""
    t = {name: to_timestamp(F.col(src)) for name, src in (
        ("purchased", "order_purchase_timestamp"), ("approved", "order_approved_at"),
        ("carrier", "order_delivered_carrier_date"), ("delivered", "order_delivered_customer_date"),
        ("estimated", "order_estimated_delivery_date"))}
    staged = stage_rows(stream, "stg_orders", None)
    m = measure_columns(t["purchased"], t["approved"], t["carrier"], t["delivered"], t["estimated"])
    rows = staged.select(t["purchased"].cast("date").alias("purchase_date"),
                         t["delivered"].isNotNull().alias("delivered"),
                         m["is_late_delivery_flag"].alias("late"))
    return (rows.where(F.col("purchase_date").isNotNull()).groupBy("purchase_date")
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("delivered")).alias("delivered_orders"),
                 F.count_if(F.col("late")).alias("late_orders")))


def count_orders_continuously(stream: DataFrame, table_root: str, table: str, checkpoint_dir: str,
                              available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` under ``table_root`` equal to the per-day counts so far."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        store.replace_table(batch, table_root, table)

    w = (daily_order_counts(stream).writeStream.outputMode("complete")
         .option("checkpointLocation", checkpoint_dir).foreachBatch(publish))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()
