"""Orders and their lines, joined while both feeds stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.functions.parse import to_number, to_timestamp
from ordermart.functions.text import null_if_token
from ordermart.schemas import ORD

ARRIVED = "arrived"
#: Rows that wait for their counterpart are kept on disk, in bounded memory, not on the executors' heaps.
WAITING_ROWS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def with_arrival(stream: DataFrame) -> DataFrame:
    """A file stream with ``arrived``, the time at which each row's file was written."""
    return stream.select("*", F.col("_metadata.file_modification_time").alias(ARRIVED))


def _orders(feed: DataFrame, *more: str) -> DataFrame:
    return feed.select(F.col(ORD).alias("order_ord"), null_if_token(F.col("order_id")).alias("ordered_id"),
                       null_if_token(F.col("customer_id")).alias("customer_id"),
                       to_timestamp(F.col("order_purchase_timestamp")).alias("purchased_at"), *more)


def _lines(feed: DataFrame, *more: str) -> DataFrame:
    return feed.select(F.col(ORD).alias("line_ord"), null_if_token(F.col("order_id")).alias("sold_id"),
                       null_if_token(F.col("product_id")).alias("product_id"), null_if_token(F.col("seller_id")).alias("seller_id"),
                       to_number(F.col("price")).alias("price_amount"), *more)


def _outcomes(joined: DataFrame) -> DataFrame:
    outcome = (F.when(F.col("line_ord").isNull(), "no_lines").when(F.col("order_ord").isNull(), "no_order").otherwise("matched"))
    return joined.select("order_ord", "line_ord", outcome.alias("outcome"), F.coalesce("ordered_id", "sold_id").alias("order_id"),
                         "customer_id", "purchased_at", "product_id", "seller_id", "price_amount")


def sold_lines_stream(orders: DataFrame, lines: DataFrame, wait: str = "30 days") -> DataFrame:
    """Orders and lines with equal order_id, outcome 'matched', as soon as both are
    there; and rows whose counterpart didn't arrive within ``wait``, 'no_lines' or 'no_order'.

    Both streams are raw feeds with ``arrived``.  Spark keeps a row for as long as
    its counterpart may come.  A row without order_id meets nothing.
    """
    left = _orders(orders.withWatermark(ARRIVED, "0 seconds"), F.col(ARRIVED).alias("order_arrived"))
    right = _lines(lines.withWatermark(ARRIVED, "0 seconds"), F.col(ARRIVED).alias("line_arrived"),
                   F.isnull(null_if_token(F.col("order_id"))).alias("nameless"))
    span = F.expr(f"INTERVAL {wait}")
    meet = ((F.col("ordered_id") == F.col("sold_id")) & (F.col("nameless") == F.isnull("ordered_id"))
            & F.col("line_arrived").between(F.col("order_arrived") - span, F.col("order_arrived") + span))
    return _outcomes(left.join(right, meet, "full_outer"))


def join_lines_continuously(orders: DataFrame, lines: DataFrame, sink_dir: str, checkpoint_dir: str, wait: str = "30 days",
                            available_now: bool = True) -> StreamingQuery:
    """Append the rows of ``sold_lines_stream`` to ``sink_dir`` (Parquet) exactly once."""
    conf = orders.sparkSession.conf
    w = (sold_lines_stream(orders, lines, wait).writeStream.format("parquet").outputMode("append")
         .option("path", sink_dir).option("checkpointLocation", checkpoint_dir))
    before = {k: conf.get(k, None) for k in WAITING_ROWS}
    try:  # a stream takes its settings when it starts
        for k, v in WAITING_ROWS.items():
            conf.set(k, v)
        return (w.trigger(availableNow=True) if available_now else w).start()
    finally:
        for k, v in before.items():
            conf.unset(k) if v is None else conf.set(k, v)


def still_waiting(orders: DataFrame, lines: DataFrame, given_out: DataFrame) -> DataFrame:
    """The rows of the whole feeds that the stream hasn't given out yet.  Once both
    feeds have ended, these are the remaining orders without lines and lines without an order."""
    left = _orders(orders).join(given_out.select("order_ord"), "order_ord", "left_anti")
    right = _lines(lines).join(given_out.select("line_ord"), "line_ord", "left_anti")
    return _outcomes(left.unionByName(right, allowMissingColumns=True))
