"""Batch-by-batch upserts of the fact and the customer dimension.

Both tables are kept in parts (``sources.store.replace_parts``): the fact per
purchase month, the customer dimension per hash bucket of customer_id.  A
merge reads and rewrites only the parts its batch touches, then publishes a new
part manifest in one step; nothing is deleted, and readers see the table before
or after the merge.  A replayed batch gives the same tables.  Surrogate
keys of existing rows never change; new rows get keys above the current
maximum, dense among themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.functions.parse import to_timestamp
from ordermart.functions.text import lengthen, shorten
from ordermart.operators.concurrent import run_all
from ordermart.operators.rows import assign_keys, conform, keep_last, materialize, store_small
from ordermart.plans.dimensions import located_customers
from ordermart.plans.fact import fact_rows
from ordermart.schemas import DIM_CUSTOMER, FACT, ORD
from ordermart.sources import paths, store
from ordermart.sources.feeds import load_ts_literal

BUCKET = "id_bucket"
BUCKETS = 64  # stored tables depend on it
MONTH = "purchase_month"


def _bucket(df: DataFrame, id_col: str) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(id_col), F.lit(BUCKETS)).cast("int"))


def _values(df: DataFrame, column: str) -> set:
    """The distinct values of a column that has few."""
    return {r[0] for r in df.select(column).distinct().collect()}


def _number(rows: DataFrame, key: str, order_by: list[str], last: int, key_type: str) -> tuple[DataFrame, int]:
    """``rows`` with ``key`` counting on from ``last``, and the last key given."""
    keyed = assign_keys(rows, key, order_by, key_type=key_type)
    keyed = keyed.withColumn(key, (F.col(key) + F.lit(last)).cast(key_type))
    return keyed, keyed.agg(F.coalesce(F.max(key), F.lit(last))).first()[0]


def _append_seen(spark: SparkSession, path: str, batch: DataFrame, buckets: set) -> DataFrame:
    """Append ``batch`` to a log of seen feed rows and return the log's rows in
    ``buckets``, the hash buckets of the batch's order ids.

    Rows whose ``_ord`` is already logged are skipped, so a replayed batch adds
    nothing.  As a rule there are none, so they are looked up by ``_ord`` alone and
    the batch's whole rows stay where they are until they are written.  The log is
    kept in those buckets, and no other one is read.
    """
    batch = _bucket(batch, "order_id")

    def seen() -> DataFrame:
        return spark.read.schema(batch.schema).parquet(path).where(F.col(BUCKET).isin(buckets))
    new = batch
    if paths.exists(spark, paths.join(path, "_SUCCESS")):
        known = store_small(batch.select(ORD).join(seen().select(ORD), ORD, "left_semi"))
        new = batch.join(known, ORD, "left_anti").select(batch.columns)
    ids = [c for c in batch.columns if c.endswith("_id")]
    (lengthen(shorten(new, *ids).hint("rebalance", BUCKET), *ids)
     .write.mode("append").partitionBy(BUCKET).option("compression", store.CODEC).parquet(path))
    return seen().drop(BUCKET)


def _month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH, (F.col("purchase_date_key") / 100).cast("int"))


def read_merged_fact(spark: SparkSession, root: str) -> DataFrame | None:
    """The merged fact (kept per purchase month), or None before the first merge."""
    return store.read_parts(spark, root, "fact_order_delivery", MONTH, FACT)


def merge_fact_batch(spark: SparkSession, root: str, orders_batch: DataFrame, items_batch: DataFrame,
                     dim_date: DataFrame, dim_customer: DataFrame, dim_seller: DataFrame,
                     load_ts: dt.datetime) -> DataFrame:
    """Merge one batch of staged order rows and order lines into the fact.

    Orders touched by the batch (a new or changed order row, or new lines) are
    rebuilt from their rows seen so far; of an order's own rows, the last by
    feed position counts.  The seen rows are kept in hash buckets of order_id
    and the fact per purchase month.  A merge reads the buckets of its order
    ids and the months in which those orders were ever placed, writes new files
    for the months that hold them, and publishes a new month manifest in one
    step, so readers see the previous fact or the merged one, never a mix.
    Nothing is deleted.  Returns the merged fact.
    """
    table = "fact_order_delivery"
    touched = materialize(_bucket(orders_batch.select("order_id").unionByName(items_batch.select("order_id"))
                                  .where(F.col("order_id").isNotNull()).distinct(), "order_id"))
    buckets, ids = _values(touched, BUCKET), shorten(touched.select("order_id"), "order_id")
    seen_orders, seen_items = run_all(
        [lambda log=log, batch=batch: _append_seen(spark, paths.join(root, log),
                                                   batch.where(F.col("order_id").isNotNull()), buckets)
         for log, batch in (("seen_orders", orders_batch), ("seen_items", items_batch))])
    orders = shorten(seen_orders, "order_id", "customer_id").join(ids, "order_id", "left_semi")
    items = shorten(seen_items, "order_id", "seller_id").join(ids, "order_id", "left_semi")
    rebuilt = fact_rows(keep_last(orders, ["order_id"], ORD), items, dim_date, load_ts, dim_customer, dim_seller)

    # Purchases outside the calendar have no month in the fact.
    placed = to_timestamp(F.col("order_purchase_timestamp"))
    months = _values(orders.select((F.year(placed) * 100 + F.month(placed)).alias(MONTH)), MONTH) | {None}
    prev = store.read_parts(spark, root, table, MONTH, FACT, months)
    if prev is None:
        prev = spark.createDataFrame([], FACT)
    # Few orders change once they are in the fact, so its other rows needn't be shuffled.
    old = shorten(prev.select("order_id", "order_delivery_key", "purchase_date_key"), "order_id")
    old = store_small(lengthen(_month(old).join(ids, "order_id", "left_semi"), "order_id")
                      .select("order_id", "order_delivery_key", MONTH))
    rebuilt = materialize(_month(rebuilt.join(old.drop(MONTH), "order_id", "left")))
    fresh, last = _number(rebuilt.where(F.col("order_delivery_key").isNull()).drop("order_delivery_key"),
                          "order_delivery_key", ["order_id"], store.last_key(spark, root, table), "bigint")
    replaced = _values(old, MONTH) | _values(rebuilt, MONTH)
    kept = _month(prev).where(F.col(MONTH).isin(replaced - {None}) | (F.col(MONTH).isNull() & F.lit(None in replaced)))
    out = (conform(fresh, FACT)
           .unionByName(conform(rebuilt.where(F.col("order_delivery_key").isNotNull()), FACT))
           .unionByName(kept.join(old, "order_id", "left_anti").select(FACT.fieldNames())))
    store.replace_parts(_month(out), root, table, MONTH, replaced, last)
    return read_merged_fact(spark, root)


_STATE = T.StructType(DIM_CUSTOMER.fields + [T.StructField(ORD, T.LongType())])


def read_merged_customers(spark: SparkSession, root: str) -> DataFrame | None:
    """The merged customer dimension, or None before the first merge."""
    state = store.read_parts(spark, root, "dim_customer", BUCKET, _STATE)
    return None if state is None else state.select(*DIM_CUSTOMER.fieldNames())


def _on_id(rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
    """Join on customer_id, where NULL is an id like any other."""
    others = others.withColumnRenamed("customer_id", "_id")
    return rows.join(others, F.col("customer_id").eqNullSafe(F.col("_id")), how).drop("_id")


def merge_dim_customer_batch(spark: SparkSession, root: str, customers_batch: DataFrame,
                             geo_map: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Merge one batch of staged customer records into the customer dimension.

    An id takes the values of its latest record by feed position seen so far;
    it keeps its key and its first load time.  The dimension is kept in hash
    buckets of customer_id, and only the buckets holding the batch's ids are
    read and rewritten.  Returns the merged dimension.
    """
    latest = keep_last(customers_batch.drop("_load_timestamp"), ["customer_id"], ORD)
    located = materialize(_on_id(located_customers(latest, geo_map, load_ts), latest.select("customer_id", ORD), "inner"))
    touched = _values(_bucket(located, "customer_id"), BUCKET)
    prev = store.read_parts(spark, root, "dim_customer", BUCKET, _STATE, touched)
    if prev is None:
        prev = spark.createDataFrame([], _STATE)
    old = prev.select("customer_id", "customer_key", F.col(ORD).alias("_old_ord"),
                      F.col("effective_start_date").alias("_old_start"))
    # A batch row older than the stored version loses.
    merged = materialize(
        _on_id(located, old, "left").where(F.col("_old_ord").isNull() | (F.col(ORD) > F.col("_old_ord")))
        .withColumn("effective_start_date", F.coalesce("_old_start", "effective_start_date")))
    fresh, last = _number(merged.where(F.col("customer_key").isNull()).drop("customer_key"), "customer_key",
                          ["customer_id"], store.last_key(spark, root, "dim_customer"), "int")
    out = (conform(fresh, _STATE)
           .unionByName(conform(merged.where(F.col("customer_key").isNotNull()), _STATE))
           .unionByName(_on_id(prev, merged.select("customer_id"), "left_anti")))
    store.replace_parts(_bucket(out, "customer_id"), root, "dim_customer", BUCKET, touched, last)
    return read_merged_customers(spark, root)


HISTORY = "dim_customer_history"
TRACKED = ("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")


def read_customer_history(spark: SparkSession, root: str) -> DataFrame | None:
    """Every version of every customer, or None before the first load."""
    return store.read_parts(spark, root, HISTORY, BUCKET, DIM_CUSTOMER)


def merge_customer_history(spark: SparkSession, root: str, customers_load: DataFrame, geo_map: DataFrame,
                           load_ts: dt.datetime) -> DataFrame:
    """Apply one load of staged customer records to the customer history.

    An id's last record in the load opens a new version, valid from ``load_ts``,
    if the id is new or one of its ``TRACKED`` values differs from its current
    version, which ends at that time.  All else stays as it is, surrogate keys
    included, so a load applied twice adds nothing.  Only the hash buckets that
    hold changed ids are rewritten.  Loads must come in the order of their times.
    """
    opened = located_customers(customers_load, geo_map, load_ts)
    prev = store.read_parts(spark, root, HISTORY, BUCKET, DIM_CUSTOMER,
                            _values(_bucket(customers_load, "customer_id"), BUCKET))
    if prev is None:
        prev = spark.createDataFrame([], DIM_CUSTOMER)
    current = prev.where("is_current").select("customer_id", F.struct(*TRACKED).alias("_known"))
    opened = _on_id(opened, current, "left").where(~F.struct(*TRACKED).eqNullSafe(F.col("_known"))).drop("_known")
    opened, last = _number(opened, "customer_key", ["customer_id"], store.last_key(spark, root, HISTORY), "int")
    touched = _values(_bucket(opened, "customer_id"), BUCKET)
    ended = F.col("is_current") & F.col("_changed").isNotNull()
    kept = _on_id(_bucket(prev, "customer_id").where(F.col(BUCKET).isin(touched)),
                  opened.select("customer_id", F.lit(True).alias("_changed")), "left")
    out = opened.select(*DIM_CUSTOMER.fieldNames()).unionByName(kept.withColumns({
        "effective_end_date": F.when(ended, load_ts_literal(load_ts)).otherwise(F.col("effective_end_date")),
        "is_current": F.col("is_current") & ~ended}).select(*DIM_CUSTOMER.fieldNames()))
    store.replace_parts(_bucket(out, "customer_id"), root, HISTORY, BUCKET, touched, last)
    return read_customer_history(spark, root)
