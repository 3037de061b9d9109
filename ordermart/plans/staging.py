"""Stage the raw feeds: one narrow read-clean-write job per feed, no shuffle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ordermart.operators.concurrent import run_all
from ordermart.schemas import FEEDS
from ordermart.sources import paths, store
from ordermart.sources.csv import read_raw_csv
from ordermart.sources.feeds import DEFAULT_LOAD_TS, enforce_lengths, read_feed, stage_rows

STATUS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def read_source(spark: SparkSession, source_dir: str, feed: str, load_ts: dt.datetime) -> DataFrame | None:
    """The staging rows of a feed delivered as ``<feed>.parquet`` or as headered
    ``<feed>.csv`` (a file, or a folder of files); None if there is neither."""
    df = read_feed(spark, source_dir, feed)
    if df is not None:
        return stage_rows(df, FEEDS[feed], load_ts)
    csv = paths.join(source_dir, f"{feed}.csv")
    return read_raw_csv(spark, [csv], FEEDS[feed], load_ts, multi_line=True) if paths.exists(spark, csv) else None


def stage_feed(spark: SparkSession, source_dir: str, feed: str, staging_root: str,
               load_ts: dt.datetime, version_prefix: str = "v") -> tuple[str, str, int | None, str]:
    """Load one feed into its staging table.

    Returns (table, status, rows written, message).  A missing source is
    'skipped'; an unreadable one, an unknown column or an over-long value is
    'failed'.  In both
    cases the table keeps its previously published content.
    """
    table = FEEDS[feed]
    try:
        staged = read_source(spark, source_dir, feed, load_ts)
        if staged is None:
            return table, "skipped", None, "source absent"
        rows = enforce_lengths(staged, table)
        version = store.write_version(rows, staging_root, table, store.new_version_id(version_prefix))
        count = store.read_version(spark, staging_root, table, version).count()
        store.publish(spark, staging_root, table, version)
        return table, "loaded", count, ""
    except Exception as e:  # one bad feed must not stop the others
        return table, "failed", None, f"{type(e).__name__}: {str(e)[:300]}"


def stage_raw_files(spark: SparkSession, source_dir: str, staging_root: str,
                    load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Load every feed, the five loads running as concurrent jobs; one status
    row per staging table."""
    results = run_all([lambda f=f: stage_feed(spark, source_dir, f, staging_root, load_ts) for f in FEEDS])
    rows = [r[:3] for r in results]
    return spark.createDataFrame(rows, STATUS_SCHEMA)


class PublishedStaging:
    """The published staging tables of a staging root, in the shape the table
    jobs expect (``.orders``, ``.items`` and so on)."""

    def __init__(self, spark: SparkSession, staging_root: str):
        self.spark = spark
        self.root = staging_root

    def table(self, name: str) -> DataFrame:
        df = store.read_table(self.spark, self.root, name)
        if df is None:
            raise FileNotFoundError(f"staging table {name} was never loaded")
        return df

    orders = property(lambda self: self.table("stg_orders"))
    items = property(lambda self: self.table("stg_order_items"))
    customers = property(lambda self: self.table("stg_customers"))
    sellers = property(lambda self: self.table("stg_sellers"))
    geolocation = property(lambda self: self.table("stg_geolocation"))
