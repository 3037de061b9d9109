"""Raw feeds: one Parquet table per source extract, every business column text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.text import null_if_token
from ordermart.schemas import FEEDS, LOAD_TS, ORD, STAGING_COLUMNS
from ordermart.sources import paths

FILE_POSITION_BITS = 42  # of _ord, for a row's place in its file; the bits above number the files
DEFAULT_LOAD_TS = dt.datetime(2024, 1, 1, 0, 0, 0)


class FeedError(ValueError):
    """A feed does not match its staging table (for instance, an unknown column)."""


def feed_path(source_dir: str, feed: str) -> str:
    return paths.join(source_dir, f"{feed}.parquet")


def with_positions(df: DataFrame, row_in_file: Column, files: list[str]) -> DataFrame:
    """Add ``_ord`` to rows just read from ``files`` (as ``inputFiles`` names
    them): rows follow their place in the file, and files the order given."""
    ranks = df.sparkSession.createDataFrame(list(enumerate(files)), "_file_rank long, _file string")
    placed = df.select("*", F.input_file_name().alias("_file"), row_in_file.alias("_row"))
    return placed.join(F.broadcast(ranks), "_file").select(  # one row per file
        *df.columns, (F.shiftleft("_file_rank", FILE_POSITION_BITS) + F.col("_row")).alias(ORD))


def read_feed(spark: SparkSession, source_dir: str, feed: str) -> DataFrame | None:
    """The raw feed as stored, or None when its file is absent.  If it has no
    ``_ord``, rows are numbered by their place in the files."""
    p = feed_path(source_dir, feed)
    if not paths.exists(spark, p):
        return None
    df = spark.read.parquet(p)
    return df if ORD in df.columns else with_positions(df, F.col("_metadata.row_index"), sorted(df.inputFiles()))


def load_ts_literal(load_ts: dt.datetime) -> Column:
    return F.lit(load_ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def stage_rows(df: DataFrame, table: str, load_ts: dt.datetime | None) -> DataFrame:
    """Bind a feed to its staging table by column name.

    A missing column is NULL and an unknown one raises ``FeedError``.  Values
    equal to a missing-value token become NULL; all others are kept byte for
    byte.  ``_ord`` is kept and every row gets the same load time.
    """
    expected = STAGING_COLUMNS[table]
    unknown = [c for c in df.columns if c not in expected and c not in (ORD, LOAD_TS)]
    if unknown:
        raise FeedError(f"{table}: unknown columns {unknown}")
    present = set(df.columns)
    cols = [
        (null_if_token(F.col(c).cast("string")) if c in present else F.lit(None).cast("string")).alias(c)
        for c in expected
    ]
    cols.append((F.col(ORD) if ORD in present else F.lit(None)).cast("bigint").alias(ORD))
    ts = load_ts_literal(load_ts) if load_ts is not None else F.lit(None).cast("timestamp_ntz")
    cols.append(ts.alias(LOAD_TS))
    return df.select(*cols)


def too_long(c: Column, limit: int) -> Column:
    """Longer than ``limit`` characters, trailing spaces beyond the limit allowed."""
    return F.length(F.rtrim(c)) > limit


def enforce_lengths(df: DataFrame, table: str) -> DataFrame:
    """Fail the job on the first value that exceeds its column's length limit.

    The test runs inside the write itself, so a table is scanned once.
    """
    limits = STAGING_COLUMNS[table]
    cols = []
    for c in df.columns:
        if c in limits:
            msg = F.lit(f"{table}.{c} longer than {limits[c]} characters")
            cols.append(F.when(too_long(F.col(c), limits[c]), F.raise_error(msg).cast("string"))
                        .otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def reference_feed(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    """A feed that has no staging table, read like the others: missing-value
    tokens in its text columns become NULL."""
    df = read_feed(spark, source_dir, feed)
    if df is None:
        raise FileNotFoundError(feed_path(source_dir, feed))
    return df.select(*[null_if_token(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])


def staged(spark: SparkSession, source_dir: str, feed: str,
           load_ts: dt.datetime | None = DEFAULT_LOAD_TS) -> DataFrame:
    """A feed as its staging table holds it, computed lazily from the raw file."""
    df = read_feed(spark, source_dir, feed)
    if df is None:
        raise FileNotFoundError(feed_path(source_dir, feed))
    return stage_rows(df, FEEDS[feed], load_ts)


class Staged:
    """The five staged feeds of one source folder, built lazily on first use."""

    def __init__(self, spark: SparkSession, source_dir: str,
                 load_ts: dt.datetime | None = DEFAULT_LOAD_TS):
        self.spark = spark
        self.source_dir = source_dir
        self.load_ts = load_ts
        self._cache: dict[str, DataFrame] = {}

    def _get(self, feed: str) -> DataFrame:
        if feed not in self._cache:
            self._cache[feed] = staged(self.spark, self.source_dir, feed, self.load_ts)
        return self._cache[feed]

    @property
    def orders(self) -> DataFrame:
        return self._get("raw_orders")

    @property
    def items(self) -> DataFrame:
        return self._get("raw_order_items")

    @property
    def customers(self) -> DataFrame:
        return self._get("raw_customers")

    @property
    def sellers(self) -> DataFrame:
        return self._get("raw_sellers")

    @property
    def geolocation(self) -> DataFrame:
        return self._get("raw_geolocation")

    def table(self, staging_table: str) -> DataFrame:
        feed = {v: k for k, v in FEEDS.items()}[staging_table]
        return self._get(feed)
