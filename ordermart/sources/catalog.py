"""Create the staging and warehouse layers and their empty, typed tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ordermart.schemas import FEEDS, LOAD_TS, ORD, STAGING, WAREHOUSE, WAREHOUSE_SCHEMAS
from ordermart.sources import paths
from ordermart.sources.feeds import feed_path

LISTING_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
])


def staging_schema_from_feed(spark: SparkSession, source_dir: str, feed: str) -> T.StructType:
    """The feed's columns except ``_ord`` as text, in feed order, then ``_ord``
    and the load time.  Only the file footer is read."""
    cols = [c for c in spark.read.parquet(feed_path(source_dir, feed)).columns if c not in (ORD, LOAD_TS)]
    return T.StructType([T.StructField(c, T.StringType()) for c in cols]
                        + [T.StructField(ORD, T.LongType()), T.StructField(LOAD_TS, T.TimestampNTZType())])


def name_tables(spark: SparkSession, layer: str, locations: dict[str, str]) -> None:
    """Let the catalog's ``layer``.<table> read the Parquet folder given for each
    table.  A table that exists is pointed to its new folder in one step."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    for table, location in locations.items():
        name = f"{layer}.{table}"
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
        else:
            spark.catalog.createTable(name, path=location, source="parquet",
                                      schema=spark.read.parquet(location).schema)


def create_warehouse_tables(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Create the layers (catalog databases) when absent and (re)create the nine
    tables empty, each at a new location under ``root``.  Returns one row per
    table column with its 1-based position and Spark type."""
    schemas: dict[str, T.StructType] = {}
    for feed, table in FEEDS.items():
        schemas[f"{STAGING}.{table}"] = staging_schema_from_feed(spark, source_dir, feed)
    for table, schema in WAREHOUSE_SCHEMAS.items():
        schemas[f"{WAREHOUSE}.{table}"] = schema
    for layer in (STAGING, WAREHOUSE):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{paths.join(root, layer + '.db')}'")
    listing = []
    for name, schema in schemas.items():
        layer, table = name.split(".")
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        location = paths.join(root, layer, table, f"t-{uuid.uuid4().hex[:12]}")
        spark.catalog.createTable(name, path=location, source="parquet", schema=schema)
        for i, f in enumerate(spark.table(name).schema.fields, start=1):
            listing.append((table, i, f.name, f.dataType.simpleString()))
    return spark.createDataFrame(listing, LISTING_SCHEMA)
