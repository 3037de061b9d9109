"""Geo map and the customer and seller dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.text import lengthen, long_id, normalize_city, normalize_state, shorten, zip_key
from ordermart.operators.rows import assign_keys, conform, keep_first, keep_last
from ordermart.schemas import DIM_CUSTOMER, DIM_SELLER, ORD
from ordermart.sources.feeds import load_ts_literal


def normalize_geo_text(geo: DataFrame) -> DataFrame:
    """Every geolocation row with its city lower-cased and its state upper-cased,
    both stripped of surrounding Unicode white space; accents kept."""
    return geo.select(
        F.col(ORD),
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        normalize_city(F.col("geolocation_city")).alias("city"),
        normalize_state(F.col("geolocation_state")).alias("state"),
    )


def build_geo_map(geo: DataFrame) -> DataFrame:
    """One normalised city and state per zip prefix (exact text), taken from the
    prefix's first row by feed position."""
    first = keep_first(
        geo.where(F.col("geolocation_zip_code_prefix").isNotNull())
        .select(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
                "geolocation_city", "geolocation_state", ORD),
        ["zip_code_prefix"], ORD)
    return first.select(
        "zip_code_prefix",
        normalize_city(F.col("geolocation_city")).alias("city"),
        normalize_state(F.col("geolocation_state")).alias("state"),
    )


def latest_rows(staged: DataFrame, id_col: str) -> DataFrame:
    """The last row by feed position per id (NULL ids form one group)."""
    cols = [c for c in staged.columns if c != "_load_timestamp"]
    return keep_last(staged.select(*cols), [id_col], ORD)


def _located(staged: DataFrame, geo_map: DataFrame, entity: str, extra: list[str]) -> DataFrame:
    """Latest row per id, located through the geo map.  The id and the columns
    ``extra``, which are ids too, stay short (see ``short_id``)."""
    id_col = f"{entity}_id"
    zip_col = f"{entity}_zip_code_prefix"
    staged = shorten(staged.select(id_col, *extra, zip_key(F.col(zip_col)).alias(zip_col), ORD), id_col, *extra)
    latest = latest_rows(staged, id_col).drop(ORD)
    geo = geo_map.select(F.col("zip_code_prefix").alias(zip_col), "city", "state")
    return latest.join(geo, zip_col, "left").select(
        id_col, *extra, zip_col,
        F.coalesce(F.col("city"), F.lit("Unknown")).alias(f"{entity}_city"),
        F.coalesce(F.col("state"), F.lit("NA")).alias(f"{entity}_state"))


def _current(rows: DataFrame, entity: str, load_ts: dt.datetime) -> DataFrame:
    """``rows`` with the dimension's columns that are alike in all new rows."""
    return rows.select(
        "*",
        F.lit(None).cast("string").alias(f"{entity}_state_name"),
        F.lit(None).cast("string").alias(f"{entity}_region"),
        load_ts_literal(load_ts).alias("effective_start_date"),
        F.lit(None).cast("timestamp_ntz").alias("effective_end_date"),
        F.lit(True).alias("is_current"),
    )


def _build_entity(staged: DataFrame, geo_map: DataFrame, entity: str, extra: list[str],
                  load_ts: dt.datetime, schema) -> DataFrame:
    id_col = f"{entity}_id"
    keyed = assign_keys(_located(staged, geo_map, entity, extra), f"{entity}_key", [long_id(F.col(id_col))])
    return conform(_current(lengthen(keyed, id_col, *extra), entity, load_ts), schema)


def located_customers(customers: DataFrame, geo_map: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Customer dimension rows without their surrogate key (for merges that
    keep keys of their own)."""
    located = _located(customers, geo_map, "customer", ["customer_unique_id"])
    return _current(lengthen(located, "customer_id", "customer_unique_id"), "customer", load_ts)


def build_dim_customer(customers: DataFrame, geo_map: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Latest record per customer id, located through the geo map ('Unknown' and
    'NA' when the prefix is not mapped), keyed 1..N by customer id."""
    return _build_entity(customers, geo_map, "customer", ["customer_unique_id"], load_ts, DIM_CUSTOMER)


def build_dim_seller(sellers: DataFrame, geo_map: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Latest record per seller id, located and keyed like the customers."""
    return _build_entity(sellers, geo_map, "seller", [], load_ts, DIM_SELLER)


def surrogate_keys(staged: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """Dense keys 1..N over the distinct ids in code-point order, NULL first."""
    ids = staged.select(id_col).distinct()
    return assign_keys(ids, key_col, [id_col]).select(id_col, key_col)
