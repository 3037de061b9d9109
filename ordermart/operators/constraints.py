"""Load-time constraints as table operators.

A Parquet table accepts NULL in a required column and has no CHECK, unique or
foreign-key clauses, so each rule is an aggregate that counts violations.  The
loader refuses to publish while any count is non-zero.  Each operator runs as
one aggregate per table (or one anti join per reference), never row by row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.text import lengthen, shorten
from ordermart.operators.concurrent import run_all
from ordermart.operators.rows import store_small
from ordermart.schemas import (
    CALENDAR_RANGES,
    FACT_DECIMALS,
    FOREIGN_KEYS,
    STAGING_COLUMNS,
    UNIQUE_KEYS,
    WAREHOUSE_TEXT_LIMITS,
    required_columns,
)
from ordermart.sources.feeds import too_long

DECIMAL_LIMIT = 10 ** 8  # magnitude that no longer fits decimal(10,2)


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols) if cols else F.lit(False)



def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, null_count) for every required column."""
    frames = []
    for name, df in tables.items():
        cols = required_columns(name)
        agg = df.agg(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                        F.count_if(F.col(c).isNull()).cast("bigint").alias("null_count"))
                               for c in cols]).alias("a"))
        frames.append(agg.select(F.lit(name).alias("table_name"), F.inline("a")))
    return reduce(DataFrame.unionByName, frames)


def _key_filter(keys: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def duplicate_keys(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Key values held by more than one row (rows with a NULL key part excluded)."""
    texts = [c for c, t in df.select(*keys).dtypes if t == "string"]
    found = (shorten(df.where(_key_filter(keys)), *texts).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
             .where(F.col("_rows") > 1))
    return lengthen(found, *texts)


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_columns, duplicate_rows): participating rows whose key
    value occurs more than once (a pair counts 2)."""
    frames = []
    for name, keys in UNIQUE_KEYS:
        if name not in tables:
            continue
        d = duplicate_keys(tables[name], keys).agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint")
                                                   .alias("duplicate_rows"))
        frames.append(d.select(F.lit(name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                               "duplicate_rows"))
    return reduce(DataFrame.unionByName, frames)


def _ref_keys(tables: dict[str, DataFrame], ref: str, key: str, as_name: str) -> DataFrame:
    keys = tables[ref].select(F.col(key).alias(as_name)).where(F.col(as_name).isNotNull()).distinct()
    return keys


def fk_violations(fact: DataFrame, tables: dict[str, DataFrame], column: str, ref: str, key: str,
                  allow_unknown: bool) -> DataFrame:
    """Fact rows whose ``column`` is set but matches no ``ref.key``; −1 passes
    only with ``allow_unknown``."""
    rows = fact.where(F.col(column).isNotNull())
    if allow_unknown:
        rows = rows.where(F.col(column) != -1)
    keys = _ref_keys(tables, ref, key, column)
    if ref == "dim_date":
        return rows.join(F.broadcast(keys), column, "left_anti")  # one row per calendar day
    return rows.join(keys, column, "left_anti")


def check_foreign_key(tables: dict[str, DataFrame], allow_unknown: bool = False) -> DataFrame:
    """(column_name, ref_table, violations) for the fact's seven references."""
    fact = tables["fact_order_delivery"]
    frames = []
    for column, ref, key in FOREIGN_KEYS:
        # Counted per key first, so a key that many rows share is one row of the join.
        counted = fact.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        v = fk_violations(counted, tables, column, ref, key, allow_unknown)
        frames.append(v.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")).select(
            F.lit(column).alias("column_name"), F.lit(ref).alias("ref_table"), "violations"))
    return reduce(DataFrame.unionByName, frames)


def range_violation(column: str, low: int, high: int) -> Column:
    c = F.col(column)
    return c.isNotNull() & ~c.between(low, high)


def check_range(dim_date: DataFrame) -> DataFrame:
    """(column_name, low, high, violations) for the calendar's part ranges."""
    agg = dim_date.agg(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(lo).cast("int").alias("low"),
                 F.lit(hi).cast("int").alias("high"),
                 F.count_if(range_violation(c, lo, hi)).cast("bigint").alias("violations"))
        for c, lo, hi in CALENDAR_RANGES]).alias("a"))
    return agg.select(F.inline("a"))


def decimal_overflow(column: str) -> Column:
    return F.abs(F.col(column)) >= F.lit(DECIMAL_LIMIT)


def _fits_frame(name: str, df: DataFrame, limits: dict[str, int], decimals: list[str]) -> DataFrame:
    parts = [F.struct(F.lit(c).alias("column_name"), F.lit(n).cast("int").alias("max_length"),
                      F.count_if(too_long(F.col(c), n)).cast("bigint").alias("too_long"))
             for c, n in limits.items() if c in df.columns]
    parts += [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("int").alias("max_length"),
                       F.count_if(decimal_overflow(c)).cast("bigint").alias("too_long"))
              for c in decimals if c in df.columns]
    return df.agg(F.array(*parts).alias("a")).select(F.lit(name).alias("table_name"), F.inline("a"))


def check_fits(staging: dict[str, DataFrame], warehouse: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, max_length, too_long) for every limited column
    of the staging and warehouse tables; one aggregate per table."""
    frames = [_fits_frame(n, df, STAGING_COLUMNS[n], []) for n, df in staging.items()]
    frames += [_fits_frame(n, df, WAREHOUSE_TEXT_LIMITS[n],
                           FACT_DECIMALS if n == "fact_order_delivery" else [])
               for n, df in warehouse.items()]
    return reduce(DataFrame.unionByName, frames)


def violating_rows(name: str, tables: dict[str, DataFrame], allow_unknown: bool = False) -> DataFrame:
    """The rows of warehouse table ``name`` that break at least one rule.

    What a row shows by itself becomes one flag.  Repeated and dangling keys are
    found among the keys alone and stored; there are few or none as a rule, so
    the table's rows are read where they are instead of being shuffled for each rule.
    """
    df = tables[name]
    flags: list[Column] = [F.col(c).isNull() for c in required_columns(name)]
    flags += [too_long(F.col(c), n) for c, n in WAREHOUSE_TEXT_LIMITS[name].items()]
    bad_keys = [(keys, duplicate_keys(df, keys).select(*keys)) for t, keys in UNIQUE_KEYS if t == name]
    if name == "dim_date":
        flags += [range_violation(c, lo, hi) for c, lo, hi in CALENDAR_RANGES]
    out = df
    if name == "fact_order_delivery":
        flags += [decimal_overflow(c) for c in FACT_DECIMALS]
        for column, ref, key in FOREIGN_KEYS:
            if ref == "dim_date":
                known = _ref_keys(tables, ref, key, column).withColumn(f"_{column}", F.lit(True))
                out = out.join(F.broadcast(known), column, "left")  # one row per calendar day
                flags.append(F.col(column).isNotNull() & F.col(f"_{column}").isNull()
                             & (F.lit(not allow_unknown) | (F.col(column) != -1)))
            else:
                used = df.select(column).distinct()
                bad_keys.append(((column,), fk_violations(used, tables, column, ref, key, allow_unknown)))
    out = out.select(*df.columns, _any([F.coalesce(f, F.lit(False)) for f in flags]).alias("_bad"))
    stored = run_all([lambda values=values: store_small(values) for _, values in bad_keys])
    for i, ((keys, _), values) in enumerate(zip(bad_keys, stored)):
        out = out.join(values.withColumn(f"_bad{i}", F.lit(True)), list(keys), "left")
    return out.where(_any([F.col("_bad"), *[F.col(f"_bad{i}").isNotNull() for i in range(len(stored))]])).select(*df.columns)
