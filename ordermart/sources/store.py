"""Versioned table folders with an atomic publish step.

A table lives in ``<root>/<table>/``.  Every write goes to a new version folder
below ``_versions/``; a version becomes the table's content only when a marker
naming it is created in ``_published/``.  Readers take the newest marker, so
they see the previous content or the new one, never a partial write and never
an empty table in between.  Old versions are left in place for the owner's
retention policy; nothing here deletes data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.sources import paths

VERSIONS = "_versions"
PUBLISHED = "_published"
CODEC = "zstd"  # ids are random text, which snappy leaves at full length


def version_path(root: str, table: str, version: str) -> str:
    return paths.join(root, table, VERSIONS, version)


def new_version_id(prefix: str = "v") -> str:
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def write_version(df: DataFrame, root: str, table: str, version: str | None = None) -> str:
    """Write ``df`` as a new, unpublished version; returns the version id."""
    version = version or new_version_id()
    df.write.mode("errorifexists").option("compression", CODEC).parquet(version_path(root, table, version))
    return version


def is_complete(spark: SparkSession, root: str, table: str, version: str) -> bool:
    return paths.exists(spark, paths.join(version_path(root, table, version), "_SUCCESS"))


def version_prefix(version: str) -> str:
    """The prefix that ``new_version_id`` was given, such as a run's id."""
    return version.rpartition("-")[0]


def completed_versions(spark: SparkSession, root: str, table: str, prefix: str) -> list[str]:
    """Fully written versions made with exactly ``prefix``."""
    names = paths.list_names(spark, paths.join(root, table, VERSIONS))
    return [n for n in names if version_prefix(n) == prefix and is_complete(spark, root, table, n)]


def published_version(spark: SparkSession, root: str, table: str) -> str | None:
    markers = paths.list_names(spark, paths.join(root, table, PUBLISHED))
    if not markers:
        return None
    return markers[-1].split("--", 1)[1]


def publish(spark: SparkSession, root: str, table: str, version: str) -> None:
    """Make ``version`` the table's content with one file creation."""
    if not is_complete(spark, root, table, version):
        raise RuntimeError(f"version {version} of {table} is not completely written")
    markers = paths.list_names(spark, paths.join(root, table, PUBLISHED))
    seq = int(markers[-1].split("--", 1)[0]) + 1 if markers else 1
    paths.touch(spark, paths.join(root, table, PUBLISHED, f"{seq:012d}--{version}"))


def read_version(spark: SparkSession, root: str, table: str, version: str) -> DataFrame:
    return spark.read.parquet(version_path(root, table, version))


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The published content of a table, or None if it was never published."""
    v = published_version(spark, root, table)
    return None if v is None else read_version(spark, root, table, v)


def replace_table(df: DataFrame, root: str, table: str) -> str:
    """Replace a table's whole content with ``df``: write, then publish."""
    v = write_version(df, root, table)
    publish(df.sparkSession, root, table, v)
    return v


# Tables kept in parts (by month, by hash bucket), rewritten part by part.

NULL_PART = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a NULL partition value


def _part_path(root: str, table: str, batch: str, column: str, value) -> str:
    return paths.join(root, table, "_parts", batch, f"{column}={NULL_PART if value is None else value}")


def read_parts(spark: SparkSession, root: str, table: str, column: str, schema,
               parts: set | None = None) -> DataFrame | None:
    """A table kept in parts: for each part, the files of the write that last
    replaced it, as listed by the published manifest (one row per part).  With
    ``parts``, only those are opened.  The part column itself is not returned;
    derive it from the data."""
    manifest = read_table(spark, root, f"{table}_manifest")
    if manifest is None:
        return None
    locations = [_part_path(root, table, r["batch"], column, r["part"]) for r in manifest.collect()
                 if r["batch"] and (parts is None or r["part"] in parts)]
    if not locations:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*locations)


def last_key(spark: SparkSession, root: str, table: str) -> int:
    """The largest surrogate key given so far in a table kept in parts; 0 before the first."""
    manifest = read_table(spark, root, f"{table}_manifest")
    return 0 if manifest is None else manifest.agg(F.max("last_key")).first()[0] or 0


def replace_parts(df: DataFrame, root: str, table: str, column: str, replaced: set, last_key: int) -> None:
    """Write ``df`` (which holds the whole new content of every part in
    ``replaced``) as new files, then publish a manifest in which those parts
    point to the new files and all other parts stay as they were.  Parts in
    ``replaced`` that ``df`` leaves empty have no files.  Nothing is deleted, and
    readers see the old table or the new one.  ``last_key`` is the largest
    surrogate key given so far, so that the next write need not look for it."""
    spark = df.sparkSession
    batch = new_version_id("b")
    batch_dir = paths.join(root, table, "_parts", batch)
    # Few files per part; a large part is still written by several tasks.
    df.hint("rebalance", column).write.partitionBy(column).option("compression", CODEC).parquet(batch_dir)
    written = set()
    for name in paths.list_names(spark, batch_dir):
        if name.startswith(f"{column}="):
            v = name.split("=", 1)[1]
            written.add(None if v == NULL_PART else int(v))
    manifest = read_table(spark, root, f"{table}_manifest")
    entries = {} if manifest is None else {r["part"]: r["batch"] for r in manifest.collect()}
    entries |= dict.fromkeys(replaced) | dict.fromkeys(written, batch)
    replace_table(spark.createDataFrame([(p, b, last_key) for p, b in entries.items()],
                                        "part int, batch string, last_key bigint"), root, f"{table}_manifest")
