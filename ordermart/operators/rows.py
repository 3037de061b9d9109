"""Order-aware deduplication, dense surrogate keys and repeatable samples.

"First" and "last" always mean by an explicit order column (a feed's ``_ord``),
never by storage order, so results do not depend on file splits or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.sources.paths import fresh_dir, work_dir

_LOCAL_BITS = (1 << 33) - 1  # low bits of monotonically_increasing_id: row number in its partition


def first_non_null(c: str | Column, order: str | Column) -> Column:
    """Aggregate: the value of ``c`` on the earliest row (by ``order``) where it
    is not NULL; NULL when every value is NULL."""
    c = F.col(c) if isinstance(c, str) else c
    order = F.col(order) if isinstance(order, str) else order
    return F.min_by(c, F.when(c.isNotNull(), order))


def _pick(df: DataFrame, keys: Sequence[str], order: str, latest: bool) -> DataFrame:
    rest = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in rest])
    pick = F.max_by(row, F.col(order)) if latest else F.min_by(row, F.col(order))
    return df.groupBy(*keys).agg(pick.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key: the whole row with the smallest ``order``.

    Runs as a hash aggregate with a map-side partial step, so a hot key is
    reduced before the shuffle instead of landing whole in one task.
    """
    return _pick(df, keys, order, latest=False)


def keep_last(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key: the whole row with the largest ``order``."""
    return _pick(df, keys, order, latest=True)


def assign_keys(df: DataFrame, key: str, order_by: Sequence[str | Column], key_type: str = "int",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``key`` = 1..N following ``order_by`` ascending (NULL first).

    No global window: rows are range-partitioned and sorted within each range,
    and the result is checkpointed so the sampled range bounds are fixed.  One
    small job counts the rows of each partition; the running offsets (one
    number per partition, a bound set by the partition count and not by the
    data) become a literal array, and a row's key is its partition's offset
    plus its position inside the partition.  The keys depend only on the data,
    not on partitioning or run count.
    """
    spark = df.sparkSession
    work_dir(spark)  # make sure a shared checkpoint folder is set
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [(F.col(c) if isinstance(c, str) else c).asc_nulls_first() for c in order_by]
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    pos = ranged.select("*", F.spark_partition_id().alias("_part"),
                        F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_BITS)).alias("_pos"))
    sizes = dict(pos.groupBy("_part").agg(F.count(F.lit(1))).collect())
    parts = ranged.rdd.getNumPartitions()
    offsets, total = [], 0
    for p in range(parts):
        offsets.append(total)
        total += int(sizes.get(p, 0))
    # One text literal, which the optimizer turns into an array once: a literal
    # per partition would make a slow plan on a large cluster.
    listed = F.split(F.lit(",".join(map(str, offsets or [0]))), ",").cast("array<bigint>")
    offset = F.element_at(listed, F.col("_part") + 1)
    return pos.select(
        (offset + F.col("_pos") + F.lit(1)).cast(key_type).alias(key),
        *[F.col(c) for c in df.columns],
    )


class MissingColumns(ValueError):
    """A frame lacks columns its target table requires."""


def conform(df: DataFrame, schema) -> DataFrame:
    """The columns of ``schema``, in its order and types; raises
    ``MissingColumns`` naming every required column that ``df`` lacks."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise MissingColumns(f"missing columns: {', '.join(missing)}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage,
    for intermediates that several later steps read."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_small(df: DataFrame) -> DataFrame:
    """Compute ``df``, which is small as a rule, once into a Parquet folder below the work folder.

    Spark then knows its size before it plans a join, and broadcasts it if it is
    small; of an aggregate it only learns the size when the other side is already shuffled.
    """
    path = fresh_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_rows(df: DataFrame, n: int, order_by: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows in a fixed order, so a preview is repeatable."""
    return df.orderBy(*order_by).limit(n)
