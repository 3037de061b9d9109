"""Copy published warehouse tables into an external relational database."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ordermart.plans.warehouse import TABLES, Warehouse

EXPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("rows_read_back", T.LongType()),
    T.StructField("status", T.StringType()),
])


def swap_statements(target: str, side: str, columns: list[str]) -> list[str]:
    """SQL that replaces the rows of ``target`` with those of ``side``; its
    definition, keys and grants stay."""
    names = ", ".join(columns)
    return [f"DELETE FROM {target}", f"INSERT INTO {target} ({names}) SELECT {names} FROM {side}"]


def in_one_transaction(connection, statements: list[str]) -> None:
    """Run ``statements`` on a JDBC connection and close it: all take effect or none does."""
    try:
        connection.setAutoCommit(False)
        try:
            statement = connection.createStatement()
            for sql in statements:
                statement.executeUpdate(sql)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
    finally:
        connection.close()


def _connect(spark: SparkSession, url: str, properties: dict[str, str]):
    jvm = spark.sparkContext._jvm
    own = jvm.java.util.Properties()
    for k, v in properties.items():
        own.setProperty(k, v)
    return jvm.java.sql.DriverManager.getConnection(url, own)


def export_warehouse_database(spark: SparkSession, warehouse: Warehouse, url: str, schema: str,
                              properties: dict[str, str] | None = None,
                              batch_size: int = 10000) -> DataFrame:
    """Write dimensions, then the fact, into ``schema`` of the database at ``url``.

    Each table is first written to a side table, ``<name>__new``, by Spark's JDBC
    writer.  Its rows then replace the target's in one transaction, so a write
    that fails leaves the old rows.  The fact is emptied before the dimensions it
    refers to are replaced, and filled last, in that same transaction.  If a side
    table fails, nothing is replaced and every table is reported 'failed'.
    Decimal and key columns keep their types, so money and hours arrive as
    exact two-place decimals.  Each executor task writes its own partition, so
    the number of partitions bounds the database connections; coalesce the
    frames first when the database needs fewer.
    """
    props = dict(properties or {})
    counts, swaps = {}, []
    try:
        for table in TABLES:  # calendar and dimensions before the fact
            df, target = warehouse.table(table), f"{schema}.{table}"
            side = f"{target}__new"
            (df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", side)
             .option("batchsize", str(batch_size)).options(**props).save())
            written = (spark.read.format("jdbc").option("url", url).option("query", f"SELECT COUNT(*) AS n FROM {side}")
                       .options(**props).load().first()[0])
            counts[table] = df.count(), int(written)
            swaps.append(swap_statements(target, side, df.columns))
        if any(n != written for n, written in counts.values()):
            raise RuntimeError(f"rows were lost on the way: {counts}")
        empty_first = [delete for delete, _ in reversed(swaps)]
        in_one_transaction(_connect(spark, url, props), empty_first + [insert for _, insert in swaps])
        rows = [(t, *counts[t], "loaded") for t in TABLES]
    except Exception:
        logging.getLogger(__name__).exception("the export failed; the database keeps its old rows")
        rows = [(t, *counts.get(t, (None, None)), "failed") for t in TABLES]
    return spark.createDataFrame(rows, EXPORT_SCHEMA)


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    lower: int | None = None, upper: int | None = None, num_partitions: int = 1,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table.  With ``partition_column`` (a numeric key such as
    a surrogate key) and its bounds, the read is split into ``num_partitions``
    range queries that executors run in parallel; filters and projections
    applied to the result are pushed into those queries."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {}))
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(num_partitions)))
    return reader.load()
