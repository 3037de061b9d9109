"""File-system helpers that go through Hadoop's FileSystem API, so every path
Spark can read (local, HDFS, object stores) works the same way."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path``; empty when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def touch(spark: SparkSession, path: str, content: str = "") -> None:
    """Create a small file; fails if it already exists."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, False)
    try:
        if content:
            out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()


def read_first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file (UTF-8), without its line end."""
    fs, p = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        line = reader.readLine()
        return "" if line is None else str(line)
    finally:
        reader.close()


def join(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate data: the session's checkpoint folder.

    A cluster names it in ``spark.checkpoint.dir``.  When that is unset, a
    folder below ``spark.sql.warehouse.dir`` is used, which a cluster keeps on
    shared storage too; a machine-local temporary folder is never chosen here.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = sc.getConf().get("spark.checkpoint.dir", None)
        if not d:
            d = join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
            logging.getLogger(__name__).warning(
                "spark.checkpoint.dir is unset; using %s for intermediate data", d)
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir() or d
    return d


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work folder."""
    return join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
