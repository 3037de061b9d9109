"""Near-duplicate embedding vectors by cosine, found with cross-polytope hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.components import connected_components
from ordermart.llm.tables import saved

TABLES = 6
# The closest two vertices of each of a table's two cross-polytopes give three
# buckets: both closest ones, and either second one with the other's closest.
SEED = 7
#: Vectors of one bucket that meet in one step; larger buckets are dealt out in blocks.
BLOCK = 2048


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of each row; the width is a power of two."""
    step = 1
    while step < x.shape[1]:
        x = x.reshape(len(x), -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), -1)
        step *= 2
    return x


def closest_vertices(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """The two vertices of a randomly turned cross-polytope that lie closest to
    each row; vertex 2i is the i-th axis, 2i + 1 its opposite."""
    for s in signs:
        x = hadamard(x * s)
    axes = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :2]
    if axes.shape[1] < 2:
        axes = np.repeat(axes, 2, axis=1)
    return 2 * axes + (np.take_along_axis(x, axes, axis=1) < 0)


def bucket_codes(vectors: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """Three buckets per table for each row of ``vectors``."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    x = np.zeros((len(vectors), width))
    x[:, :vectors.shape[1]] = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    rng = np.random.default_rng(SEED)
    codes = []
    for t in range(tables):
        a, b = (closest_vertices(x, rng.choice([-1.0, 1.0], size=(3, width))) for _ in range(2))
        for i, j in ((0, 0), (1, 0), (0, 1)):
            codes.append((t * 2 * width + a[:, i]) * 2 * width + b[:, j])
    return np.stack(codes, axis=1).astype(np.int64)


def _buckets(vector: Column, tables: int) -> Column:
    @F.pandas_udf("array<bigint>")
    def of(vectors: pd.Series) -> pd.Series:
        out = np.empty(len(vectors), dtype=object)
        sizes = vectors.map(len).to_numpy()
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            out[rows] = list(bucket_codes(np.stack(vectors.iloc[rows]).astype(np.float64), tables))
        return pd.Series(out)
    return of(vector)


def met_before(buckets: np.ndarray, bucket: int) -> np.ndarray:
    """Which pairs of rows share a bucket smaller than ``bucket``.  Only buckets of
    one hash table, three in a row, can be equal."""
    met = np.zeros((len(buckets), len(buckets)), dtype=bool)
    for i in range(buckets.shape[1]):
        own = np.where(buckets[:, i] < bucket, buckets[:, i], -1)
        if own.max() < 0:
            continue
        for j in range(i - i % 3, i - i % 3 + 3):
            met |= own[:, None] == buckets[None, :, j]
    return met


def links_in_cell(nodes: np.ndarray, copies: np.ndarray, side: np.ndarray, buckets: np.ndarray,
                  vectors: np.ndarray, bucket: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For vectors that meet in a bucket: how many vectors each is linked to
    here, and the smallest node that these links lead to.

    Two vectors that share several buckets count in the smallest one only.
    ``side`` tells apart two blocks of a large bucket, between which alone
    links are then sought.
    """
    x = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= threshold
    if side.any() and not side.all():
        linked &= side[:, None] != side[None, :]
    np.fill_diagonal(linked, False)
    if linked.any():
        linked &= ~met_before(buckets, bucket)
    root = nodes.copy()
    while linked.any():
        least = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (least == root).all():
            break
        root = least
    return linked @ copies, root


def _meet(threshold: float):
    key = ["label", "size", "bucket", "lo", "hi"]

    def links(rows: pd.DataFrame, borders: np.ndarray) -> pd.DataFrame:
        """The links of all cells between ``borders``.  Most cells hold two or three
        vectors, so columns are taken apart once for all of them."""
        node, copies, bucket = (rows[c].to_numpy() for c in ("node", "copies", "bucket"))
        side, vector = (rows.block != rows.lo).to_numpy(), rows.vector.to_numpy()
        buckets = np.stack(rows.buckets.to_numpy())
        count, root = np.zeros(len(rows), dtype=np.int64), node.copy()
        for start, end in zip(borders, borders[1:]):
            if end - start > 1:
                own = slice(start, end)
                count[own], root[own] = links_in_cell(node[own], copies[own], side[own], buckets[own],
                                                      np.stack(vector[own]).astype(np.float64), int(bucket[start]), threshold)
        return pd.DataFrame({"node": node, "links": count, "root": root})[count > 0]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the last cell, which the next batch may continue
        for batch in batches:
            batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if len(batch):
                starts = np.flatnonzero((batch[key] != batch[key].shift()).any(axis=1))
                if len(starts) > 1:
                    yield links(batch.iloc[:starts[-1]], starts)
                held = batch.iloc[starts[-1]:]
        if held is not None:
            yield links(held, np.array([0, len(held)]))
    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.98, tables: int = TABLES) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id,
    n_links, the number of other vectors linked directly, and component_id, the
    smallest vec_id that links lead to, itself included.

    Two vectors of equal, non-NULL label and equal length are linked when their
    cosine reaches ``threshold`` in double precision.  Vectors that are NULL,
    empty, zero or hold a NULL or non-finite component link with nothing, and
    so do rows without vec_id, whose component_id is NULL.  A repeated row
    counts as another vector.  Equal vectors are compared once, as one.

    Candidates share one of three buckets in one of ``tables`` hash tables;
    the cosine of each is then computed.  Buckets larger than ``BLOCK`` are
    dealt out as pairs of blocks, so a third of all vectors may share one.
    Steps return counts and roots, never the pairs themselves.
    """
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
              & F.coalesce(F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v)
                                    & (F.abs(v) < float("inf"))), F.lit(False))
              & F.exists("embedding", lambda v: v != 0))
    usable = F.coalesce(usable, F.lit(False))
    # Nodes have numbers of their own, since a vec_id may come with several vectors.
    nodes = saved(vectors.where(usable)
                  .groupBy("label", F.col("embedding").alias("vector"))
                  .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
                  .withColumn("size", F.size("vector"))
                  .withColumn("buckets", _buckets(F.col("vector"), tables))
                  .withColumn("node", F.monotonically_increasing_id()), "vectors")
    members = nodes.select("node", "label", "size", F.explode(F.array_distinct("buckets")).alias("bucket"))
    full = (members.groupBy("label", "size", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            .withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")))
    cells = saved(members.join(full, ["label", "size", "bucket"])
                  .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
                  .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                  .select("node", "label", "size", "bucket", "block", F.least("block", "other").alias("lo"),
                          F.greatest("block", "other").alias("hi")), "cells")
    key = ["label", "size", "bucket", "lo", "hi"]
    found = saved(cells.join(nodes.select("node", "copies", "vector", "buckets"), "node")
                  .repartition(*key).sortWithinPartitions(*key)
                  .mapInPandas(_meet(threshold), "node bigint, links bigint, root bigint"), "links")
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    placed = saved(nodes.select("node", "id", "label", "vector", "copies")
                   .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
                   .join(components, "node", "left"), "components")
    smallest = (placed.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("component_id")))
    linked = (placed.join(smallest, "component", "left")
              .select("label", F.col("vector").alias("embedding"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component_id", "id").alias("component_id")))
    joined = (vectors.where(usable).select("vec_id", "label", "embedding").join(linked, ["label", "embedding"])
              .select("vec_id", "n_links", "component_id"))
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"),
                                          F.col("vec_id").alias("component_id"))
    return joined.unionByName(alone)
