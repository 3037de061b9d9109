"""Embedding vectors compressed to a few small codes each (product quantisation)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from ordermart.llm.tables import saved

#: Components become integers in steps of 1 / SCALE, so all sums are exact.
SCALE = 4096
LIMIT = 1 << 26
#: Leaves of the trie that are visited in one step.
LEAVES = 4096


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts``, the nearest row of ``entries`` (ties to the
    lower one) and the squared distance, all integers.

    The distinct parts are the leaves of a trie with one level per dimension.
    They are visited depth first: equal prefixes share the distances to all
    entries summed up so far, and the path to the last leaf carries these sums on.
    """
    order = np.lexsort(parts.T[::-1]) if parts.shape[1] else np.arange(len(parts))
    parts = parts[order]
    fresh = np.logical_or.accumulate(np.diff(parts, axis=0, prepend=parts[:1]) != 0, axis=1)
    fresh[:1] = True
    new = fresh[:, -1] if parts.shape[1] else np.arange(len(parts)) == 0
    leaves, fresh = parts[new], fresh[new]
    path = np.zeros((parts.shape[1] + 1, len(entries)), dtype=np.int64)
    code, error = np.zeros(len(leaves), dtype=np.int64), np.zeros(len(leaves), dtype=np.int64)
    for at in range(0, len(leaves), LEAVES):
        rows, starts = leaves[at:at + LEAVES], fresh[at:at + LEAVES]
        sums, node = path[:1], np.zeros(len(rows), dtype=np.int64)
        for level in range(parts.shape[1]):
            begins = starts[:, level]
            below = sums[node[begins]] + (rows[begins, level, None] - entries[:, level]) ** 2
            if not begins[0]:
                below = np.concatenate([path[level + 1:level + 2], below])
            node = np.cumsum(begins) - int(begins[0])
            sums = below
            path[level + 1] = sums[node[-1]]
        code[at:at + LEAVES] = sums.argmin(axis=1)[node]
        error[at:at + LEAVES] = sums.min(axis=1)[node]
    leaf = np.empty(len(parts), dtype=np.int64)
    leaf[order] = np.cumsum(new) - 1
    return code[leaf], error[leaf]


def _matrix(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """The batch's vectors as (vector, part, place in the part)."""
    flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return flat.reshape(batch.num_rows, parts, -1)


def _sums(codebooks: np.ndarray):
    """Per part and entry, the sum of the parts assigned to it (by place) and their number (place -1)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(codebooks.shape[:2] + (codebooks.shape[2] + 1,), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                for part, own in enumerate(np.moveaxis(_matrix(batch, len(codebooks)), 1, 0)):
                    code, _ = nearest(own, codebooks[part])
                    np.add.at(totals[part], code, np.pad(own, ((0, 0), (0, 1)), constant_values=1))
        used = np.argwhere(totals[:, :, -1] > 0)
        part, entry, place = (c.ravel() for c in np.broadcast_arrays(used[:, :1], used[:, 1:], np.arange(totals.shape[2])))
        yield pa.RecordBatch.from_pydict({"part": part.astype(np.int32), "entry": entry.astype(np.int32),
                                          "place": place.astype(np.int32), "total": totals[part, entry, place]})
    return run


def _coded(codebooks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(own, book) for own, book in
                     zip(np.moveaxis(_matrix(batch, len(codebooks)), 1, 0), codebooks)] if batch.num_rows else []
            codes = np.stack([c for c, _ in found], axis=1).astype(np.uint8) if found else np.zeros((0, 1), np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes], pa.string()),
                 pa.array(sum((e for _, e in found), np.zeros(batch.num_rows, dtype=np.int64)))],
                names=["vec_id", "label", "code", "error"])
    return run


def _usable(vector: Column) -> Column:
    return F.coalesce(F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` (vec_id, embedding, label) as codes, and the codebooks.

    The table has vec_id, label, code (the index of each part's nearest codebook
    entry, two hex digits each) and error (the squared distances to these entries,
    summed up, in steps of 1 / ``SCALE``).  The codebooks are integers by part,
    entry and place in the part.

    Each codebook starts with the parts of the vectors with the smallest vec_ids
    (ties by vector, NULL last).  In each round, every entry moves to the mean of the parts
    nearest to it, rounded down; an entry without parts stays.  Every round reads
    all vectors and shuffles nothing but sums.

    Vectors that are NULL or hold a NULL or non-finite component are left out; a
    repeated row counts again.  All others have one length, a multiple of
    ``parts``, and components below 16384 in size; the job stops with an error
    where they don't.  An empty table gives empty codebooks.
    """
    scaled = F.transform("embedding", lambda v: F.floor(v.cast("double") * SCALE))
    exact = F.forall("vector", lambda v: F.abs(v) < LIMIT)
    stored = saved(vectors.where(_usable(F.col("embedding"))).select("vec_id", "label", scaled.alias("vector"))
                   .withColumn("vector", F.when(exact, F.col("vector").cast("array<int>"))
                               .otherwise(F.raise_error(F.lit("a vector component is too large to be coded exactly")))),
                   "vectors")
    first = stored.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    codebooks = np.array([r.vector for r in first], dtype=np.int64).reshape(len(first), parts, -1).swapaxes(0, 1) \
        if first else np.zeros((parts, 0, 0), dtype=np.int64)
    for _ in range(rounds if first else 0):
        totals = np.zeros(codebooks.shape[:2] + (codebooks.shape[2] + 1,), dtype=np.int64)
        for r in (stored.select("vector").mapInArrow(_sums(codebooks), "part int, entry int, place int, total bigint")
                  .groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).collect()):
            totals[r.part, r.entry, r.place] = r.total
        counts = totals[:, :, -1:]
        codebooks = np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), codebooks)
    schema = StructType([stored.schema["vec_id"], stored.schema["label"]]).add("code", StringType()).add("error", LongType())
    return saved(stored.mapInArrow(_coded(codebooks), schema), "codes"), codebooks
