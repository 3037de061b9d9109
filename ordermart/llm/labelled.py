"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(text, label) of at most ``max_rows`` labelled documents, chosen by a hash
    of their ids.  Rows with a NULL id, label or text are left out."""
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").select("text", "label")
