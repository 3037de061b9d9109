"""Removal of passages that repeat within and across documents."""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.bits import bit_table, may_hold
from ordermart.llm.tables import saved

#: A run has several pieces and says enough not to recur by chance.
RUN_PIECES = 2
RUN_WORDS = 12
#: Any passage of so many words holds a run, wherever it starts and ends.  That
#: takes at least 4 * PIECE_WORDS + RUN_WORDS - 2 words, and 5 * PIECE_WORDS - 1.
PASSAGE_WORDS = 50
#: The most words in a piece of a long sentence.
PIECE_WORDS = 10

SENTENCE = re.compile(r"(?:[^.!?\n]++|[.!?]++(?!\s))*+[.!?]*+\s*+")
WORD = re.compile(r"\s*\S+\s*")


def sentences(text: str) -> list[str]:
    """A text's sentences with the white space that follows them; joined, they
    give the text.  Sentences end at . ! ? before white space, and at line ends."""
    return [s for s in SENTENCE.findall(text) if s]


def _spans(borders: np.ndarray) -> np.ndarray:
    """Runs of the pieces between ``borders``, as rows (first word, end).

    For each piece, the shortest run that starts with it and the shortest that
    ends with it, of at least ``RUN_PIECES`` pieces and ``RUN_WORDS`` words.  So
    a repeated passage is covered up to its borders.
    """
    n = np.arange(len(borders))
    end = np.maximum(n + RUN_PIECES, np.searchsorted(borders, borders + RUN_WORDS))
    first = np.minimum(n - RUN_PIECES, np.searchsorted(borders, borders - RUN_WORDS, side="right") - 1)
    ahead, back = end < len(borders), first >= 0
    return np.concatenate([np.stack([borders[ahead], borders[end[ahead]]], axis=1),
                           np.stack([borders[first[back]], borders[back]], axis=1)])


def _cuts(words: list[str], borders: np.ndarray) -> np.ndarray:
    """``borders`` of sentences, and places that cut long sentences into pieces.

    Among any ``PIECE_WORDS`` places between words without a sentence end, the one
    where the hash of the neighbouring words is smallest is a cut.  So the same
    words are cut at the same places, whatever stands around them.
    """
    own = np.array([crc32(w.encode()) for w in words], dtype=np.uint64)
    value = (own * np.uint64(0x9E3779B97F4A7C15) + np.roll(own, -1) * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(32)
    value += np.uint64(1)
    value[borders[1:] - 1] = 0
    least = np.lib.stride_tricks.sliding_window_view(value, PIECE_WORDS).argmin(axis=1)
    return np.union1d(borders, np.arange(len(least)) + least + 1)


def runs(text: str) -> tuple[list[tuple[int, int]], list[bytes]]:
    """Runs of words as (first, end), and the 96-bit hashes of their words.

    They are runs of sentences and, where ``PASSAGE_WORDS`` words hold none of
    these, also runs of pieces of sentences.
    """
    said = [s.split() for s in sentences(text)]
    words = [w for s in said for w in s]
    borders = np.unique(np.cumsum([0, *map(len, said)]))
    spans = _spans(borders)
    starts = np.arange(len(words) - PASSAGE_WORDS + 1)
    if len(starts):
        # The smallest end of a run that starts at a word or later.  Runs at the
        # very edge of a passage don't count, as they depend on what is beside it.
        end = np.full(len(words) + 1, len(words) + 1)
        np.minimum.at(end, spans[:, 0], spans[:, 1])
        end = np.minimum.accumulate(end[::-1])[::-1]
        bare = np.concatenate([[0], np.cumsum(end[starts + 1] >= starts + PASSAGE_WORDS)])
        if bare[-1]:
            more = _spans(_cuts(words, borders))
            # Only runs that no cut near the passage's edges can change.
            low = np.clip(more[:, 1] - PASSAGE_WORDS + PIECE_WORDS, 0, len(starts))
            high = np.clip(more[:, 0] - PIECE_WORDS + 1, low, len(starts))
            spans = np.concatenate([spans, more[bare[high] > bare[low]]])
    found = sorted(set(map(tuple, spans.tolist())))
    return found, [xxhash.xxh128_digest(" ".join(words[a:b]))[:12] for a, b in found]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, versions, sizes, spans, again, hashes = [], [], [], [], [], []
        for doc, version, text in zip(*(c.to_pylist() for c in batch.columns)):
            own, digests = runs(text)
            seen: dict[bytes, int] = {}  # where a run's first place ends
            again += [seen.setdefault(d, end) <= first for d, (first, end) in zip(digests, own)]
            ids.append(doc)
            versions.append(version)
            sizes.append(len(own))
            spans += own
            hashes += digests
        halves = np.frombuffer(b"".join(hashes), dtype=[("h1", "<i8"), ("h2", "<i4")])
        ends = np.array(spans, dtype=np.int32).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(ids, dtype=np.int64), sizes)),
             pa.array(np.repeat(np.array(versions, dtype=np.int32), sizes)),
             pa.array(ends[:, 0].copy()), pa.array(ends[:, 1].copy()), pa.array(again, pa.bool_()),
             pa.array(halves["h1"].copy()), pa.array(halves["h2"].copy())],
            names=["doc_id", "version", "first", "end", "again", "h1", "h2"])


def _held(table):
    """The runs whose hashes the table may hold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(table.value, batch.column("h1").to_numpy())))
    return run


def without(text: str | None, cuts) -> tuple[str | None, int]:
    """A text without the words of ``cuts`` (first, end), and the number of sentences that lose some."""
    if cuts is None:
        return text, 0
    words = WORD.findall(text)
    gone = np.zeros(len(words) + 1, dtype=int)
    for cut in cuts:
        gone[cut["first"]] += 1
        gone[cut["end"]] -= 1
    gone = np.cumsum(gone) > 0
    ends = np.cumsum([len(s.split()) for s in sentences(text)])
    hit = np.unique(np.searchsorted(ends, np.flatnonzero(gone), side="right"))
    return "".join(w for w, g in zip(words, gone) if not g), len(hit)


def _without(text: Column, cuts: Column) -> Column:
    @F.pandas_udf("struct<text string, removed int>")
    def of(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([without(t, s) for t, s in zip(texts, spans)], columns=["text", "removed"])
    return of(text, cuts)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with text cut, and removed_sentences, the number of sentences cut
    in whole or in part.

    All runs of several consecutive sentences, or of pieces of long ones, are
    hashed and compared over the whole corpus.  A run that occurs again keeps its first place, the first one
    in the document with the smallest doc_id, and its words go everywhere
    else.  White space doesn't count.  Rows that share doc_id and text are one
    document.  Rows without doc_id or text neither lose nor cause anything.
    """
    version = F.hash("text")
    found = saved(docs.where("doc_id is not null and text is not null")
                  .select(F.col("doc_id").cast("bigint"), version.alias("version"), "text")
                  .mapInArrow(_runs, "doc_id bigint, version int, first int, end int, again boolean, "
                                     "h1 bigint, h2 int"), "runs")
    # Rows of one document are the same place, however often they occur.  Both
    # sides of the join below are tables, so that Spark can split a frequent run.
    repeated = saved(
        found.groupBy("h1", "h2")
        .agg(F.min("doc_id").alias("origin"), F.max("doc_id").alias("final"), F.max("again").alias("twice"))
        .where("origin < final or twice").select("h1", "h2", "origin"), "repeated")
    # Few runs occur again, so only these are sent to the join.
    table = docs.sparkSession.sparkContext.broadcast(bit_table(repeated.select(F.col("h1").alias("h"))))
    again = found.mapInArrow(_held(table), found.schema)
    cuts = (again.join(repeated, ["h1", "h2"]).where("doc_id <> origin or again")
            .groupBy("doc_id", "version").agg(F.collect_set(F.struct("first", "end")).alias("_cuts"))
            .select(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"), "_cuts"))
    cut = _without(F.col("text"), F.col("_cuts"))
    return (docs.join(cuts, (F.col("doc_id") == F.col("_doc")) & (version == F.col("_version")), "left")
            .withColumn("_cut", cut)
            .withColumns({"text": F.col("_cut.text"), "removed_sentences": F.col("_cut.removed")})
            .select(*[c for c in docs.columns if c != "removed_sentences"], "removed_sentences"))
