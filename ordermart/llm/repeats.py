"""Removal of byte strings that occur more than once, found in suffix order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.bits import bit_table, may_hold
from ordermart.llm.tables import saved

#: Bytes that are hashed at once; a place in them takes 16 bits.
CHUNK = 1 << 16
#: Pieces around one anchor that one task compares; more are compared by window.
GROUP = 4096
#: Pieces whose suffixes are merged in one step.
BLOCK = 16384
#: Stands for the bytes before and after a piece.
OUTSIDE = 256

_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.append(np.uint64(1), np.full(CHUNK, _BASE, dtype=np.uint64)))
_INVERSES = np.cumprod(np.append(np.uint64(1), np.full(CHUNK, pow(_BASE, -1, 1 << 64), dtype=np.uint64)))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def anchor_bytes(length: int) -> int:
    """How long the anchor in each string of ``length`` bytes is."""
    return max(1, length * 2 // 5)


def anchors(data: np.ndarray, ends: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Where strings of ``length`` bytes start in texts that end at ``ends``, in runs that share an anchor.

    A string's anchor is the place in it where the next ``anchor_bytes`` have the
    smallest hash, the first one of equals.  It depends on the string alone, so
    equal strings have equal anchors at equal places.  Yields arrays with the
    anchor's hash and place, the first start and the end of each run, and a hash
    of the bytes that its strings cover, the run's piece.
    """
    gram = anchor_bytes(length)
    width = length - gram + 1
    for at in range(0, len(data) - length + 1, CHUNK - length):
        part = data[at:at + CHUNK - 1].astype(np.uint64) + np.uint64(1)
        n = min(len(part) - length + 1, CHUNK - length)
        part = part[:n + length - 1]
        sums = np.append(np.uint64(0), np.cumsum(part * _POWERS[:len(part)]))
        hashes = _mixed((sums[gram:] - sums[:-gram]) * _INVERSES[:len(part) - gram + 1])
        least = (hashes & ~np.uint64(CHUNK - 1)) | np.arange(len(hashes), dtype=np.uint64)
        step = 1
        while 2 * step <= width:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        if width > step:
            least = np.minimum(least[:step - width], least[width - step:])
        place = (least & np.uint64(CHUNK - 1)).astype(np.int64)
        # Strings that would reach into the next text don't count.
        text = np.searchsorted(ends, at, side="right")
        while text < len(ends) and (start := ends[text - 1] if text else 0) < at + n:
            place[max(start, ends[text] - length + 1, at) - at:max(ends[text] - at, 0)] = -1
            text += 1
        first = np.append(0, np.flatnonzero(np.diff(place)) + 1)
        end = np.append(first[1:], n)
        inside = place[first] >= 0
        first, end = first[inside], end[inside]
        pieces = _mixed((sums[end + length - 1] - sums[first]) * _INVERSES[first])
        yield hashes[place[first]], place[first] + at, first + at, end + at, pieces


def _joined(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    texts = [t or b"" for t in texts.to_pylist()]
    return b"".join(texts), np.cumsum([len(t) for t in texts], dtype=np.int64)


def _anchor_hashes(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = _joined(batch.column(0))
            found = [h for h, *_ in anchors(np.frombuffer(data, np.uint8), ends, length)]
            h, n = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.uint64),) * 2
            yield pa.RecordBatch.from_pydict({"h": h.view(np.int64), "n": n.astype(np.int64)})
    return run


def _runs_of(data: np.ndarray, ends: np.ndarray, rows: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Like ``anchors``, with the number of each run's text, the text's start and a hash of the run's place."""
    for anchor, at, first, end, piece in anchors(data, ends, length):
        text = np.searchsorted(ends, first, side="right")
        begin = np.where(text > 0, ends[text - 1], 0)
        place = _mixed(rows.view(np.uint64)[text] + (first - begin).astype(np.uint64) * np.uint64(_BASE))
        yield anchor, at, first, end, piece, text, begin, place


PLACES = "t1 bigint, t2 bigint, anchor bigint, lead int, id bigint, size int, starts array<int>, place bigint"


def _places(length: int, table):
    """The runs whose anchors may repeat.  Equal ones of a text share a row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = _joined(batch.column("text"))
            found: dict[tuple, list[int]] = {}
            places = []
            for anchor, at, first, end, piece, text, begin, place in _runs_of(
                    np.frombuffer(data, np.uint8), ends, batch.column("row").to_numpy(), length):
                own = may_hold(table.value, anchor)
                columns = (text, anchor.view(np.int64), at - first, piece.view(np.int64), end - first, first - begin,
                           place.view(np.int64))
                for *run_, start, where in zip(*(c[own].tolist() for c in columns)):
                    starts = found.setdefault(tuple(run_), [])
                    if not starts:
                        places.append(where)
                    starts.append(start)
            text, anchor, lead, piece, size = zip(*found) if found else ((),) * 5
            text = pa.array(text, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("t1").take(text), batch.column("t2").take(text), pa.array(anchor, pa.int64()),
                 pa.array(lead, pa.int32()), pa.array(piece, pa.int64()), pa.array(size, pa.int32()),
                 pa.array(list(found.values()), pa.list_(pa.int32())), pa.array(places, pa.int64())],
                names=["t1", "t2", "anchor", "lead", "id", "size", "starts", "place"])
    return run


def _pieces(length: int, table):
    """The bytes of the runs whose places the table holds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = _joined(batch.column("text"))
            found = set()
            for anchor, at, first, end, piece, _, _, place in _runs_of(
                    np.frombuffer(data, np.uint8), ends, batch.column("row").to_numpy(), length):
                own = may_hold(table.value, place)
                columns = (anchor.view(np.int64), at - first, piece.view(np.int64), first, end)
                found.update((a, p, i, data[f:e + length - 1]) for a, p, i, f, e in zip(*(c[own].tolist() for c in columns)))
            anchor, lead, piece, text = zip(*found) if found else ((),) * 4
            yield pa.RecordBatch.from_arrays([pa.array(anchor, pa.int64()), pa.array(lead, pa.int32()),
                                              pa.array(piece, pa.int64()), pa.array(text, pa.binary())],
                                             names=["anchor", "lead", "id", "piece"])
    return run


def repeated_starts(group: np.ndarray, lead: np.ndarray, pieces: list[bytes], many: np.ndarray, length: int) -> np.ndarray:
    """Which strings of ``length`` bytes in ``pieces`` occur elsewhere: for each
    piece, a row of flags by start.

    ``group`` numbers the pieces' anchors in ascending order, ``lead`` tells where in
    the piece the anchor is, ``many`` marks pieces that occur several times themselves.
    The pieces come from any shards, one after another.  Their suffixes are
    merged by refining this interleave: going one byte to the left, the bytes
    before the suffixes in their present order (a Burrows-Wheeler transform)
    split it stably, and that is the order of the longer suffixes.  Nothing is
    compared again.  Common prefixes grow by one byte where neighbours stay
    together and shrink to the smallest one between them where others leave.
    """
    most = length - anchor_bytes(length)
    sizes = np.array([len(p) for p in pieces])
    shift = most - lead
    columns = int((shift + sizes).max())
    table = np.full((columns, len(pieces)), OUTSIDE, dtype=np.int32)
    row = np.repeat(np.arange(len(pieces)), sizes)
    inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    table[inner + shift[row], row] = np.frombuffer(b"".join(pieces), np.uint8)
    found = np.zeros((most + 1, len(pieces)), dtype=bool)
    order = np.arange(len(pieces))
    common = np.zeros(len(pieces) + 1, dtype=np.int32)  # shared with the suffix before; the last is a guard
    key = group.astype(np.int32) * (OUTSIDE + 1)
    for column in range(columns - 1, -1, -1):
        before = table[column][order]
        split = key + before
        move = np.argsort(split, kind="stable") if (split[1:] < split[:-1]).any() else None
        if move is None:
            stay = np.append(False, split[1:] == split[:-1]) & (before < OUTSIDE)
            common[:-1] = np.where(stay, common[:-1] + 1, 0)
        else:
            split, before, order = split[move], before[move], order[move]
            stay = np.append(False, split[1:] == split[:-1]) & (before < OUTSIDE)
            here = np.flatnonzero(stay)
            between = np.stack([move[here - 1] + 1, move[here] + 1], axis=1).ravel()
            least = np.minimum.reduceat(common, between)[::2] if len(here) else 0
            common[:] = 0
            common[here] = least + 1
        if column <= most:
            again = np.flatnonzero(common[:-1] >= length)
            found[column, order[again]] = found[column, order[again - 1]] = True
    start = np.arange(most + 1)[:, None] - shift
    inside = (start >= 0) & (start + length <= sizes)
    flags = np.zeros((len(pieces), most + 1), dtype=bool)
    column, row = np.nonzero(inside & (found | many))
    flags[row, column - shift[row]] = True
    return flags


def _runs(flags: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return [{"first": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]


RESULTS = "anchor bigint, lead int, id bigint, runs array<struct<first:int,end:int>>"


def _compared(length: int):
    def block(rows: pd.DataFrame) -> pd.DataFrame:
        group = np.cumsum(np.append(0, np.diff(rows.anchor) != 0))
        flags = repeated_starts(group, rows.lead.to_numpy(), rows.piece.tolist(), rows.n.to_numpy() > 1, length)
        hit = flags.any(axis=1)
        return rows.loc[hit, ["anchor", "lead", "id"]].assign(runs=[_runs(f) for f in flags[hit]])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = (batch if held is None else pd.concat([held, batch])).reset_index(drop=True)
            while len(held) > BLOCK:  # whole groups only; none is larger than GROUP
                cut = int(np.flatnonzero(np.diff(held.anchor[:BLOCK]))[-1]) + 1
                yield block(held[:cut].reset_index(drop=True))
                held = held[cut:].reset_index(drop=True)
        if held is not None and len(held):
            yield block(held)
    return run


def _compared_by_window(pieces: DataFrame, length: int) -> DataFrame:
    """The same results for pieces of very frequent anchors: every string is hashed and counted for itself."""
    string = F.substring("piece", F.col("at") + 1, F.lit(length))
    strings = (pieces.withColumn("at", F.explode(F.sequence(F.lit(0), F.octet_length("piece") - length)))
               .select("anchor", "lead", "id", "n", "at", F.xxhash64(string).alias("h1"),
                       F.xxhash64(F.lit(1), string).alias("h2")))
    again = strings.groupBy("h1", "h2").agg(F.sum("n").alias("n")).where("n > 1").select("h1", "h2")
    return (strings.join(again, ["h1", "h2"]).groupBy("anchor", "lead", "id")
            .agg(F.collect_list(F.struct(F.col("at").alias("first"), (F.col("at") + 1).alias("end"))).alias("runs")))


def without(text: bytes, cuts, length: int) -> tuple[bytes, int, int]:
    """``text`` without the bytes that repeated strings cover, how many these are, and in how many runs."""
    edge = np.zeros(len(text) + 1, dtype=np.int64)
    for cut in cuts:
        starts = np.asarray(cut["starts"])
        for r in cut["runs"]:
            np.add.at(edge, starts + r["first"], 1)
            np.add.at(edge, starts + r["end"] + length - 1, -1)
    gone = np.cumsum(edge[:-1]) > 0
    return (np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum()),
            int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))


def _without(text: Column, cuts: Column, length: int) -> Column:
    @F.pandas_udf("struct<kept binary, removed bigint, spans bigint>")
    def of(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, 0, 0) if c is None else without(t, c, length) for t, c in zip(texts, found)],
                            columns=["kept", "removed", "spans"])
    return of(text, cuts)


def remove_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` and: kept, the text's UTF-8 bytes without those that a repeated
    string of ``length`` bytes covers; n_bytes; n_removed; and n_spans, the
    number of separate runs removed.

    A string is repeated when it also starts anywhere else, in the same text or
    another one; overlaps count, and no string crosses texts.  All places go, the
    first one too.  Cuts may fall inside a character, so kept is binary.  A NULL
    text has no bytes.  Repeated rows are texts of their own, so they lose
    whatever is long enough.  doc_id may be NULL or repeat.
    Columns of ``docs`` named like the new ones are replaced.

    Each string belongs to an anchor that depends on its bytes alone, so equal
    strings meet by anchor.  First all anchors are counted, and then the pieces of
    text around those that may repeat, by hash.  Where an anchor has several
    different pieces, these are brought together, each from one place, and
    compared byte by byte in suffix order.  Anchors with more than ``GROUP``
    different pieces are spread over all tasks by the strings' hashes instead.
    """
    if not 1 < length <= CHUNK // 2:
        raise ValueError(f"length must be between 2 and {CHUNK // 2}")
    send = docs.sparkSession.sparkContext.broadcast
    texts = docs.select(F.xxhash64("text").alias("t1"), F.xxhash64(F.lit(1), "text").alias("t2"),
                        F.xxhash64("doc_id", "text").alias("row"), F.col("text").cast("binary").alias("text"))
    anchors_ = texts.select("text").mapInArrow(_anchor_hashes(length), "h bigint, n bigint").groupBy("h").agg(F.sum("n").alias("n"))
    found = saved(texts.mapInArrow(_places(length, send(bit_table(anchors_.where("n > 1")))), PLACES), "places")
    piece = ["anchor", "lead", "id", "size"]
    pieces = saved(found.groupBy(*piece).agg(F.sum(F.size("starts")).alias("n"), F.min("place").alias("place")), "pieces")
    # Anchors with several pieces; all others' strings repeat just when the piece does.
    shared = pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("pieces")).where("pieces > 1")
    compared = saved(pieces.join(shared, "anchor"), "shared-pieces")
    whole = (pieces.where("n > 1").join(shared, "anchor", "left_anti")
             .select("anchor", "lead", "id", F.array(F.struct(F.lit(0).alias("first"), F.col("size").alias("end"))).alias("runs")))
    own = texts.mapInArrow(_pieces(length, send(bit_table(compared.select(F.col("place").alias("h"))))),
                           "anchor bigint, lead int, id bigint, piece binary")
    bodies = saved(own.distinct().join(compared.drop("size", "place"), ["anchor", "lead", "id"]), "bodies")
    usual, frequent = (bodies.where(f"pieces {sign} {GROUP}").drop("pieces") for sign in ("<=", ">"))
    results = (usual.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_compared(length), RESULTS)
               .unionByName(_compared_by_window(frequent, length)).unionByName(whole))
    cuts = (found.select("t1", "t2", "anchor", "lead", "id", "starts").join(results, ["anchor", "lead", "id"])
            .groupBy("t1", "t2").agg(F.collect_set(F.struct("starts", "runs")).alias("cuts")))
    new = ["kept", "n_bytes", "n_removed", "n_spans"]
    rows = (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.xxhash64("text").alias("t1"),
                        F.xxhash64(F.lit(1), "text").alias("t2")).join(cuts, ["t1", "t2"], "left")
            .withColumn("cut", _without(F.when(F.col("cuts").isNotNull(), F.col("doc.text").cast("binary")), F.col("cuts"), length)))
    text = F.coalesce(F.col("doc.text").cast("binary"), F.lit(b""))
    return rows.select(*[F.col(f"doc.`{c}`") for c in docs.columns if c not in new],
                       F.coalesce("cut.kept", text).alias("kept"), F.octet_length(text).cast("bigint").alias("n_bytes"),
                       F.col("cut.removed").alias("n_removed"), F.col("cut.spans").alias("n_spans"))
