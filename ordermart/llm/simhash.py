"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.components import connected_components
from ordermart.llm.tables import saved

SEED = 42
CHUNK = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of a text.

    A-Z is lower-cased and words are parted by ASCII white space.  Each run of
    ``shingle_words`` words (all words, if there are fewer) counts as often as
    it occurs.  A bit is 1 if it is set in over half of the runs' XXH64 hashes.
    NULL and texts without words give 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), np.uint64)
    ones = sum(np.unpackbits(hashes[i:i + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
               .sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), CHUNK))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")
    return of(text)


# Anchors are the words of a Hamming code on bits 1 to 31 of a 32-bit half, with
# the last bit free: each half lies within 1 bit of exactly one of 2**27 anchors.
HALF = (1 << 32) - 1
PARITIES = [sum(1 << (i - 1) for i in range(1, 32) if i >> j & 1) for j in range(5)]
FLIPS = [1 << i for i in range(32)]


def _home(half: Column) -> Column:
    """The anchor within covering radius 1 of a 32-bit half."""
    wrong = reduce(lambda x, y: x + y, (F.bit_count(half.bitwiseAND(F.lit(mask))) % 2 * (1 << j)
                                        for j, mask in enumerate(PARITIES)))
    return half.bitwiseXOR(F.element_at(F.array(*[F.lit(x).cast("bigint") for x in [0, *FLIPS[:31]]]), wrong + 1))


def _near(half: Column, distance: int) -> Column:
    """All anchors within the covering radius plus ``distance`` bits: the homes
    of every half that differs in up to ``distance`` bits."""
    changes = [sum(c) for n in range(distance + 1) for c in combinations(FLIPS, n)]
    return F.array_distinct(F.transform(F.array(*[F.lit(x).cast("bigint") for x in changes]),
                                        lambda x: _home(half.bitwiseXOR(x))))


def near_pairs(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs (a, b) of ``id`` whose ``fingerprint`` differ in at most
    ``max_distance`` bits (0 to 4).  ``prints`` holds each fingerprint once.

    Two fingerprints that near differ in at most ``max_distance // 2`` bits of
    the low half or in fewer than the rest of the high half.  For either half,
    a fingerprint is at home at one anchor and visits all anchors that lie
    within the covering radius plus that half's distance, so the two meet where
    either is at home.  Anchors are so many that they stay small as the corpus
    grows, and a fingerprint has a bounded number of neighbours.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be 0 to 4")
    low_bits = max_distance // 2
    high_bits = max_distance - low_bits - 1
    low = F.col("fingerprint").bitwiseAND(F.lit(HALF))
    high = F.shiftrightunsigned("fingerprint", 32)
    high_home, high_near = F.array(_home(high)), _near(high, high_bits) if high_bits >= 0 else F.array()
    mark = lambda anchors: F.transform(anchors, lambda x: -x - 1)
    homes = prints.select(F.col("id").alias("a"), F.col("fingerprint").alias("fa"),
                          F.explode(F.concat(F.array(_home(low)), mark(high_home))).alias("anchor"))
    visits = prints.select(F.col("id").alias("b"), F.col("fingerprint").alias("fb"),
                           F.explode(F.concat(_near(low, low_bits), mark(high_near)) if high_bits >= 0
                                     else _near(low, low_bits)).alias("anchor"))
    differ = F.col("fa").bitwiseXOR(F.col("fb"))
    met_low = F.bit_count(differ.bitwiseAND(F.lit(HALF))) <= low_bits
    return (homes.join(visits, "anchor")
            .where((F.col("fa") < F.col("fb")) & (F.bit_count(differ) <= max_distance)
                   & ((F.col("anchor") >= 0) == met_low))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (bigint) and
    component_id, the smallest doc_id that links of at most ``max_distance``
    differing bits lead to, itself included.

    Equal fingerprints are compared once, as one.  Rows that repeat a doc_id
    are linked like other documents.  A row without doc_id links with nothing
    and has no component_id.
    """
    prints = saved(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")),
                   "fingerprints")
    distinct = saved(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id")),
                     "distinct-fingerprints")
    components = connected_components(near_pairs(distinct, max_distance))
    classes = (distinct.join(components.withColumnRenamed("node", "id"), "id", "left")
               .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return (prints.join(classes, "fingerprint", "left")
            .select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
                    .alias("component_id")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one document of each linked group, that with the smallest
    doc_id.  Rows that share a doc_id are one document and stay or go together;
    rows without doc_id stay."""
    gone = near_duplicates(docs, shingle_words, max_distance).where("doc_id <> component_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
