import random
import re

import xxhash
from pyspark.sql import functions as F

from ordermart.llm import simhash
from tests.llm.graphs import components


def plain(text, size=3):
    """The definition, bit by bit."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_follows_its_definition():
    texts = [None, "", " \n", "One", "one two", "ONE two\u00a0three É four", "a b c a b c a b c", "x " * 70_000 + "y"]
    assert [simhash.simhash(t, 3) % 2**64 for t in texts] == [plain(t) for t in texts]


def test_pairs_equal_brute_force_for_every_distance(spark):
    r = random.Random(3)
    prints = {r.getrandbits(64) for _ in range(40)}
    for p in list(prints):  # neighbours at 1 to 6 bits, in both halves
        for n in range(1, 7):
            prints.add(p ^ sum(1 << b for b in r.sample(range(64), n)))
    signed = [(i, p - (p >> 63 << 64)) for i, p in enumerate(sorted(prints))]
    table = spark.createDataFrame(signed, "id bigint, fingerprint bigint")
    for distance in range(5):
        want = {frozenset((i, j)) for i, p in signed for j, q in signed
                if i < j and ((p ^ q) % 2**64).bit_count() <= distance}
        got = [frozenset(x) for x in simhash.near_pairs(table, distance).select("a", "b").collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_groups_nulls_copies_and_other_columns(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(9, base), (4, base), (4, base), (7, base.upper()), (5, base + " more"), (1, "other text here"), (2, None),
            (3, ""), (None, base)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("component_id", F.lit("x"))
    found = simhash.near_duplicates(docs)
    prints = {i: plain(t) for i, t in rows if i is not None}
    want = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert sorted((r.doc_id, r.component_id) for r in found.collect() if r.doc_id is not None) == \
        sorted((i, want[i]) for i, _ in rows if i is not None)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(4) == 2 and ids.count(None) == 1 and {1, 2} <= set(ids) and not {9, 7, 3} & set(ids)
    assert simhash.near_duplicates(docs.where("false")).count() == 0
