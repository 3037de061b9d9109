import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from ordermart.llm import infill

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def texts():
    r = random.Random(8)
    parts = ["word", "é", "漢字", "😀", " ", " ", "  ", "\t", "\n", "\r\n", "\x0b", "x" * 40, "<", "P>"]
    return (["", " ", "one", " one", "one ", "\n\n", "has <M> inside", "<P>", "😀 😀", "long " * 30_000]
            + ["".join(r.choice(parts) for _ in range(r.randrange(1, 300))) for _ in range(150)])


def expected(doc_id, text):
    """The output by cutting a list of units."""
    units = UNIT.findall(text)
    h = [int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[i:i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return text, "plain", len(units), None, None
    if h[3] % 100 < 80:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(units), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(units), len(prefix), len(middle)


def test_units_and_their_index():
    for text in texts():
        units = UNIT.findall(text)
        ends = infill.unit_ends(text)
        assert [text[a:b] for a, b in zip([0, *ends], ends)] == units
        index = infill.SkipList(ends)
        for rank in {0, len(units), len(units) // 2, len(units) // 3, max(0, len(units) - 1)}:
            assert index.code_points(rank) == len("".join(units[:rank]))


def test_outputs_equal_plain_cuts_and_restore_the_text(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, "own", 1) for i, t in rows], "doc_id bigint, text string, form string, cut int")
    filled = infill.fill_in_middle(docs)
    assert filled.columns == ["doc_id", "text", "cut", "form", "n_units", "prefix_chars", "middle_chars"]
    got = {r.doc_id: r for r in filled.withColumn("back", infill.restore(F.col("text"), F.col("form"))).collect()}
    assert {r.form for r in got.values()} == {"plain", "spm", "psm"}
    for i, text in rows:
        r = got[i]
        assert (r.text, r.form, r.n_units, r.prefix_chars, r.middle_chars) == expected(i, text)
        assert r.back == text


@pytest.mark.parametrize("percent", [0, 100])
def test_odd_rows(spark, percent):
    docs = spark.createDataFrame([(1, None), (None, "a b c"), (None, "a b c"), (None, None)], "doc_id bigint, text string")
    got = infill.fill_in_middle(docs, percent=percent).orderBy("doc_id", "text").collect()
    assert [r.n_units for r in got] == [0, 3, 3, 0] and got[1] == got[2] and got[0].text == got[3].text == ""
    assert (got[1].form == "plain") == (percent == 0)
    assert infill.fill_in_middle(docs.where("false")).count() == 0
