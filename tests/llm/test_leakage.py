import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.llm import leakage


def words(r, n):
    return [f"w{r.randrange(3000)}" for _ in range(n)]


def overlap(item, text):
    """The share of the item's runs of five words that the whole text holds."""
    text = leakage.words_of(text)
    held = {tuple(text[i:i + 5]) for i in range(len(text) - 4)}
    item = leakage.words_of(item)
    return sum(tuple(item[i:i + 5]) in held for i in range(len(item) - 4)) / (len(item) - 4)


def test_matches_equal_brute_force(spark, monkeypatch):
    r = random.Random(2)
    items = [(i, " ".join(words(r, r.randrange(8, 50))).capitalize() + "? " + " ".join(words(r, r.randrange(1, 12))) + ".")
             for i in range(60)] + [(90, "too short"), (91, None), (92, "")]
    docs = [(0, None), (1, ""), (2, "short one")]
    for n in range(3, 120):
        text = words(r, r.randrange(900))
        for k in r.sample(range(60), r.randrange(3)):
            item = leakage.words_of(items[k][1])
            for _ in range(r.choice([0, 0, 1, 5])):  # some copies are changed
                item[r.randrange(len(item))] = "changed"
            text += item + words(r, r.randrange(300))
        docs.append((n, " ".join(text).upper()))
    want = {(d, i) for d, t in docs for i, s in items
            if len(leakage.words_of(s)) >= 5 and overlap(s, t) >= 0.8}
    assert len(want) > 30
    tables = (spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("score", F.lit(1)),
              spark.createDataFrame(items, "item_id int, text string"))
    for size in (20_000, 25):  # one index, and several
        monkeypatch.setattr(leakage, "INDEX_ITEMS", size)
        assert {(x.doc_id, x.item_id) for x in leakage.contaminated(*tables).collect()} == want
    kept = leakage.drop_contaminated(*tables)
    assert kept.columns == tables[0].columns
    assert {x.doc_id for x in kept.collect()} == {d for d, _ in docs} - {d for d, _ in want}


def test_one_changed_word_hides_no_item():
    r = random.Random(3)
    for end in (". ", "? "):
        item = words(r, 40)
        index = leakage.ItemIndex([("1", " ".join(item[:30]) + end + " ".join(item[30:]) + ".")])
        for n in range(40):
            copy = words(r, 50) + item[:n] + ["changed"] + item[n + 1:] + words(r, 50)
            assert "1" in index.matches(" ".join(copy), 0.8)
        assert not index.matches(" ".join(item[:30]), 0.8)


def test_the_most_that_a_copy_can_lack():
    r = np.random.default_rng(1)
    for n in range(5, 13):
        values = r.random(n).round(2)
        broken = lambda gone: len({j for i in gone for j in range(max(0, i - 4), min(i, n - 5) + 1)})
        sets = [g for k in range(n + 1) for g in itertools.combinations(range(n), k)]
        for runs in range(n - 4):
            want = max(values[list(g)].sum() for g in sets if broken(g) <= runs)
            assert leakage.most_lost(values, runs) == pytest.approx(want)


def test_items_of_one_template_are_told_apart(spark):
    """Words that all items share weigh almost nothing, yet edited copies count by their runs."""
    template = "Which of the following best describes the capital city of the country {}?"
    items = [(i, template.format(f"land{i}")) for i in range(60)]
    docs = [(i, "before it " * 9 + template.format(x) + " and after") for i, x in enumerate(["land5", "elsewhere", "land7 or 8"])]
    docs += [(3, "Which of the following is the capital city of the country land9?"), (4, "the capital of the country")]
    want = {(d, i) for d, t in docs for i, s in items if overlap(s, t) >= 0.8}
    assert len(want) == 180
    tables = spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id int, text string")
    assert {(x.doc_id, x.item_id) for x in leakage.contaminated(*tables).collect()} == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words that are long enough")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "some words that are long enough")], "item_id int, text string")
    assert leakage.contaminated(docs, items).count() == 1
    assert leakage.contaminated(docs.where("false"), items).count() == 0
    assert leakage.contaminated(docs, items.where("false")).count() == 0


def test_question_ends_before_the_answer():
    assert leakage.question_words("What is it? A small cat.") == 3
    assert leakage.question_words("One two. Three four. Five.") == 4
    assert leakage.question_words("No end here") == 3
