import random

from pyspark.sql import functions as F

from ordermart.llm import passages


def sentence(r):
    return " ".join(f"w{r.randrange(10**6)}" for _ in range(r.randrange(1, 15))).capitalize() + r.choice(".!?")


def test_sentences_join_to_the_text():
    for text in ["", " ", "a", "One. Two!  Three?\nfour\n\n v1.5 is out... yes", "\n\nx.", "...", "A. B", "a!!b!! c"]:
        assert "".join(passages.sentences(text)) == text
    assert passages.sentences("One v1.5. Two\nthree") == ["One v1.5. ", "Two\n", "three"]


def test_repeated_passages_stay_once(spark):
    r = random.Random(4)
    shared = " ".join(sentence(r) for _ in range(9))
    own = {i: (" ".join(sentence(r) for _ in range(8)) + "\n", "\n" + " ".join(sentence(r) for _ in range(8)))
           for i in range(12)}
    rows = [(i, a + shared + b) for i, (a, b) in own.items()] + [(20, "Clean. Text."), (21, None), (22, ""), (None, shared)]
    rows += [(30, shared + "\n" + sentence(r) + "\n" + shared), rows[3]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("first", F.lit(1))
    got = passages.drop_repeated_passages(docs)
    assert got.columns == ["doc_id", "text", "first", "removed_sentences"]
    texts = {x.doc_id: x.text for x in got.collect()}
    assert got.count() == len(rows)
    assert texts[0] == own[0][0] + shared + own[0][1]
    for i in range(1, 12):
        assert texts[i].split() == "".join(own[i]).split()
    assert (texts[20], texts[21], texts[22], texts[None]) == ("Clean. Text.", None, "", shared)
    assert len(texts[30].split()) < 15
    assert passages.drop_repeated_passages(docs.where("false")).count() == 0


def test_short_runs_may_recur(spark):
    r = random.Random(5)
    rows = [(i, sentence(r) + " Yes. No. " + sentence(r)) for i in range(30)]
    got = passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {x.doc_id: x.text for x in got} == dict(rows)


def test_long_passages_need_no_whole_sentences(spark):
    r = random.Random(6)
    words = lambda n: [f"w{r.randrange(10**6)}" for _ in range(n)]
    rows = []
    for n in range(0, 200, 2):  # 50 words that recur inside other sentences, with one sentence end or none
        shared = words(50)
        if n % 4:
            shared[r.randrange(50)] += "."
        rows += [(n + k, " ".join(words(r.randrange(40)) + shared + words(r.randrange(40)))) for k in (0, 1)]
    got = passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    for x in got:
        lost = len(dict(rows)[x.doc_id].split()) - len(x.text.split())
        assert 12 <= lost <= 50 and x.removed_sentences in (1, 2) if x.doc_id % 2 else lost == x.removed_sentences == 0


def test_a_repeated_word_keeps_its_first_run(spark):
    docs = spark.createDataFrame([(1, "word " * 500)], "doc_id bigint, text string")
    assert 12 <= len(passages.drop_repeated_passages(docs).first().text.split()) < 50
