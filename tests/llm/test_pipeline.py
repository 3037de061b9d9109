"""The corpus pipeline from end to end, on small tables made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    r = random.Random(9)
    said = lambda n: " ".join(f"w{r.randrange(5000)}" for _ in range(n))
    texts = {i: said(120) for i in range(300)}
    for i in range(100):
        texts[i] += " vile slur " + said(5)
    item = said(30) + "? " + said(9) + "."
    texts |= {300: texts[250], 301: texts[250].upper(), 310: said(60) + " " + item + " " + said(60),
              320: "Ask Mr. Anton Berger at anton.berger@mail.example today. " + said(80), 330: None, 331: ""}
    rows = [(i, t, None if i % 50 == 7 else "en", "ab"[i % 2] if i % 9 else None, None if t is None else len(t)) for i, t in texts.items()]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = spark.createDataFrame([(i, 1, int(i < 100)) for i in range(300)], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder, texts


def test_each_stage_takes_effect(spark, tables):
    folder, texts = tables
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.schema.names == docs.schema.names
        kept[name] = {r.doc_id: r.text for r in out.collect()}
        docs = spark.createDataFrame(out.collect(), SCHEMA)
    toxic, distinct, clean, masked = kept.values()
    assert not set(range(100)) & set(toxic) and len(set(range(100, 332)) & set(texts) - set(toxic)) <= 5
    assert len({250, 300, 301} & set(distinct)) == 1 and 310 in distinct and 310 not in clean
    assert set(masked) == set(clean) and "Berger" not in masked[320] and "anton.berger" not in masked[320]
    assert all(masked[i] == texts[i] for i in range(100, 240) if i in masked)
    mixed = corpus_pipeline.run(spark, folder)
    assert set(mixed.select("doc_id").toPandas().doc_id) <= set(masked) and mixed.count() > len(masked)


def test_without_labels_nothing_counts_as_toxic(spark, tables, tmp_path):
    folder, _ = tables
    for name in ("documents", "benchmark", "labels"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        table.where(F.lit(name != "labels")).write.parquet(str(tmp_path / f"{name}.parquet"))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == docs.count()
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
