from pyspark.sql import functions as F

from ordermart.llm import mixing


def fill(sizes, weights, total, cap):
    """Share by weight again and again until no target exceeds its limit."""
    targets, rest, open_ = {}, total, dict(zip(sizes, weights))
    while open_:
        level = rest / sum(open_.values())
        full = [s for s, w in open_.items() if w * level >= cap * sizes[s]]
        if not full:
            return targets | {s: w * level for s, w in open_.items()}
        for s in full:
            targets[s] = cap * sizes[s]
            rest -= targets[s]
            del open_[s]
    return targets


def test_targets(spark):
    for sizes in ([100, 100, 100, 100], [10, 1000, 1000, 5, 300], [7], [0, 50, 0], [0, 0]):
        named = {f"s{i}": n for i, n in enumerate(sizes)}
        weights = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
        table = spark.createDataFrame(list(named.items()), "source string, source_size bigint")
        got = {r.source: r.target for r in mixing.source_targets(table, (5, 2, 1), 1.5, 2.0).collect()}
        want = fill(named, weights, 1.5 * sum(sizes), 2)
        assert all(abs(got[s] - want[s]) < 1e-6 for s in named)


def documents(spark):
    rows = [(i, ("a", "b", None, "c")[min(3, i % 7)], "w " * (i % 50)) for i in range(3000)]
    return spark.createDataFrame(rows + rows[:5] + [(None, "a", None)], "doc_id bigint, source string, text string")


def test_sources_come_near_their_targets(spark):
    docs = documents(spark)
    plan = mixing.schedule(docs.withColumn("target", F.lit("x")), mixing.word_count(F.col("text")), (5, 2, 1))
    rows = plan.select("source", "source_size", "target", "size", "copies").collect()
    assert len(rows) == 3006 and {r.copies for r in rows} <= {0, 1, 2}
    for source in ("a", "b", "c", None):
        own = [r for r in rows if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(own[0].target - sum(r["size"] * r.copies for r in own)) <= 25
    order = [sorted(map(str, x.select("doc_id", "copies").collect())) for x in (plan, plan.repartition(3))]
    assert order[0] == order[1]


def test_the_nearer_total_wins(spark):
    docs = spark.createDataFrame([(i, "a", "w " * 100) for i in range(10)] + [(i + 10, "b", "w " * 100) for i in range(10)]
                                 + [(20, "c", "w " * 1000)], "doc_id bigint, source string, text string")
    plan = mixing.schedule(docs, mixing.word_count(F.col("text")), (5, 2, 1))
    got = {r.source: (r.target, r.taken) for r in
           plan.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()}
    assert 500 < got["c"][0] < 1000 and got["c"][1] == 1000
    assert all(abs(target - taken) <= 50 for source, (target, taken) in got.items() if source != "c")


def test_mix_is_sorted_and_interleaves_sources(spark):
    rows = mixing.mix(documents(spark), (5, 2, 1)).select("source", "finish").collect()
    assert [r.finish for r in rows] == sorted(r.finish for r in rows) and rows[-1].finish < 1.01
    tenth = [r.source for r in rows[: len(rows) // 10]]
    assert {"a", "b", "c", None} == set(tenth)
    assert mixing.mix(documents(spark).where("false"), (5, 2, 1)).count() == 0
