"""Order-aware deduplication and dense keys, against brute force on built rows."""

import random

from pyspark.sql import functions as F

from ordermart.operators.rows import assign_keys, first_non_null, keep_first, keep_last


def test_first_named_seller(spark):
    df = spark.createDataFrame([("o", None, 1), ("o", "s2", 2), ("o", "s3", 3), ("p", None, 1)],
                               "order_id string, seller_id string, _ord long")
    got = dict(df.groupBy("order_id").agg(first_non_null("seller_id", "_ord")).collect())
    assert got == {"o": "s2", "p": None}


def test_keep_first_and_last_follow_order_column_not_storage(spark):
    rows = [("k1", "a", 5), ("k1", "b", 1), ("k1", "c", 9), ("k2", "d", 2), (None, "e", 3), (None, "f", 4)]
    df = spark.createDataFrame(rows, "k string, v string, _ord long").repartition(3)
    first = {r["k"]: r["v"] for r in keep_first(df, ["k"], "_ord").collect()}
    last = {r["k"]: r["v"] for r in keep_last(df, ["k"], "_ord").collect()}
    assert first == {"k1": "b", "k2": "d", None: "e"}
    assert last == {"k1": "c", "k2": "d", None: "f"}


def test_dense_keys_match_sorted_order_at_any_partitioning(spark):
    rnd = random.Random(7)
    ids = list({"".join(rnd.choice("0123456789abcdef") for _ in range(rnd.randint(1, 6))) for _ in range(3000)})
    ids.append(None)
    rnd.shuffle(ids)
    expected = {v: i + 1 for i, v in enumerate([None] + sorted(i for i in ids if i is not None))}
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    for parts in (1, 3, 17):
        got = {r["id"]: r["key"] for r in assign_keys(df.repartition(parts), "key", ["id"],
                                                       num_partitions=parts).collect()}
        assert got == expected


def test_dense_keys_code_point_order(spark):
    ids = ["b", "B", "a", "ä", "Z", "é", "e"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = [r["id"] for r in assign_keys(df, "key", ["id"]).orderBy("key").collect()]
    assert got == sorted(ids)


def test_dense_keys_empty_input(spark):
    df = spark.createDataFrame([], "id string")
    assert assign_keys(df, "key", ["id"]).count() == 0


def test_keys_keep_all_columns(spark):
    df = spark.createDataFrame([("x", 1), ("y", 2)], "id string, v int")
    out = assign_keys(df, "k", ["id"])
    assert out.columns == ["k", "id", "v"]
    assert out.where(F.col("id") == "y").collect()[0]["k"] == 2


def test_lookup_of_known_keys_equals_plain_join(spark):
    from ordermart.operators.joins import lookup_known
    # Unknown, missing, dangling and 100 frequent keys.
    facts = [(f"o{i}", -1 if i % 3 == 0 else None if i % 11 == 0 else i % 101) for i in range(2000)]
    big = spark.createDataFrame(facts, "order_id string, customer_key int")
    custs = spark.createDataFrame([(k, f"st{k}") for k in range(1, 100)], "customer_key int, state string")
    joined = lookup_known(big, custs, "customer_key")
    assert joined.columns == ["order_id", "customer_key", "state"]
    states = {k: f"st{k}" for k in range(1, 100)}
    assert {tuple(r) for r in joined.collect()} == {(o, k, states.get(k)) for o, k in facts}
    assert joined.count() == len(facts)


def test_conform_orders_casts_and_names_missing(spark):
    import pytest
    from pyspark.sql import types as T

    from ordermart.operators.rows import MissingColumns, conform
    schema = T.StructType([T.StructField("b", T.LongType()), T.StructField("a", T.StringType())])
    df = spark.createDataFrame([("x", 1, 2.0)], "a string, b int, extra double")
    out = conform(df, schema)
    assert out.columns == ["b", "a"] and out.schema["b"].dataType == T.LongType()
    with pytest.raises(MissingColumns, match="b, a"):
        conform(spark.createDataFrame([(1,)], "c int"), schema)
