"""The profile of raw feeds."""

from ordermart.plans.profile import profile_columns


def test_profile_finds_extremes_without_sorting_all_values(spark):
    rows = spark.createDataFrame([("b", "1.5"), ("a", "x"), ("b", None), (None, None)], "seller_id string, price string")
    found = profile_columns("items", rows, ["seller_id", "price"])
    assert "Sort [" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [
        ("items", "price", 4, 2, 2, "1.5", "x", 3, 1), ("items", "seller_id", 4, 1, 2, "a", "b", 1, None)]
    assert sorted(map(tuple, profile_columns("items", rows.limit(0), ["seller_id", "price"]).collect())) == [
        ("items", "price", 0, 0, 0, None, None, None, 0), ("items", "seller_id", 0, 0, 0, None, None, None, None)]
