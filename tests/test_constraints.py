"""Load-time constraints on small built tables."""

from decimal import Decimal

from pyspark.sql import functions as F

from ordermart.operators.constraints import (
    check_fits,
    check_foreign_key,
    check_not_null,
    check_range,
    check_unique,
    violating_rows,
)
from ordermart.plans.calendar import build_dim_date
from ordermart.plans.warehouse import build_warehouse
from ordermart.sources.feeds import Staged
from tests.feeds import feed_frame, seller, standard_feeds, write_feeds


def _tables(spark, folder):
    write_feeds(spark, folder, **standard_feeds())
    return dict(build_warehouse(Staged(spark, folder)).items())


def test_clean_tables_hold_every_rule(spark, tmp_path):
    t = _tables(spark, str(tmp_path))
    nn = check_not_null(t).collect()
    assert len(nn) == 40 and all(r.null_count == 0 for r in nn)
    assert all(r.duplicate_rows == 0 for r in check_unique(t).collect())
    assert all(r.violations == 0 for r in check_foreign_key(t).collect())
    assert all(r.violations == 0 for r in check_range(t["dim_date"]).collect())
    assert all(violating_rows(n, t).count() == 0 for n in t)


def test_broken_rows_are_counted(spark, tmp_path):
    t = _tables(spark, str(tmp_path))
    f = t["fact_order_delivery"]
    o1 = F.col("order_id") == "o1"
    f = f.withColumn("customer_key", F.when(o1, F.lit(-1)).otherwise(F.col("customer_key"))) \
        .withColumn("order_status", F.when(o1, F.lit(None)).otherwise(F.col("order_status"))) \
        .unionByName(f.where(F.col("order_id") == "o2"))
    t["fact_order_delivery"] = f
    t["dim_date"] = t["dim_date"].withColumn(
        "month_number", F.when(F.col("date_key") == 20160101, F.lit(13).cast("short")).otherwise(F.col("month_number")))
    nn = {(r.table_name, r.column_name): r.null_count for r in check_not_null(t).collect()}
    assert nn[("fact_order_delivery", "order_status")] == 1
    uq = {(r.table_name, r.key_columns): r.duplicate_rows for r in check_unique(t).collect()}
    assert uq[("fact_order_delivery", "order_id")] == 2
    assert uq[("fact_order_delivery", "order_delivery_key")] == 2
    fk = {r.column_name: r.violations for r in check_foreign_key(t).collect()}
    assert fk["customer_key"] == 1
    assert {r.column_name: r.violations for r in check_foreign_key(t, allow_unknown=True).collect()}["customer_key"] == 0
    rng = {r.column_name: r.violations for r in check_range(t["dim_date"]).collect()}
    assert rng["month_number"] == 1 and rng["quarter"] == 0
    assert violating_rows("fact_order_delivery", t).count() == 3  # o1 once, both o2 rows
    assert violating_rows("fact_order_delivery", t, allow_unknown=True).count() == 3
    assert violating_rows("dim_date", t).count() == 1


def test_rows_stay_in_place_while_violations_are_counted(spark, tmp_path):
    t = _tables(spark, str(tmp_path))
    t["fact_order_delivery"] = t["fact_order_delivery"].withColumn(
        "seller_key", F.when(F.col("order_id") == "o1", F.lit(-1)).otherwise(F.col("seller_key")))
    rows = violating_rows("fact_order_delivery", t)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert not any(f"hashpartitioning({k}#" in plan for k in ("order_id", "order_delivery_key", "seller_key"))
    assert [r.order_id for r in rows.collect()] == ["o1"]
    assert violating_rows("fact_order_delivery", t, allow_unknown=True).count() == 0


def test_fits_allows_trailing_spaces_only(spark):
    stg = feed_frame(spark, "raw_sellers", [seller("s" * 32 + "   ", "01001"), seller("s" * 33, "1"),
                                            seller("x", "010011"), seller("y", None)])
    got = {r.column_name: r.too_long for r in check_fits({"stg_sellers": stg}, {}).collect()}
    assert got == {"seller_id": 1, "seller_zip_code_prefix": 1, "seller_city": 0, "seller_state": 0}


def test_fits_decimal_overflow(spark):
    fact = spark.createDataFrame([(Decimal("99999999.99"),), (Decimal("100000000.00"),), (Decimal("-100000000.00"),)],
                                 "total_price decimal(12,2)")
    got = {r.column_name: (r.max_length, r.too_long) for r in
           check_fits({}, {"fact_order_delivery": fact}).collect()}
    assert got == {"total_price": (None, 2)}


def test_calendar_ranges_hold(spark):
    assert [r.violations for r in check_range(build_dim_date(spark)).collect()] == [0] * 6


def test_totals_too_large_for_the_fact_are_counted(spark, tmp_path):
    from ordermart import jobs
    from tests.feeds import item, standard_feeds, write_feeds
    feeds = standard_feeds()
    feeds["order_items"] = feeds["order_items"] + [item("o2", "2", "s2", "150000000.00", ord_=9)]
    got = jobs.constraint_fits(spark, write_feeds(spark, str(tmp_path / "src"), **feeds))
    assert {(r.column_name, r.too_long) for r in got.where("too_long > 0").collect()} == {("total_price", 1)}
