"""Check kinds, the runner's error isolation and the summary."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermart.operators.checks import (
    EXPECT_EMPTY_DATAFRAME,
    EXPECT_ZERO,
    REPORT_COUNT,
    Check,
    compare_aggregates_frame,
    results_frame,
    run_checks,
    summarize,
)
from ordermart.plans.quality import CHECKS, CheckContext, run_quality_checks
from ordermart.plans.warehouse import Warehouse, build_warehouse
from ordermart.sources.feeds import Staged
from tests.feeds import item, standard_feeds, write_feeds


class Ctx:
    def __init__(self, tables):
        self.tables = tables

    def table(self, name):
        return self.tables[name]


@pytest.fixture
def fact(spark):
    rows = [(f"o{i}", -1 if i < 8 else 3, i) for i in range(10)]
    return spark.createDataFrame(rows, "order_id string, customer_key int, v int")


def test_fused_counts_and_five_samples(spark, fact):
    checks = [
        Check("unknown", EXPECT_ZERO, "d", predicate=lambda c: F.col("customer_key") == -1),
        Check("report", REPORT_COUNT, "d", predicate=lambda c: F.col("customer_key") == -1),
        Check("listed", EXPECT_EMPTY_DATAFRAME, "d", predicate=lambda c: F.col("v") >= 7,
              columns=("order_id", "v")),
    ]
    res = {r.name: r for r in run_checks(checks, Ctx({"fact_order_delivery": fact}))}
    assert (res["unknown"].status, res["unknown"].found, len(res["unknown"].sample)) == ("FAIL", 8, 5)
    assert (res["report"].status, res["report"].found) == ("INFO", 8)
    assert (res["listed"].status, res["listed"].found) == ("FAIL", 3)


def test_error_is_isolated(spark, fact):
    def broken(ctx):
        raise RuntimeError("boom")

    checks = [
        Check("bad_column", EXPECT_ZERO, "d", predicate=lambda c: F.col("no_such_column").isNull()),
        Check("good", EXPECT_ZERO, "d", predicate=lambda c: F.col("v") < 0),
        Check("raises", EXPECT_EMPTY_DATAFRAME, "d", rows=broken),
        Check("odd_kind", "no_such_kind", "d", rows=broken),
    ]
    res = {r.name: r.status for r in run_checks(checks, Ctx({"fact_order_delivery": fact}))}
    assert res == {"bad_column": "ERROR", "good": "PASS", "raises": "ERROR", "odd_kind": "ERROR"}


def test_summary_precedence(spark):
    def summary(statuses):
        df = spark.createDataFrame([(f"c{i}", "k", s, None, "", 0.0) for i, s in enumerate(statuses)],
                                   "name string, check_type string, status string, found long, "
                                   "message string, duration_seconds double")
        return summarize(df).collect()[0]
    assert summary(["ERROR", "FAIL"]).overall_status == "ERROR"
    assert summary(["FAIL", "ERROR"]).overall_status == "ERROR"
    assert summary(["PASS", "WARNING", "INFO"]).overall_status == "WARNING"
    assert summary(["INFO", "PASS"]).overall_status == "PASS"
    s = summary(["PASS", "FAIL", "WARNING", "ERROR", "INFO", "INFO"])
    assert (s.pass_count, s.fail_count, s.warning_count, s.error_count, s.info_count) == (1, 1, 1, 1, 2)


def test_aggregate_tolerance(spark):
    dwh = spark.createDataFrame([(Decimal("10.00"), Decimal("5.00"))], "a decimal(10,2), b decimal(10,2)")
    stg = spark.createDataFrame([(Decimal("10.01"), Decimal("5.02"))], "a decimal(10,2), b decimal(10,2)")
    got = {r.metric: r.status for r in compare_aggregates_frame(dwh, stg, Decimal("0.01")).collect()}
    assert got == {"a": "PASS", "b": "FAIL"}


def test_suite_on_clean_small_warehouse(spark, tmp_path):
    write_feeds(spark, str(tmp_path), **standard_feeds())
    staged = Staged(spark, str(tmp_path))
    w = build_warehouse(staged)
    results = run_quality_checks(CheckContext(w, staged))
    assert [r.name for r in results] == [c.name for c in CHECKS] and len(results) == 28
    status = {r.name: r.status for r in results}
    assert status["count_fact_vs_staging_orders"] == "PASS"
    assert status["agg_fact_vs_staging_items"] == "PASS"
    assert status["key_unknown_customer"] == "INFO"
    assert status["rule_distinct_order_statuses"] == "INFO"
    assert all(s in ("PASS", "INFO") for s in status.values()), status
    frame = results_frame(spark, results)
    assert frame.count() == 28


def test_strict_money_reconciliation_errors_on_junk(spark, tmp_path):
    feeds = standard_feeds()
    feeds["order_items"] = feeds["order_items"] + [item("o2", "2", "s2", "abc", "1.00", 9)]
    write_feeds(spark, str(tmp_path), **feeds)
    staged = Staged(spark, str(tmp_path))
    w = build_warehouse(staged)
    lenient = {r.name: r.status for r in run_quality_checks(CheckContext(w, staged))}
    strict = {r.name: r.status for r in run_quality_checks(CheckContext(w, staged, strict=True))}
    assert lenient["agg_fact_vs_staging_items"] == "PASS"
    assert strict["agg_fact_vs_staging_items"] == "ERROR"
    assert strict["null_total_price"] == "PASS"


def test_damaged_rows_fire_checks(spark, tmp_path):
    write_feeds(spark, str(tmp_path), **standard_feeds())
    staged = Staged(spark, str(tmp_path))
    w = build_warehouse(staged)
    f = w.fact
    bad = f.withColumn("customer_key", F.when(F.col("order_id") == "o1", F.lit(999)).otherwise(F.col("customer_key"))) \
        .withColumn("total_price", F.when(F.col("order_id") == "o2", F.lit(None)).otherwise(F.col("total_price"))) \
        .unionByName(f.where(F.col("order_id") == "o3"))
    damaged = Warehouse(w.dim_date, w.dim_customer, w.dim_seller, bad)
    status = {r.name: r.status for r in run_quality_checks(CheckContext(damaged, staged))}
    assert status["key_orphan_customer"] == "FAIL"
    assert status["null_total_price"] == "FAIL"
    assert status["duplicate_fact_orders"] == "FAIL"
    assert status["agg_fact_vs_staging_items"] == "FAIL"


def test_checks_given_as_sql(spark):
    from ordermart.operators.checks import run_checks, sql_check
    spark.range(3).createOrReplaceTempView("three")
    one, two = "SELECT count(*) FROM three WHERE id = 1", "SELECT count(*) FROM three"
    given = [("none", "expect_zero", one + " AND id = 2"), ("some", "expect_zero", one),
             ("warn", "expect_zero_or_warning", one), ("info", "report_count", two),
             ("rows", "report_dataframe", "SELECT id FROM three"), ("empty", "expect_empty_dataframe", "SELECT * FROM three"),
             ("same", "compare_count", two, two), ("differ", "compare_count", one, two),
             ("totals", "compare_aggregates", "SELECT 1.001 AS a", "SELECT 1 AS a"),
             ("column", "report_count", "SELECT count(nothing) FROM three"), ("kind", "expect_some", two)]
    got = {r.name: (r.status, r.found) for r in run_checks([sql_check(spark, *c) for c in given], None)}
    assert got == {"none": ("PASS", 0), "some": ("FAIL", 1), "warn": ("WARNING", 1), "info": ("INFO", 3),
                   "rows": ("INFO", 3), "empty": ("FAIL", 3), "same": ("PASS", None), "differ": ("FAIL", None),
                   "totals": ("PASS", None), "column": ("ERROR", None), "kind": ("ERROR", None)}
