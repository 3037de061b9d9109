"""Every job that has reference SQL, compared with DuckDB over the same feeds."""

import pytest

from ordermart import jobs
from ordermart.plans import  fact, quality
from ordermart.plans import sql as reference_sql
from ordermart.operators.constraints import check_fits, check_foreign_key, check_not_null, check_range, check_unique
from tests.compare import duckdb_rows, same_rows

ORDERED = {"build_dim_date", "preview_rows", "rule_distinct_order_statuses", "top_late_sellers",
           "agg_fact_vs_staging_items"}


REPORT_JOBS = ("monthly_delivery_performance", "late_rate_by_customer_state", "seller_delivery_scorecard",
               "top_late_sellers", "weekday_purchase_profile", "repeat_buyers", "late_rate_by_route",
               "delivery_estimate_accuracy", "freight_ratio_by_customer_state", "order_status_by_month")


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_report_jobs_build_only_what_they_read(spark, data_dir, name):
    folder = f"{data_dir}/sf0.01"
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duckdb_rows(folder, reference_sql.ORACLES[name])
    assert df.columns == cols
    assert same_rows([tuple(r) for r in df.collect()], expected, ordered=name in ORDERED) == []


@pytest.mark.parametrize("name", [c.name for c in quality.CHECKS])
def test_single_check_jobs(spark, data_dir, name):
    folder = f"{data_dir}/sf0.01"
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duckdb_rows(folder, reference_sql.ORACLES[name])
    assert df.columns == cols
    assert same_rows([tuple(r) for r in df.collect()], expected, ordered=name in ORDERED) == []
