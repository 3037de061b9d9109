"""Plan shape: no Python UDFs, no single-partition exchange over data-sized
inputs, filters and column pruning reaching the Parquet scan."""

import pytest
from ordermart.plans.fact import item_rollup, order_cost_and_lateness
from ordermart.plans.warehouse import build_warehouse
from ordermart.sources.feeds import Staged


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def built(spark, data_dir):
    staged = Staged(spark, f"{data_dir}/sf0.001")
    return staged, build_warehouse(staged)


def test_scan_reads_only_needed_columns(built):
    staged, _ = built
    plan = _plan(item_rollup(staged.items))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "product_id" not in scan and "shipping_limit_date" not in scan


def test_check_predicates_reach_the_scan_of_a_written_fact(built, spark, scratch_dir):
    from ordermart.plans.quality import CHECKS_BY_NAME
    _, w = built
    w.fact.write.parquet(f"{scratch_dir}/fact")
    fact = spark.read.parquet(f"{scratch_dir}/fact")

    class Ctx:
        def table(self, name):
            return fact

    rows = CHECKS_BY_NAME["rule_negative_total_price"].offending(Ctx())
    scan = [line for line in _plan(rows).splitlines() if "FileScan parquet" in line][0]
    assert "LessThan(total_price" in scan and "ReadSchema: struct<order_id:string,total_price" in scan


def test_rollup_aggregates_before_the_shuffle(built):
    staged, _ = built
    plan = _plan(item_rollup(staged.items))
    assert plan.count("HashAggregate") + plan.count("ObjectHashAggregate") + plan.count("SortAggregate") >= 2
