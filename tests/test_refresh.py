"""The full refresh: publish on success, refuse and keep the old tables otherwise."""

import os

from ordermart.plans.quarantine import rejected_orders
from ordermart.plans.refresh import published_warehouse, refresh_warehouse
from ordermart.schemas import FEEDS
from ordermart.sources import store
from tests.feeds import order, standard_feeds, write_feeds


def _sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_publish_then_refuse_keeps_previous(spark, tmp_path):
    good = str(tmp_path / "good")
    write_feeds(spark, good, **standard_feeds())
    target = str(tmp_path / "target")
    r1 = refresh_warehouse(spark, good, target)
    assert r1.published, r1.tables
    assert [t[2] for t in r1.tables] == [0, 0, 0, 0]
    first = {t: _sorted_rows(df) for t, df in published_warehouse(spark, target).items()}

    # A repeated order aborts the load: the fact's order_id rule breaks.
    bad = str(tmp_path / "bad")
    feeds = standard_feeds()
    feeds["orders"] = feeds["orders"] + [order("o1", "c2", ord_=9)]
    write_feeds(spark, bad, **feeds)
    r2 = refresh_warehouse(spark, bad, target)
    assert not r2.published
    assert dict((t[0], t[2]) for t in r2.tables)["fact_order_delivery"] == 2
    after = {t: _sorted_rows(df) for t, df in published_warehouse(spark, target).items()}
    assert after == first

    # Refreshing the good input again gives the same tables and keys.
    r3 = refresh_warehouse(spark, good, target)
    assert r3.published
    again = {t: _sorted_rows(df) for t, df in published_warehouse(spark, target).items()}
    assert again == first


def test_unknown_keys_block_unless_allowed(spark, tmp_path):
    src = str(tmp_path / "src")
    feeds = standard_feeds()
    feeds["orders"] = feeds["orders"] + [order("o9", "nobody", ord_=9)]
    feeds["order_items"] = feeds["order_items"] + [("o9", "1", "p", "s1", "x", "1.00", "1.00", 9)]
    write_feeds(spark, src, **feeds)
    blocked = refresh_warehouse(spark, src, str(tmp_path / "t1"))
    assert not blocked.published
    allowed = refresh_warehouse(spark, src, str(tmp_path / "t2"), allow_unknown=True)
    assert allowed.published
    assert {c.name: c.status for c in allowed.checks}["key_unknown_customer"] == "INFO"


def test_stopped_run_resumes_with_same_result(spark, tmp_path):
    src = str(tmp_path / "src")
    write_feeds(spark, src, **standard_feeds())

    class Stop(Exception):
        pass

    def stop(step):
        if step == "written:dim_customer":
            raise Stop()

    target = str(tmp_path / "target")
    try:
        refresh_warehouse(spark, src, target, run_id="r1", on_step=stop)
    except Stop:
        pass
    resumed = refresh_warehouse(spark, src, target, run_id="r1")
    fresh = refresh_warehouse(spark, src, str(tmp_path / "other"))
    assert resumed.tables == fresh.tables
    a = {t: _sorted_rows(df) for t, df in published_warehouse(spark, target).items()}
    b = {t: _sorted_rows(df) for t, df in published_warehouse(spark, str(tmp_path / "other")).items()}
    assert a == b


def test_stop_between_publishes(spark, tmp_path):
    old_src, new_src = str(tmp_path / "old"), str(tmp_path / "new")
    write_feeds(spark, old_src, **standard_feeds())
    feeds = standard_feeds()
    feeds["orders"] = feeds["orders"] + [order("o9", "c2", ord_=9)]
    feeds["order_items"] = feeds["order_items"] + [("o9", "1", "p", "s2", "x", "3.00", "1.00", 9)]
    write_feeds(spark, new_src, **feeds)
    target = str(tmp_path / "target")
    assert refresh_warehouse(spark, old_src, target).published
    before = {t: _sorted_rows(df) for t, df in published_warehouse(spark, target).items()}

    class Stop(Exception):
        pass

    def stop(step):
        if step == "published:dim_customer":
            raise Stop()

    try:
        refresh_warehouse(spark, new_src, target, run_id="r2", on_step=stop)
    except Stop:
        pass
    middle = {t: _sorted_rows(df) for t, df in published_warehouse(spark, target).items()}
    assert middle["fact_order_delivery"] == before["fact_order_delivery"]  # not yet republished
    resumed = refresh_warehouse(spark, new_src, target, run_id="r2")
    assert resumed.published
    after = {t: _sorted_rows(df) for t, df in published_warehouse(spark, target).items()}
    fresh = refresh_warehouse(spark, new_src, str(tmp_path / "fresh"))
    assert after == {t: _sorted_rows(df) for t, df in published_warehouse(spark, str(tmp_path / "fresh")).items()}
    assert len(after["fact_order_delivery"]) == len(before["fact_order_delivery"]) + 1
    assert fresh.tables == resumed.tables


def test_command_line_exit_status(spark, tmp_path):
    from ordermart.__main__ import main
    src = str(tmp_path / "src")
    write_feeds(spark, src, **standard_feeds())
    target = str(tmp_path / "target")
    assert main(["refresh", "--source", src, "--target", target]) == 0
    assert main(["checks", "--target", target]) == 0
    added = tmp_path / "added.json"
    added.write_text('[["no_orders", "expect_zero", "SELECT count(*) FROM dwh.fact_order_delivery"]]')
    assert main(["checks", "--target", target, "--added", str(added)]) == 1
    bad = str(tmp_path / "bad")
    feeds = standard_feeds()
    feeds["order_items"] = feeds["order_items"] + [("o2", "2", "p", "s2", "x", "-50.00", "1.00", 9)]
    write_feeds(spark, bad, **feeds)
    assert main(["refresh", "--source", bad, "--target", str(tmp_path / "t2")]) == 1  # negative total price


def test_a_run_takes_over_only_its_own_tables(spark, scratch_dir):
    assert [store.version_prefix(store.new_version_id(r)) for r in ("day-1", "day-10", "day")] == ["day-1", "day-10", "day"]
    for run in ("day-1", "day-10"):
        store.write_version(spark.range(3), scratch_dir, "t", store.new_version_id(run))
    assert len(store.completed_versions(spark, scratch_dir, "t", "day-1")) == 1
    assert store.completed_versions(spark, scratch_dir, "t", "day") == []


def test_nothing_is_published_after_a_failed_feed(spark, data_dir, scratch_dir):
    src, target = f"{scratch_dir}/feeds", f"{scratch_dir}/target"
    for feed in FEEDS:
        spark.read.parquet(f"{data_dir}/sf0.001/{feed}.parquet").write.parquet(f"{src}/{feed}.parquet")
    # An unreadable extract, made up for the test.
    broken = f"{scratch_dir}/broken"
    os.makedirs(f"{broken}/raw_sellers.parquet")
    with open(f"{broken}/raw_sellers.parquet/part-0.parquet", "w") as f:
        f.write("not a table")
    for feed in set(FEEDS) - {"raw_sellers"}:
        os.symlink(f"{src}/{feed}.parquet", f"{broken}/{feed}.parquet")
    result = refresh_warehouse(spark, broken, target, allow_unknown=True)
    assert {t: s for t, s, _, _ in result.staging}["stg_sellers"] == "failed"
    assert [s for _, s, _, _ in result.staging].count("loaded") == 4
    assert not result.published and result.overall_status == "ERROR"
    assert result.tables_frame(spark).where("published").count() == 0


def test_csv_extracts_give_the_same_tables_and_names(spark, tmp_path):
    from ordermart.plans.refresh import load_from_extracts
    from ordermart.sources.feeds import DEFAULT_LOAD_TS
    parquet, csv = str(tmp_path / "parquet"), str(tmp_path / "csv")
    write_feeds(spark, parquet, **standard_feeds())
    for feed in FEEDS:
        (spark.read.parquet(f"{parquet}/{feed}.parquet").coalesce(1).sortWithinPartitions("_ord").drop("_ord")
         .write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
         .csv(f"{csv}/{feed}.csv"))
    a = refresh_warehouse(spark, parquet, str(tmp_path / "t1"))
    for _ in range(2):  # the second load points the names to its own tables
        b = load_from_extracts(spark, csv, str(tmp_path / "t2"), DEFAULT_LOAD_TS)
        assert b.published
        for t, df in a.warehouse.items():
            assert _sorted_rows(spark.table(f"dwh.{t}")) == _sorted_rows(df)
    assert spark.table("staging.stg_orders").count() == 4


def test_quarantine_sets_bad_orders_aside_and_publishes_the_rest(spark, tmp_path):
    from ordermart.plans.quarantine import REJECTED
    feeds = standard_feeds()
    feeds["orders"][1] = order("o2", "nobody", purchased="not-a-date", ord_=1)
    root = str(tmp_path / "w")
    r = refresh_warehouse(spark, write_feeds(spark, str(tmp_path / "src"), **feeds), root, quarantine=True)
    assert r.published and len(r.checks) == 28
    fact, rejected = (store.read_table(spark, f"{root}/dwh", t) for t in ("fact_order_delivery", REJECTED))
    assert sorted(x.order_id for x in fact.collect()) == ["o1", "o3"]
    assert [(x.order_id, sorted(x.rejected_columns)) for x in rejected.collect()] == [("o2", ["customer_key", "purchase_date_key"])]


def test_violations_outside_the_fact_still_refuse_publishing(spark, tmp_path):
    feeds = standard_feeds()
    feeds["customers"].append(("c9", None, "01001", "x", "xx", 9))  # a required column of the dimension
    root = str(tmp_path / "w")
    r = refresh_warehouse(spark, write_feeds(spark, str(tmp_path / "src"), **feeds), root, quarantine=True)
    assert not r.published and store.read_table(spark, f"{root}/dwh", "fact_order_delivery") is None


def test_own_checks_run_when_publishing_is_refused(spark, tmp_path):
    from ordermart import jobs
    feeds = standard_feeds()
    feeds["orders"][1] = order("o2", "c2", purchased="not-a-date", ord_=1)
    databases = {d.name for d in spark.catalog.listDatabases()}
    got = jobs.run_quality_checks_with(spark, write_feeds(spark, str(tmp_path), **feeds), [
        ("undated", "expect_zero", "SELECT count(*) FROM dwh.fact_order_delivery f WHERE f.purchase_date_key IS NULL"),
        ("orders", "compare_count", "SELECT count(*) FROM dwh.fact_order_delivery", "SELECT count(*) FROM staging.stg_orders")])
    rows = {r.name: r.status for r in got.collect()}
    assert len(rows) == 30 and rows["undated"] == rows["key_null_purchase_date"] == "FAIL" and rows["orders"] == "FAIL"
    assert {d.name for d in spark.catalog.listDatabases()} == databases


def test_only_rejected_orders_are_shuffled(spark, tmp_path):
    texts = "order_id string, customer_id string, order_purchase_timestamp string, order_estimated_delivery_date string, _ord long"
    orders = spark.createDataFrame([("o1", "c1", "x", "y", 1), ("o2", "c2", None, None, 2)], texts)
    items = spark.createDataFrame([("o1", "1", "s1", "1", "1", 1)],
                                  "order_id string, order_item_id string, seller_id string, price string, freight_value string, _ord long")
    spark.createDataFrame([("o1", ["seller_key", "total_price"])], "order_id string, rejected_columns array<string>").write.parquet(
        str(tmp_path / "rejected"))
    found = rejected_orders(spark.read.parquet(str(tmp_path / "rejected")), orders, items)
    assert sorted(map(tuple, found.collect()), key=str) == [("o1", "seller_key", "s1"), ("o1", "total_price", None)]
    assert found._jdf.queryExecution().executedPlan().toString().count("LeftSemi, BuildRight") >= 2
