"""Staging, versioned tables and CSV reading."""

import os

import pytest
from pyspark.sql import functions as F

from ordermart.plans.staging import PublishedStaging, stage_raw_files
from ordermart.sources import store
from ordermart.sources.csv import read_raw_csv
from ordermart.sources.jdbc import in_one_transaction, swap_statements
from ordermart.sources.feeds import FeedError
from tests.feeds import feed_frame, seller, standard_feeds, write_feeds


def test_replace_twice_keeps_one_copy_and_readers_see_old_until_publish(spark, scratch_dir):
    rows = feed_frame(spark, "raw_sellers", [seller("a", "1", ord_=0), seller("a", "1", ord_=1)])
    assert store.read_table(spark, scratch_dir, "t") is None
    store.replace_table(rows, scratch_dir, "t")
    store.replace_table(rows, scratch_dir, "t")
    assert store.read_table(spark, scratch_dir, "t").count() == 2
    v = store.write_version(rows.limit(1), scratch_dir, "t")
    assert store.read_table(spark, scratch_dir, "t").count() == 2  # written, not yet published
    store.publish(spark, scratch_dir, "t", v)
    assert store.read_table(spark, scratch_dir, "t").count() == 1


def test_stage_statuses_and_isolation(spark, scratch_dir, tmp_path):
    src = str(tmp_path / "src")
    feeds = standard_feeds()
    feeds["sellers"] = [seller("s" * 40, "01001")]  # too long for its column
    feeds.pop("geolocation")                         # absent source
    write_feeds(spark, src, **feeds)
    got = {r.table_name: (r.status, r.row_count) for r in stage_raw_files(spark, src, scratch_dir).collect()}
    assert got == {"stg_orders": ("loaded", 4), "stg_order_items": ("loaded", 4), "stg_customers": ("loaded", 3),
                   "stg_sellers": ("failed", None), "stg_geolocation": ("skipped", None)}
    staged = PublishedStaging(spark, scratch_dir)
    assert staged.orders.count() == 4
    with pytest.raises(FileNotFoundError):
        staged.table("stg_sellers")


def test_stage_keeps_text_and_maps_tokens(spark, scratch_dir, tmp_path):
    src = str(tmp_path / "src")
    feeds = standard_feeds()
    feeds["customers"] = [("c1", "u1", "01001", " Tab\t", "NA", 0), ("c2", "u2", "", "null", "N/A", 1),
                          ("c3", "u3", "00007", "na", " N", 2)]
    write_feeds(spark, src, **feeds)
    stage_raw_files(spark, src, scratch_dir)
    rows = sorted(tuple(r)[:5] for r in PublishedStaging(spark, scratch_dir).customers.collect())
    assert rows == [("c1", "u1", "01001", " Tab\t", None), ("c2", "u2", None, None, None),
                    ("c3", "u3", "00007", "na", " N")]


def _write(path, text, bom=False, crlf=False):
    data = text.replace("\n", "\r\n") if crlf else text
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(("﻿" if bom else "") + data)


def test_csv_binds_by_header_name(spark, tmp_path):
    a, b = tmp_path / "a", tmp_path / "b"
    a.mkdir()
    b.mkdir()
    _write(a / "part1.csv",
           'order_id,customer_id,order_status,_ord\n'
           'o1,"c""1",delivered,1\n'
           'o2,,NA,2\n', bom=True, crlf=True)
    _write(b / "part2.csv",
           '_ord,order_status,order_purchase_timestamp,order_id\n'
           '3,"shipped, late",2018-01-01 00:00:00,01001\n')
    rows = read_raw_csv(spark, [str(a), str(b)], "stg_orders").orderBy("_ord").collect()
    got = [(r.order_id, r.customer_id, r.order_status, r.order_purchase_timestamp, r._ord) for r in rows]
    assert got == [("o1", 'c"1', "delivered", None, 1), ("o2", None, None, None, 2),
                   ("01001", None, "shipped, late", "2018-01-01 00:00:00", 3)]


def test_csv_unknown_column_fails(spark, tmp_path):
    _write(tmp_path / "x.csv", "order_id,surprise,_ord\no1,1,1\n")
    with pytest.raises(FeedError):
        read_raw_csv(spark, [str(tmp_path / "x.csv")], "stg_orders")


def test_missing_path_lists_nothing(spark, tmp_path):
    assert not os.path.exists(tmp_path / "none")
    with pytest.raises(Exception):
        read_raw_csv(spark, [str(tmp_path / "none")], "stg_orders").collect()


def test_create_tables_twice_gives_empty_typed_tables(spark, tmp_path):
    from ordermart.schemas import WAREHOUSE_SCHEMAS
    from ordermart.sources.catalog import create_warehouse_tables
    src = str(tmp_path / "src")
    write_feeds(spark, src, **standard_feeds())
    listing = create_warehouse_tables(spark, src, str(tmp_path / "cat"))
    rows = {(r.table_name, r.position): (r.column_name, r.data_type) for r in listing.collect()}
    assert rows[("stg_orders", 1)] == ("order_id", "string")
    assert rows[("stg_orders", 9)] == ("_ord", "bigint") and rows[("stg_orders", 10)] == ("_load_timestamp", "timestamp_ntz")
    assert rows[("fact_order_delivery", 15)] == ("time_to_approve_hours", "decimal(10,2)")
    assert rows[("dim_date", 3)] == ("day_of_week", "smallint")
    assert len(rows) == 39 + sum(len(s.fields) for s in WAREHOUSE_SCHEMAS.values())
    spark.sql("INSERT INTO staging.stg_sellers VALUES ('s', '1', 'c', 'st', 1, TIMESTAMP_NTZ'2024-01-01 00:00:00')")
    assert spark.table("staging.stg_sellers").count() == 1
    create_warehouse_tables(spark, src, str(tmp_path / "cat"))
    assert spark.table("staging.stg_sellers").count() == 0
    assert spark.table("dwh.fact_order_delivery").count() == 0


def test_csv_multi_line_fields_when_asked(spark, tmp_path):
    _write(tmp_path / "m.csv", 'order_id,order_status,_ord\no1,"two\nlines",1\n')
    rows = read_raw_csv(spark, [str(tmp_path / "m.csv")], "stg_orders", multi_line=True).collect()
    assert [(r.order_id, r.order_status) for r in rows] == [("o1", "two\nlines")]


def test_rows_without_position_follow_their_place_in_the_files(spark, tmp_path):
    n = 3000
    rows = [(f"id{i}", f"line one\nline \"two\" {i}" if i % 7 == 0 else "x") for i in range(n)]
    text = ['seller_id,seller_city'] + ['%s,"%s"' % (a, b.replace('"', '""')) for a, b in rows]
    folder = tmp_path / "with space"
    folder.mkdir()
    _write(folder / "b.csv", "\n".join(text[:1] + text[2001:]) + "\n")
    _write(folder / "a.csv", "\n".join(text[:2001]) + "\n")
    got = read_raw_csv(spark, [str(folder)], "stg_sellers", multi_line=True)
    assert [(r.seller_id, r.seller_city) for r in got.sort("_ord").collect()] == rows

    plain = tmp_path / "plain.csv"
    _write(plain, "seller_id\n" + "".join(f"id{i}\n" for i in range(n)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_raw_csv(spark, [str(plain)], "stg_sellers")
        assert got.rdd.getNumPartitions() > 1
        assert [r.seller_id for r in got.sort("_ord").collect()] == [f"id{i}" for i in range(n)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got.select("_ord").distinct().count() == n


def test_parquet_feed_without_position(spark, tmp_path):
    from ordermart.sources.feeds import read_feed
    rows = feed_frame(spark, "raw_sellers", [seller(f"s{i:02d}", "1", ord_=i) for i in range(50)])
    rows.coalesce(1).sortWithinPartitions("_ord").drop("_ord").write.parquet(str(tmp_path / "raw_sellers.parquet"))
    got = read_feed(spark, str(tmp_path), "raw_sellers").sort("_ord").collect()
    assert [r.seller_id for r in got] == [f"s{i:02d}" for i in range(50)]


def test_csv_files_without_line_breaks_are_split(spark, tmp_path):
    folder = tmp_path / "big one"
    folder.mkdir()
    text = ["seller_id,seller_city"] + [f'{i},"a ""b"", {i}"' for i in range(20_000)]
    _write(folder / "a.csv", "\n".join(text) + "\n")
    _write(folder / "b.csv", 'seller_id,seller_city\nlast,"two\nlines"\nend,x\n')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        got = read_raw_csv(spark, [str(folder)], "stg_sellers", multi_line=True)
        assert got.where("seller_id <> 'last'").select(F.spark_partition_id()).distinct().count() > 4
        rows = got.orderBy("_ord").select("seller_id", "seller_city").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [tuple(r) for r in rows] == [(str(i), f'a "b", {i}') for i in range(20_000)] + [("last", "two\nlines"), ("end", "x")]


class Connection:
    """Stands in for a JDBC connection and keeps what it was told."""

    def __init__(self, fails_at=None):
        self.log, self.fails_at = [], fails_at

    def createStatement(self):
        return self

    def executeUpdate(self, sql):
        if sql == self.fails_at:
            raise RuntimeError(sql)
        self.log.append(sql)

    def __getattr__(self, name):
        return lambda *args: self.log.append((name, *args))


def test_database_rows_are_swapped_in_one_transaction():
    swap = swap_statements("dwh.t", "dwh.t__new", ["a", "b"])
    assert swap == ["DELETE FROM dwh.t", "INSERT INTO dwh.t (a, b) SELECT a, b FROM dwh.t__new"]
    good, bad = Connection(), Connection(fails_at=swap[1])
    in_one_transaction(good, swap)
    assert good.log == [("setAutoCommit", False), *swap, ("commit",), ("close",)]
    with pytest.raises(RuntimeError):
        in_one_transaction(bad, swap)
    assert bad.log == [("setAutoCommit", False), swap[0], ("rollback",), ("close",)]
