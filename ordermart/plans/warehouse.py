"""Build the four warehouse tables from the staged feeds."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ordermart.operators.concurrent import run_all
from ordermart.operators.rows import materialize, store_small
from ordermart.plans.calendar import CALENDAR_END, CALENDAR_START, build_dim_date
from ordermart.plans.dimensions import build_dim_customer, build_dim_seller, build_geo_map
from ordermart.plans.fact import build_fact_order_delivery, order_keys
from ordermart.sources.feeds import DEFAULT_LOAD_TS, Staged
from ordermart.sources.paths import work_dir

TABLES = ("dim_date", "dim_customer", "dim_seller", "fact_order_delivery")


@dataclass
class Warehouse:
    dim_date: DataFrame
    dim_customer: DataFrame
    dim_seller: DataFrame
    fact: DataFrame

    def table(self, name: str) -> DataFrame:
        return {
            "dim_date": self.dim_date,
            "dim_customer": self.dim_customer,
            "dim_seller": self.dim_seller,
            "fact_order_delivery": self.fact,
        }[name]

    def items(self):
        return [(t, self.table(t)) for t in TABLES]


def build_warehouse(staged: Staged, load_ts: dt.datetime = DEFAULT_LOAD_TS,
                    start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
                    materialized: bool = True) -> Warehouse:
    """Calendar, geo map, both dimensions and the fact.

    The geo map is stored once and shared by both dimensions, and each
    dimension is materialized by its key assignment.  So is the fact, to be
    scanned again cheaply, unless ``materialized`` is false: a caller that
    writes it as a table then computes and writes it once.  Independent parts
    (calendar and geo map, then the two dimensions and the fact's keys) run as
    concurrent jobs.
    """
    spark = staged.spark
    work_dir(spark)
    dim_date, geo = run_all([lambda: materialize(build_dim_date(spark, start, end)),
                             lambda: store_small(build_geo_map(staged.geolocation))])
    dim_customer, dim_seller, keys = run_all([lambda: build_dim_customer(staged.customers, geo, load_ts),
                                              lambda: build_dim_seller(staged.sellers, geo, load_ts),
                                              lambda: order_keys(staged.orders, staged.items)])
    fact = build_fact_order_delivery(staged.orders, staged.items, dim_date, dim_customer,
                                     dim_seller, load_ts, keys)
    return Warehouse(dim_date, dim_customer, dim_seller, materialize(fact) if materialized else fact)


def read_warehouse(read) -> Warehouse:
    """A warehouse from a reader callable ``read(table_name) -> DataFrame``."""
    return Warehouse(*(read(t) for t in TABLES))
