"""What a refresh changed in the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.text import lengthen, shorten
from ordermart.operators.changes import table_changes
from ordermart.operators.joins import lookup_known
from ordermart.plans.warehouse import Warehouse


def _comparable(w: Warehouse) -> dict[str, tuple[str, DataFrame]]:
    """Per table, its id column and its rows without surrogate keys and load times,
    which differ from load to load.  The fact's keys become the ids they stand for.
    All ids are short (see ``short_id``)."""
    fact = shorten(w.fact.drop("order_delivery_key", "dw_load_timestamp"), "order_id")
    out = {}
    for entity, dim in (("customer", w.dim_customer), ("seller", w.dim_seller)):
        key, id_ = f"{entity}_key", f"{entity}_id"
        dim = shorten(dim, *[c for c in (id_, "customer_unique_id") if c in dim.columns])
        out[f"dim_{entity}"] = id_, dim.drop(key, "effective_start_date", "effective_end_date")
        fact = lookup_known(fact, dim.select(key, id_), key).drop(key).withColumnRenamed(id_, key)
    return out | {"fact_order_delivery": ("order_id", fact)}


def warehouse_changes(old: Warehouse, new: Warehouse) -> DataFrame:
    """Every customer, seller and order that was added, removed or changed between
    two versions of the warehouse, with the columns that changed.  Equal versions
    give no rows, even if their surrogate keys and load times differ."""
    before, after = _comparable(old), _comparable(new)
    return lengthen(reduce(DataFrame.unionByName, [
        table_changes(before[t][1], rows, id_).select(F.lit(t).alias("table_name"), "record_id", "change", "changed_columns")
        for t, (id_, rows) in after.items()]), "record_id")
