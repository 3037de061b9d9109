"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.tables import saved


def _total(labels: DataFrame):
    return labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a``, ``b``);
    ``component`` is the smallest node that links lead to, itself included.

    Each pass lowers a node's label to the smallest one among its neighbours,
    hooks the neighbours' roots onto each other and halves the way to the root,
    so a chain of n nodes takes about log n passes.  Labels only fall, so an
    unchanged sum means that all are final.  Links and labels stay in tables;
    only that sum reaches the driver.  Links with a NULL end are ignored.
    """
    links = saved(links.select("a", "b").where("a <> b"), "links")
    ends = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    labels = saved(ends.groupBy(F.col("col.a").alias("node")).agg(F.min("col.b").alias("other"))
                   .select("node", F.least("node", "other").alias("component")), "labels")
    total = _total(labels)
    while total is not None:
        open_links = (links
                      .join(labels.select(F.col("node").alias("a"), F.col("component").alias("la")), "a")
                      .join(labels.select(F.col("node").alias("b"), F.col("component").alias("lb")), "b")
                      .where("la <> lb"))
        low, high = F.least("la", "lb"), F.greatest("la", "lb")
        hooks = (open_links
                 .select(F.explode(F.array(*[F.struct(n.alias("node"), low.alias("hook"))
                                             for n in (F.col("a"), F.col("b"), high)])))
                 .groupBy("col.node").agg(F.min("col.hook").alias("hook")))
        roots = labels.select(F.col("node").alias("component"), F.col("component").alias("root"))
        labels = saved(labels.join(roots, "component").join(hooks, "node", "left")
                       .select("node", F.least("component", "root", "hook").alias("component")), "labels")
        before, total = total, _total(labels)
        if total == before:
            break
    return labels
