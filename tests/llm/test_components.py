import random

from ordermart.llm.components import connected_components


def found(spark, links):
    rows = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    return {r.node: r.component for r in rows}


def test_long_chain_in_random_order(spark):
    nodes = list(range(100, 400))
    random.Random(1).shuffle(nodes)
    assert found(spark, list(zip(nodes, nodes[1:]))) == {n: 100 for n in nodes}


def test_hub_pair_and_repeated_links(spark):
    links = [(5, n) for n in range(6, 40)] + [(90, 80), (80, 90), (80, 90)]
    assert found(spark, links) == {n: 5 for n in range(5, 40)} | {80: 80, 90: 80}


def test_no_links_loops_and_nulls(spark):
    assert found(spark, []) == {}
    assert found(spark, [(1, 1), (None, 2)]) == {}
