"""Connected components against hand-made graphs."""

from pricestar.operators.components import connected_components


def test_long_chain_is_one_component(spark):
    nodes = spark.range(302).withColumnRenamed("id", "node")
    edges = spark.createDataFrame([(i * 7 % 300, (i + 1) * 7 % 300) for i in range(299)], "src long, dst long")
    got = {r["node"]: (r["component"], r["component_size"]) for r in connected_components(nodes, edges).collect()}
    assert got == {n: (0, 300) for n in range(300)} | {300: (300, 1), 301: (301, 1)}


def test_no_edges(spark):
    nodes = spark.createDataFrame([("a",), ("b",)], "node string")
    edges = spark.createDataFrame([("a", "a")], "src string, dst string")
    assert {tuple(r) for r in connected_components(nodes, edges).collect()} == {("a", "a", 1), ("b", "b", 1)}
