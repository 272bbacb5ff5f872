"""Connected components of links, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``); the component is its least node.

    Each round a node takes the least label among its neighbours and then that label's own label, so
    distances to the least node about halve. Links and labels stay in stored tables.
    """
    edges = links.select("a", "b").where("a <> b")
    edges = materialize(edges.union(edges.select("b", "a")).distinct())
    labels = materialize(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("component")))
    while True:
        near = edges.join(labels, edges["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", F.least("component", "near").alias("to"), F.col("component").alias("was"))
        jump = labels.select(F.col("node").alias("to"), F.col("component").alias("next"))
        after = materialize(lower.join(jump, "to").select("node", F.least("to", "next").alias("component"), "was"))
        if after.where("component <> was").isEmpty():
            return after.select("node", "component")
        labels = after.select("node", "component")
