"""Connected components of a graph that is held in DataFrames throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paydecl.llm.common import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for edges (a, b) of longs; `component` is one of its nodes.

    In each round every node joins the neighbour, or itself, that comes first in an order
    drawn anew, and the graph shrinks to the nodes that were joined. A fixed share of the
    nodes goes in each round whatever the shape, so even long chains take few rounds. A node
    with many neighbours is summed up before the shuffle.
    """
    both = edges.where("a != b").select("a", "b")
    both = saved(both.union(both.select("b", "a")).distinct())
    labels, turn = saved(both.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node"))), 0
    while not both.isEmpty():
        order = lambda name: F.struct(F.xxhash64(F.lit(turn), name).alias("place"), F.col(name).alias("node"))
        first = saved(both.groupBy("a").agg(F.min(order("b")).alias("least")).select("a", F.least("least", order("a"))["node"].alias("to")))
        labels = saved(labels.join(first, F.col("component") == F.col("a"), "left").select("node", F.coalesce("to", "component").alias("component")))
        moved = both.join(first, "a").select(F.col("to").alias("a"), "b")
        both = saved(moved.join(first.withColumnRenamed("a", "b").withColumnRenamed("to", "c"), "b").select("a", F.col("c").alias("b")).where("a != b").distinct())
        turn += 1
    return labels
