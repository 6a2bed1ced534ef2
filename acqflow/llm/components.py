"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acqflow.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Nodes of ``links`` (a long, b long) as (node, component), the component's smallest node.

    Each round joins every node to the neighbour (or itself) that comes first in
    an order drawn anew, and keeps only the links between the joined nodes. A
    round leaves a fixed share of the nodes at most, whatever the graph's shape,
    so rounds grow with the logarithm of the node count. All steps are joins and
    aggregates; a hub's links are combined before they are shuffled.
    """
    links = stored(links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "links")
    rounds = []
    while not links.isEmpty():
        def drawn(node: str, turn: int = len(rounds)):
            return F.struct(F.xxhash64(F.lit(turn), node), F.col(node).alias("node"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = stored(both.groupBy("a").agg(F.min(drawn("b")).alias("near"))
                        .select(F.col("a").alias("node"), F.least("near", drawn("a"))["node"].alias("into")), "joined")
        rounds.append(joined)
        ends = (links.join(joined.select(F.col("node").alias("a"), F.col("into").alias("x")), "a")
                .join(joined.select(F.col("node").alias("b"), F.col("into").alias("y")), "b"))
        links = stored(ends.filter("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                       .distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    ends = rounds.pop()
    while rounds:
        ends = (rounds.pop().join(ends.select(F.col("node").alias("into"), F.col("into").alias("last")), "into", "left")
                .select("node", F.coalesce("last", "into").alias("into")))
    ends = stored(ends, "components")
    smallest = ends.groupBy("into").agg(F.min("node").alias("component"))
    return ends.join(smallest, "into").select("node", "component")
