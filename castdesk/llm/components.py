"""Connected components of a graph given by its links, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castdesk.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node, ``component``, for each ``node`` of links ``a``, ``b``.

    In each round, every component points to its smallest neighbour if that is
    smaller. The pointers are followed to their ends, in steps of doubling length,
    so a chain of n components becomes one in about log2(n) steps. Then the links
    are redrawn between the components that remain. Links with a null and from a
    node to itself are ignored.
    """
    links = stage(_distinct(links), "links")
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nodes = stage(both.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct(),
                  "nodes")
    while not links.isEmpty():
        both = links.unionAll(links.select("b", "a"))
        joined = stage(both.groupBy("a").agg(F.min("b").alias("to"))
                       .select("a", F.least("a", "to").alias("to")), "joined")
        moving = True
        while moving:
            onward = joined.select(F.col("a").alias("to"), F.col("to").alias("onward"))
            joined = stage(joined.join(onward, "to").select("a", F.col("onward").alias("to"), (
                F.col("onward") < F.col("to")).alias("moved")), "joined")
            moving = not joined.filter("moved").isEmpty()
            joined = joined.drop("moved")
        nodes = stage(nodes.join(joined, nodes["component"] == joined["a"], "left")
                      .select("node", F.coalesce("to", "component").alias("component")), "nodes")
        ends = joined.select(F.col("a").alias("b"), F.col("to").alias("b_to"))
        links = stage(_distinct(links.join(joined, "a").join(ends, "b")
                                .select(F.col("to").alias("a"), F.col("b_to").alias("b"))),
                      "links")
    return nodes


def _distinct(links: DataFrame) -> DataFrame:
    return (links.filter(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
