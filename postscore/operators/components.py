"""Connected components of a graph, by alternating star contraction.

A node may be linked to a third of all others. The smallest neighbours are written
out before they are joined back to the edges: Spark can split the edges of such a node
over many tasks only if both sides of the join come straight from a shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import checkpoint_base


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node in its neighbourhood."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")).checkpoint()
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them. Every edge runs from larger to smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).checkpoint()
    moved = edges.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), where component is the smallest node reachable.

    Nodes without an edge do not appear. The number of rounds grows with the
    logarithm of a component's size; each round is a fixed number of shuffles
    of the remaining edges and is written to the checkpoint folder. Loops and
    repeated edges are allowed. No edges give no rows.
    """
    checkpoint_base(edges.sparkSession)
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = edges.checkpoint(), None
    while True:
        # Contraction has ended when a round leaves the same set of edges.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        edges, before = _small_star(_large_star(edges)).checkpoint(), state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
