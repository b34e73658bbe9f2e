"""Connected components of an undirected graph stored as a table of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kabusieve.llm.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a``, ``b``) with its component's smallest node.

    Returns (``node``, ``root``) for the nodes of all edges; edges with a null
    end and loops are ignored, and an empty table gives an empty result.

    Alternates two rewrites until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  Both keep
    the components and never add edges, and the number of rounds grows with
    the logarithm of the graph's size.  Each rewrite is a minimum per node
    joined back to the edges, so a node with very many neighbours can be split
    over tasks.
    """
    edges = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b")).distinct()
        before = state
        edges = materialize(_to_smallest(_to_smallest(edges, larger=True), larger=False), "edges")


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or else smaller) neighbours to its smallest neighbour."""
    around = edges.union(edges.select("b", "a")).toDF("a", "b") if larger else edges
    smallest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = around.join(smallest, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            smallest.select("a", "low"))
    return moved.distinct()
