"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noctua.sources.tables import materialize


def _hook(edges: DataFrame, small: bool) -> DataFrame:
    """Tie the neighbours of each node to the least of them.

    In a large step the greater neighbours are tied, in a small step the lesser
    ones and the node itself.
    """
    pairs = edges if small else edges.union(edges.select("b", "a"))
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    tied = pairs.join(least, "a")
    if small:
        own = least.select("a", "least")
        return tied.select(F.col("b").alias("a"), "least").union(own)
    return tied.where("b > a").select(F.col("b").alias("a"), "least")


def components(edges: DataFrame) -> DataFrame:
    """The least node that each node reaches, as rows of (node, component).

    ``edges`` has two columns of node ids. Large and small steps take turns until
    every edge leads straight to the least node of its component; that takes
    about as many turns as the logarithm of the longest path. A node with many
    neighbours is spread by the joins. Nodes without an edge are left out.
    """
    a, b = edges.columns
    edges = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    state = None
    while True:
        for small in (False, True):
            edges = _hook(edges, small).toDF("a", "b").where("a != b").distinct()
        edges = materialize(edges)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b"), F.col("b")).distinct())
