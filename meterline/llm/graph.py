"""Connected components of large graphs, as repeated joins over edges kept in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.shared import stored


def _signature(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of `edges` (columns a, b) with the smallest node it reaches: columns node, component.

    Alternates two star steps: link each node's larger neighbours to its
    smallest neighbour, then its smaller neighbours to it, until every edge
    points at a component's smallest node. Takes rounds in the order of the
    logarithm of the longest path, and minima are pre-aggregated, so a node with
    very many neighbours is no hot key. Nodes without edges are not listed.
    Repeated edges, both directions and self-loops are allowed; nulls are not.
    """
    edges = stored(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    )
    before = None
    while (now := _signature(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = stored(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        pair = F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))
        small = large.join(least, "a").select(F.explode(pair).alias("e")).select("e.a", F.col("e.m").alias("b"))
        edges = stored(small.where("a > b").distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
