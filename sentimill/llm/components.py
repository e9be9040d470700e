"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimill.storage import stored


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """One row per node that has an edge to another: ``node`` and ``component``, its smallest reachable node.

    ``edges`` has two columns of one type. Each step links the larger neighbours of
    a node to its smallest one, then the smaller ones (the large-star and small-star
    steps of Kiveris et al.), until only stars are left. Neighbours are never
    gathered: a step is an aggregation and a join on slim rows, and the number of
    steps grows with the logarithm of the graph's size.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges = stored(edges.distinct(), "component-edges")
    state = _checksum(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        edges = stored(small.unionByName(lowest.withColumnRenamed("least", "b")).distinct(), "component-edges")
        before, state = state, _checksum(edges)
        if state == before:
            roots = edges.select(F.col("b").alias("node")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots.withColumn("component", F.col("node")))
