"""Connected components of an edge list, by alternating star contractions.

Every step is a partially aggregated minimum and a join, so a vertex with very
many neighbours never has to be held in one task (Kiveris et al., "Connected
Components in MapReduce and Beyond").
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.session import checkpoint


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Smallest reachable id of every vertex that has an edge: ``(id, component_id)``.

    Direction, repeats, loops and nulls in ``edges`` don't matter.  A vertex
    without an edge to another vertex is absent.
    """
    a, b = F.col(left).cast("long"), F.col(right).cast("long")
    edges = checkpoint(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    size = _fingerprint(edges)
    while size[0]:
        edges = checkpoint(_small_star(_large_star(edges)))
        before, size = size, _fingerprint(edges)
        if size == before:
            break
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(
        edges.select("v", "v").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest vertex around it."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least).distinct()
