"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.session import materialize


def _neighbourhood_minimum(edges: DataFrame) -> DataFrame:
    """``(u, m)``: for every ``u`` on the left, the smallest of its ``v`` and itself."""
    return edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every ``u`` has one ``v``, and no ``v`` has one itself."""
    ends = edges.select(F.col("u").alias("node"), F.lit(2).alias("end")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(1).alias("end")).distinct())
    return (ends.groupBy("node").agg(F.sum("end").alias("ends")).agg(F.max("ends")).first()[0] or 0) <= 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(u, v)`` with the smallest node it reaches.

    Alternates the two star steps: in the large step each node hangs its larger
    neighbours below its smallest neighbour, in the small step its smaller ones.
    Both keep the components and shrink their depth, so the number of passes
    grows with the logarithm of a component's diameter. Every pass is written to
    the shared checkpoint folder, and no link or label reaches the driver.

    Returns ``(node, component)`` for nodes that have a link to another node;
    self-links and links with NULL are ignored. An empty input gives no rows.
    """
    current = materialize(
        edges.where("u <> v")
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )
    while not _is_star_forest(current):
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            both.join(_neighbourhood_minimum(both), "u")
            .where("v > u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .distinct()
        )
        low = _neighbourhood_minimum(large)
        small = (
            large.join(low, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(low.select("u", F.col("m").alias("v")))
            .where("u <> v")
            .distinct()
        )
        current = materialize(small)
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
