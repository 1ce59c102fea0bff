"""Connected components of a graph given as an edge table.

Alternating star contractions: every vertex links its larger neighbours to the smallest vertex it
sees, then links its smaller neighbours (and itself) to the smallest of them. A component of n
vertices becomes a star around its smallest vertex in about log(n) rounds, whatever its shape, and
the edge table never grows. Each round is written to the shared folder, so a lost executor repeats
one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.sources.sinks import stage


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    linked = edges.join(least, "u").filter(F.col("v") != F.col("m"))
    return linked.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))


def _clean(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger vertex ``u`` to its smaller ``v``."""
    return (
        edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .filter(F.col("u") != F.col("v")).distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every vertex of an edge; the component is its smallest vertex.

    ``edges`` has two columns of one orderable type; direction, repeats and loops do not matter, rows
    with a null end are ignored. Vertices without an edge to another vertex are not returned.
    """
    a, b = edges.columns
    current = stage(_clean(edges.select(F.col(a).alias("u"), F.col(b).alias("v"))), "components")
    while current.groupBy("u").count().filter("count > 1").union(
        current.alias("e").join(current.alias("f"), F.col("e.v") == F.col("f.u")).select("e.u", F.lit(0))
    ).limit(1).count():
        current = stage(_clean(_small_star(_clean(_large_star(current)))), "components")
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        current.select("v", "v").distinct()
    )
