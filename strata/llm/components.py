"""Connected components of a large graph, by rounds of star contraction.

Each round points every vertex at the smallest vertex it can see, first for
its larger neighbours and then for its smaller ones, until the graph is a set
of stars. Edges stay distributed; only whether any stray from a star is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import stored


def _least(edges: DataFrame) -> DataFrame:
    """The smallest neighbour ``m`` of every ``u``, and how many it has. They are
    stored, so that the join with them can split a vertex with very many edges."""
    return stored(edges.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n")), "components-least")


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``vertex`` and ``component``, the smallest vertex reachable, for every
    vertex that some link joins to a smaller one. Vertices in no link, and the
    smallest of each component, have no row; links with a NULL end are ignored.
    """
    edges = (links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"),
                          (F.col(left) != F.col(right)).alias("differ"))
             .where("differ").select("u", "v").distinct())
    edges = stored(edges, "components-edges")
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = _least(both)
        # In a star, a vertex with a smaller neighbour has no other one.
        if least.where("m < u AND n > 1").isEmpty():
            return edges.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
        large = stored(both.join(least, "u").where("v > u")
                       .select(F.col("v").alias("u"), F.least("u", "m").alias("v")), "components-large")
        small = large.join(_least(large), "u")
        edges = stored(small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .unionByName(small.select("u", F.col("m").alias("v"))).distinct(), "components-edges")
