"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coolant.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for the nodes of ``edges`` (columns a, b) except the smallest of each component, the root.

    Rounds of star contraction: every node links its larger neighbours, then its smaller ones,
    to the smallest node it knows. Long chains shrink by a constant factor in each round, and
    only edges are moved. Each round is written, so a lost executor costs one round at most.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    edges, before = edges.checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.union(least).distinct().checkpoint()
