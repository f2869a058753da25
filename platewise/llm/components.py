"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger (or, from the node itself down, smaller) neighbours to the least of all."""
    ends = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger:
        ends = ends.unionAll(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        least = ends.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        tied = ends.join(least, "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        least = ends.groupBy("u").agg(F.min("v").alias("m"))
        tied = ends.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).unionAll(
            least.select(F.col("u").alias("a"), F.col("m").alias("b"))
        )
    return tied.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) but the roots: the root is the least node
    that links reach. Large-star and small-star rounds repeat until the links no longer change;
    their number grows with the logarithm of the longest chain. Each round is checkpointed.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        edges = _stars(_stars(edges, larger=True), larger=False).checkpoint()
