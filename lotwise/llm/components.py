"""Connected components of a graph held as an edge table.

Alternating "large star" and "small star" steps: each node hands its larger
(then its smaller) neighbours to the smallest node it knows.  The edge table
never grows, no neighbourhood is collected, and a chain of any length shrinks
by a constant factor per step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.columns import stored


def _towards_minimum(pairs: DataFrame, keep: str) -> DataFrame:
    """For rows (u, v): link the kept v, and u itself, to the minimum around u."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("w"), F.least("u", "m").alias("m"))
    joined = pairs.join(least, F.col("u") == F.col("w")).where(keep)
    return joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
        least.select(F.col("w").alias("u"), F.col("m").alias("v"))
    ).where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` (a, b) that has a link.

    ``component`` is the smallest node reachable.  Self-links and repeated or
    reversed edges are allowed; edges with a null end are ignored.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links = stored(links)
    state = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _towards_minimum(both, "v > u")
        links = stored(_towards_minimum(large, "true"))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        state = now
