"""Connected components of a link table, by label spreading with shortcuts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.store import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for all nodes of ``links`` (``a``, ``b``).

    Each turn points every node's neighbours, and the node, at the smallest of them
    (first towards larger neighbours, then towards smaller ones).  This keeps
    components whole, never adds links, and ends in stars around the smallest node
    after a number of turns that grows with the logarithm of the longest chain.
    """
    both = lambda df: df.select("a", "b").union(df.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = materialise(links.where("a <> b").select("a", "b"), "links")
    state = None
    while True:
        # Larger neighbours of each node move to the smallest node around it.
        around = both(links)
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        far = around.join(least, "a").where("b > a").select(F.col("m").alias("a"), "b").distinct()
        # Then the node and its smaller neighbours move to the smallest of those.
        near = far.groupBy("b").agg(F.min("a").alias("m"))
        moved = far.join(near, "b")
        links = materialise(
            moved.select(F.col("m").alias("a"), "b").union(moved.select(F.col("m").alias("a"), F.col("a").alias("b"))).where("a < b").distinct(),
            "links",
        )
        before, state = state, links.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == before:
            return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
                links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
            )
