"""Connected components of links between ids, by joins and minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremora.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id in ``links`` (``a``, ``b``).

    Each round hangs every id's larger neighbours under its smallest neighbour,
    then does the same for smaller ones, until each component is a star around
    its smallest id.  The number of rounds grows with the logarithm of the
    longest chain, and no round holds a component or a neighbourhood in one task.
    Links that are null or lead to the same id are left out.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = stored(links.where("a <> b").select(larger, smaller).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        below = hung.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(below.union(least).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if now == before:
            component = F.col("b").alias("component")
            return links.select(F.col("a").alias("id"), component).union(
                links.select(F.col("b").alias("id"), component).distinct())
        before = now
