"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.corpus import written


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (``a``, ``b``); the smallest node names it.

    Links are rewritten towards smaller nodes until each component is a star around its smallest
    one: first every larger neighbour is linked to the smallest node around, then every smaller
    one.  Only minima are gathered per node, so a node with any number of links is no burden.
    """
    links = written(links.select("a", "b").where("a <> b"), "links")
    if links.isEmpty():
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))

        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
        down = written(down, "links")
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        star = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = written(star.union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct(), "links")

        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
