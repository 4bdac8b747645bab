"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node with a link, ``root`` being its component's smallest node.

    ``links`` has two columns ``a`` and ``b`` of one type, numbers or text.  Each round hangs larger neighbours, then
    smaller ones, onto the smallest neighbour seen, until every component is a star; the number
    of rounds grows with the logarithm of the longest path.  A node with very many links is never
    gathered in one place: rounds use minima and joins only.
    """
    stars = (links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    seen = None
    while True:
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = hung.groupBy("u").agg(F.min("v").alias("m"))
        stars = (hung.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least).distinct().checkpoint())
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == seen:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                stars.select("v", "v").distinct())
        seen = now
