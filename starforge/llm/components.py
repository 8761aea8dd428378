"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import Workspace


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """Columns ``id`` and ``component`` (the smallest id it is connected to), for every id on an edge but the smallest.

    ``edges`` has the columns ``a`` and ``b``; direction, repeats, loops and nulls do not matter.
    Each round hangs every id's neighbours on the smallest of them, first the
    larger neighbours and then the smaller ones, until only stars are left.  The
    number of rounds grows with the logarithm of the longest chain.  Every round
    is written to ``work``, so plans stay short and a lost executor costs one round.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links = work.save("links", links)
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        joined = larger.join(least, "a")
        stars = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").unionByName(
            least.select("a", F.col("least").alias("b"))
        )
        links = work.save("links", stars.distinct())
        new = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = new
