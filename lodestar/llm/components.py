"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.storage import written


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every node that reaches a smaller one.

    ``links`` has two columns of node ids. Each round hangs the neighbours of a node on the smallest of
    them, first the larger ones, then the smaller ones, until nothing changes; every tree is then a star.
    Rounds are written to shared storage, so a lost executor repeats one round at most.
    """
    a, b = links.columns
    stars = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    stars, before = written(stars.distinct(), "links"), None
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == before or not now[0]:
            return stars
        before = now
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("__least"))
        hung = both.join(least, "node").where("root > node").select(
            F.col("root").alias("node"), F.least("node", "__least").alias("root")
        )
        least = hung.groupBy("node").agg(F.min("root").alias("__least"))
        moved = hung.join(least, "node").where("root != __least").select("root", "__least")
        stars = written(least.union(moved).toDF("node", "root").distinct(), "links")
