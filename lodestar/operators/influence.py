"""Influence in a network of followers: being followed by much followed names counts more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import checkpoint_root

DAMPING = 0.85
TOLERANCE = 1e-10
STEPS_AT_ONCE = 6


def influence(links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``(name, followers, influence)`` for every name in ``links``, rows ``(follower, followed)``.

    Every name has a share of its own and receives ``damping`` of the shares of its followers, which each of them
    divides among the names that it follows. Repeating this adds ever less; it ends when a few steps add less than
    ``tolerance`` of the whole. Scaled to the sum 1, the shares are the ranking in which names that follow nobody
    give to all. Repeated links and links from a name to itself don't count. Shares are checkpointed every few steps,
    so lineage stays short and a lost executor costs a few steps at most.
    """
    checkpoint_root(links.sparkSession)
    links = links.where(F.col("follower") != F.col("followed")).distinct()
    follows = links.groupBy("follower").agg(F.count(F.lit(1)).alias("_follows"))
    passed = links.join(follows, "follower").select(
        F.col("follower").alias("name"), "followed", (damping / F.col("_follows")).alias("_rate")).checkpoint()
    own = passed.select(F.explode(F.array("name", "followed")).alias("name")).distinct().withColumn("_share", F.lit(1.0)).checkpoint()
    shares, total, grown = own, 0.0, 1.0
    while grown > tolerance * total:
        for _ in range(STEPS_AT_ONCE):
            received = shares.join(passed, "name").select(F.col("followed").alias("name"), (F.col("_share") * F.col("_rate")).alias("_share"))
            shares = received.unionByName(own).groupBy("name").agg(F.sum("_share").alias("_share"))
        shares = shares.checkpoint()
        before, total = total, shares.agg(F.sum("_share")).first()[0] or 0.0
        grown = total - before
    followers = passed.groupBy(F.col("followed").alias("name")).agg(F.count(F.lit(1)).alias("followers"))
    return shares.join(followers, "name", "left").select(
        "name", F.coalesce("followers", F.lit(0).cast("bigint")).alias("followers"), (F.col("_share") / F.lit(total)).alias("influence"))
