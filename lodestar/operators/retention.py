"""Retention: how many of the members that joined in one month are active in later months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cohort_retention(members: DataFrame, activity: DataFrame, member: str = "member_id") -> DataFrame:
    """``(cohort, month, members, active, retention)`` from ``(member, cohort)`` and ``(member, month)`` rows.

    Each cohort has a row for every month of ``activity`` from its own on, also where nobody was active. Activity is
    combined to one row per member and month first; the grid joins one row per cohort and month.
    """
    months = activity.agg(F.collect_set("month")).scalar()
    sizes = members.groupBy("cohort").agg(F.count(F.lit(1)).alias("members"))
    grid = sizes.select("cohort", "members", F.explode(months).alias("month")).where(F.col("month") >= F.col("cohort"))
    active = activity.select(member, "month").distinct().join(members, member).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("active"))
    counted = grid.join(active, ["cohort", "month"], "left").fillna(0, ["active"])
    return counted.select("cohort", "month", "members", "active", (F.col("active") / F.col("members")).alias("retention"))
