"""Distinct counts over any period from one stored summary per day.

A summary is a mergeable sketch of the day's values. Summaries are small and of fixed size, so a period's distinct
values follow from them without reading the rows again. With ``PRECISION`` 14 the standard error is below 1%.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRECISION = 14


def daily_summaries(rows: DataFrame, day: str, value: str) -> DataFrame:
    """``(day, summary)``: one sketch of the distinct values of each day, combined within tasks first."""
    return rows.groupBy(F.col(day).alias("day")).agg(F.hll_sketch_agg(value, F.lit(PRECISION)).alias("summary"))


def distinct_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row ``n``: about how many distinct values the days from ``first`` to ``last`` hold, 0 without any."""
    merged = summaries.where(F.col("day").between(first, last)).agg(F.hll_union_agg("summary").alias("_all"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("_all"), F.lit(0)).cast("double").alias("n"))


def trailing_distinct(summaries: DataFrame, lengths: tuple[int, ...], name: str) -> DataFrame:
    """``(day, {name}_{length}...)``: distinct values of the ``length`` days that end on each day with a summary.

    Each summary goes to the days that it counts for, so the work grows with the number of days alone.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(lengths) - 1))).alias("_age")
    spread = summaries.select("day", "summary", ahead).select(F.date_add("day", F.col("_age")).alias("day"), "_age", "summary")
    merged = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("_age") < n, F.col("summary")))).cast("double").alias(f"{name}_{n}")
        for n in lengths
    ]
    present = F.count_if(F.col("_age") == 0).alias("_present")
    return spread.groupBy("day").agg(present, *merged).where("_present > 0").drop("_present")
