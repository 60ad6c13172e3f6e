"""Validity periods from a keyed table and its later writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_periods(table: DataFrame, changes: DataFrame, key: str, value: str, at: str, seq: str) -> DataFrame:
    """``(key, value, valid_from, valid_to)``: every value that a key had, and when.

    A key's table row holds its value before its first change and begins at NULL. Each change sets the value from
    ``at`` on, NULL included; of changes with one ``at`` the greatest ``seq`` counts. Equal values in a row are one
    period, which ends where the next begins; the last one is open (NULL).
    """
    first = table.select(key, value, F.lit(None).cast(changes.schema[at].dataType).alias("valid_from"))
    later = changes.groupBy(key, F.col(at).alias("valid_from")).agg(F.max_by(F.struct(value), seq).alias("_set"))
    rows = first.unionByName(later.select(key, f"_set.{value}", "valid_from"))
    order = Window.partitionBy(key).orderBy(F.col("valid_from").asc_nulls_first())
    starts = rows.withColumn("_before", F.lag(F.struct(value)).over(order)).where(
        F.col("_before").isNull() | ~F.col(f"_before.{value}").eqNullSafe(F.col(value)))
    return starts.select(key, value, "valid_from", F.lead("valid_from").over(order).alias("valid_to"))
