"""Relational tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_constants(df: DataFrame, constants: dict[str, object]) -> DataFrame:
    """Add constant columns, as in rows inserted with fixed extra values."""
    return df.withColumns({name: F.lit(value) for name, value in constants.items()})


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 1000) -> None:
    """Append rows to a relational table from the executors, in JDBC batches.

    Any insert failure fails the job; nothing is swallowed.
    """
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.mode("append").jdbc(url, table, properties=props)
