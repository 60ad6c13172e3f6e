"""Row filters on derived columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows where ``condition`` is true, evaluating each derived column once.

    Meant for conditions on columns computed by costly expressions (regular
    expressions, parsing). A plain filter is pushed below the projection that
    computes them, and the optimizer then copies each column's full expression
    into the filter, so the work is done twice or, for nested derivations, many
    times over. A generator is not pushed through: each row yields one row or
    none, and every value is computed once.
    """
    marker = F.explode(F.array_compact(F.array(F.when(condition, F.lit(1))))).alias("_keep")
    return df.select("*", marker).drop("_keep")


def keep_non_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where every column of ``cols`` is not NULL (see :func:`keep_where`)."""
    condition = F.lit(True)
    for c in cols:
        condition = condition & F.col(c).isNotNull()
    return keep_where(df, condition)
