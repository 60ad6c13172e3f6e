"""Counts of (term, boolean flag) pairs and their reporting order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.operators.keyed import assign_row_ids


def parse_flag(col: Column | str) -> Column:
    """True only for the text 'true' in any case, untrimmed; anything else, NULL included, is false."""
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(col) == "true", F.lit(False))


def term_flag_counts(df: DataFrame, term: str = "term", flag: str = "flag") -> DataFrame:
    """``(term, flag, n)``: rows per exact term text and parsed flag; NULL term is its own group."""
    return df.groupBy(F.col(term).alias("term"), parse_flag(flag).alias("flag")).agg(F.count(F.lit(1)).alias("n"))


def term_flag_order(counts: DataFrame) -> DataFrame:
    """Counts numbered from 1 in order: true before false, then term ascending, NULL term last."""
    numbered = assign_row_ids(counts, [F.col("flag").desc(), F.col("term").asc_nulls_last()], id_col="_id")
    return numbered.select((F.col("_id") + 1).alias("pos"), "term", "flag", "n")
