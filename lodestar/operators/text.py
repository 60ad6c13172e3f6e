"""Token and word statistics over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.text import characters, contains_any, split_keep_inner


def tokenize(lines: DataFrame, col: str, sep: str, keep: list[str] | None = None) -> DataFrame:
    """One row per token with its 0-based ``pos``; trailing empty tokens are dropped."""
    keep = keep or []
    return lines.select(*keep, F.posexplode(split_keep_inner(col, sep)).alias("pos", "token")).select(
        *keep, F.col("pos").cast("int").alias("pos"), "token"
    )


def count_by_key(df: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    """Rows per key, combined map-side before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def word_count(lines: DataFrame, col: str = "value", sep: str = "|") -> DataFrame:
    """``(word, n)``: occurrences of each token over all lines, exact text."""
    words = lines.select(F.explode(split_keep_inner(col, sep)).alias("word"))
    return count_by_key(words, ["word"])


def character_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """``(word, n)`` over the characters of each line; an empty line counts one empty word."""
    words = lines.select(F.explode(characters(col)).alias("word"))
    return count_by_key(words, ["word"])


def keyword_filter(df: DataFrame, col: str, any_of: list[str] | tuple[str, ...], negate: bool = False) -> DataFrame:
    """Rows whose ``col`` contains any keyword as a case-sensitive literal (or none, with ``negate``)."""
    test = contains_any(F.col(col), list(any_of))
    return df.where(~test if negate else test)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union by column name, keeping duplicates."""
    result = dfs[0]
    for df in dfs[1:]:
        result = result.unionByName(df)
    return result
