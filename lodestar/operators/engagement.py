"""Engagement rankings from request documents: likes, comments and follows.

Each tag has a pattern searched anywhere in the request URL; group 1 of the
leftmost match is the key, and an empty capture is a key like any other.
Counting is a plain group-by with map-side combining, so a hot post id costs
one partial row per map task. Ranking keeps the top k per group: a global top-k
plans as a per-task top-k plus one merge, and per-group ranking uses a window
whose row limit is applied before the shuffle as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.dates import java_date_day
from lodestar.operators.rows import keep_non_null

# URL patterns per engagement tag (Java syntax), captured key in group 1.
LIKE_PATTERN = r"/like/(\d*)"
COMMENT_PATTERN = r"/message/main/(\d*)/.*"
FOLLOW_PATTERN = r"/follow/(.*)"
TAG_PATTERNS = {"like": LIKE_PATTERN, "comment": COMMENT_PATTERN, "follow": FOLLOW_PATTERN}


def regex_capture(col: Column | str, pattern: str) -> Column:
    """Group 1 of the leftmost match of ``pattern`` in ``col``; NULL when nothing matches."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(col.rlike(pattern), F.regexp_extract(col, pattern, 1))


def field_project(docs: DataFrame, field: str, id_col: str = "id") -> DataFrame:
    """``(id, field)`` of every document whose field is present (not NULL)."""
    return docs.select(id_col, field).where(F.col(field).isNotNull())


def captures(docs: DataFrame, pattern: str, url_col: str = "url", id_col: str = "id") -> DataFrame:
    """``(id, key)`` for each document whose URL matches ``pattern``."""
    return keep_non_null(docs.select(id_col, regex_capture(url_col, pattern).alias("key")), ["key"])


def top_keys(keys: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent keys: ``(rank, key, n)``, ties by key ascending."""
    counts = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("key").asc()).limit(k)
    order = Window.orderBy(F.col("n").desc(), F.col("key").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "key", "n")


def top_captures(docs: DataFrame, pattern: str, k: int = 10, url_col: str = "url") -> DataFrame:
    """Top-k captured keys of one pattern over all documents."""
    return top_keys(captures(docs, pattern, url_col), k)


def tagged_captures(docs: DataFrame, patterns: dict[str, str] = TAG_PATTERNS, url_col: str = "url",
                    extra: list[Column] | None = None) -> DataFrame:
    """``(extra..., tag, key)`` for every (document, tag) whose pattern matches, in one scan."""
    entries = F.array(*[
        F.struct(F.lit(tag).alias("tag"), regex_capture(url_col, pattern).alias("key"))
        for tag, pattern in patterns.items()
    ])
    hits = F.filter(entries, lambda e: e["key"].isNotNull())
    exploded = docs.select(*(extra or []), F.explode(hits).alias("_e"))
    keep = [c for c in exploded.columns if c != "_e"]
    return exploded.select(*keep, "_e.tag", "_e.key")


def top_keys_by_group(keys: DataFrame, group_cols: list[str], k: int = 10) -> DataFrame:
    """Per group, the k most frequent keys: ``(group..., rank, key, n)``."""
    counts = keys.groupBy(*group_cols, "key").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy(*group_cols).orderBy(F.col("n").desc(), F.col("key").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select(*group_cols, "rank", "key", "n")


def engagement_tops(docs: DataFrame, k: int = 10) -> DataFrame:
    """Top-k liked, commented and followed keys: ``(tag, rank, key, n)``."""
    return top_keys_by_group(tagged_captures(docs), ["tag"], k).select("tag", "rank", "key", "n")


def weekly_engagement_top(docs: DataFrame, k: int = 10, posted_col: str = "posted") -> DataFrame:
    """Per week (Monday start) of the posted date and tag, the top-k keys.

    Documents whose posted text is not in Java ``Date.toString`` layout are skipped.
    """
    week = F.trunc(java_date_day(posted_col), "week").alias("week")
    dated = keep_non_null(docs.select("url", week), ["week"])
    keys = tagged_captures(dated, extra=[F.col("week")])
    return top_keys_by_group(keys, ["week", "tag"], k).select("week", "tag", "rank", "key", "n")


def category_counts(df: DataFrame, col: str, labels: dict[str, object]) -> DataFrame:
    """One row counting the rows whose ``col`` equals each label's value; other values are ignored."""
    return df.agg(*[F.count_if(F.col(col) == F.lit(v)).alias(name) for name, v in labels.items()])


# Gender codes of the member table.
GENDER_LABELS = {"boys": 0, "girls": 1}


def gender_counts(members: DataFrame) -> DataFrame:
    """``(boys, girls)``: members with gender code 0 and 1; other codes and NULL are ignored."""
    return category_counts(members, "gender", GENDER_LABELS)
