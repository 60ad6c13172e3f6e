"""Line-oriented text data sets on any Hadoop file system (HDFS, s3a, swift, local)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


LINE_END = "\n"


def text_scan(spark: SparkSession, location: str, line_end: str | None = None) -> DataFrame:
    """One ``value`` row per line of the text files under ``location``.

    Lines end at a line feed, a carriage return or both; with ``line_end`` only there, so that any
    other character stays part of the line.
    """
    return spark.read.text(location, lineSep=line_end)


LINE_ORDER = ["_file", "_split_start", "_line"]


def text_scan_in_order(spark: SparkSession, location: str) -> DataFrame:
    """Text lines with columns that sort them in file order: ``_file``,
    ``_split_start`` and ``_line`` (increasing within a split).

    Splits of a file are read in whatever order the scan packs them, so the order
    comes from each split's file and start offset plus the position of the line
    within its split, not from the partition number alone.
    """
    lines = spark.read.text(location)
    return lines.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split_start"),
        F.monotonically_increasing_id().alias("_line"),
        "value",
    )


def text_write(lines: DataFrame, location: str, files: int | None = None, col: str = "value") -> None:
    """Write one line per row. With ``files``, rows are spread evenly over exactly
    that many partitions, hence that many files when there are at least as many rows."""
    out = lines.select(F.col(col).alias("value"))
    if files:
        out = out.repartition(files)
    out.write.mode("errorifexists").text(location, lineSep=LINE_END)


def text_copy(spark: SparkSession, source: str, destination: str, files: int | None = None) -> None:
    """Copy a text data set line by line between file systems."""
    text_write(text_scan(spark, source, LINE_END), destination, files)


def pair_lines(pairs: DataFrame, key: str, value: str) -> DataFrame:
    """``(key,value)`` tuple text per pair, the value in decimal."""
    return pairs.select(F.format_string("(%s,%s)", F.col(key), F.col(value).cast("string")).alias("value"))


def pair_text_write(pairs: DataFrame, key: str, value: str, location: str) -> None:
    """Write pairs as tuple text lines to a folder (such as an ``s3a://`` location)."""
    pair_lines(pairs, key, value).write.mode("errorifexists").text(location, lineSep=LINE_END)


def replicate(df: DataFrame, copies: int, copy_col: str = "copy") -> DataFrame:
    """The union of ``copies`` copies of ``df``, numbered from 1 in ``copy_col``.

    One scan feeds every copy: each row is repeated in place instead of
    re-reading the input once per copy.
    """
    return df.select("*", F.explode(F.sequence(F.lit(1), F.lit(int(copies)))).alias(copy_col))
