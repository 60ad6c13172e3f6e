"""Jobs over a text file of '|'-separated names (table ``pipe_lines``): token
statistics, token ids, token cells and inserts into other stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import cells as cell_ops
from lodestar.operators import text as ops
from lodestar.operators.keyed import assign_row_ids
from lodestar.session import new_work_dir
from lodestar.sources import jdbc, keyed, text
from lodestar.sources.tables import read_table

SEP = "|"
# The constant second column of every inserted relational row.
INSERT_CONSTANT = {"value": "abcd"}
# Row key and family receiving the token cells.
TOKEN_ROW_KEY = "1"
TOKEN_FAMILY = "f"


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "pipe_lines")


def pipe_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """``(line_no, pos, token)`` for every token of every line."""
    return ops.tokenize(_lines(spark, tables), "value", SEP, keep=["line_no"])


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of each token over all lines."""
    return ops.word_count(_lines(spark, tables), "value", SEP)


def character_count(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of each character over all lines."""
    return ops.character_count(_lines(spark, tables), "value")


def token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Dense ids for all tokens in (line_no, pos) order."""
    tokens = pipe_tokens(spark, tables)
    return assign_row_ids(tokens, ["line_no", "pos"]).select("id", "token")


def pair_text_write(spark: SparkSession, tables: str) -> DataFrame:
    """Write the word counts as '(word,n)' lines and read the folder back."""
    out = new_work_dir(spark, "pairs")
    text.pair_text_write(word_count(spark, tables), "word", "n", out)
    return text.text_scan(spark, out, text.LINE_END)


def value_insert(spark: SparkSession, tables: str) -> DataFrame:
    """The rows inserted into the relational table: each line with the constant column."""
    return jdbc.with_constants(_lines(spark, tables).select(F.col("value").alias("name")), INSERT_CONSTANT)


def run_value_insert(spark: SparkSession, tables: str, jdbc_url: str, table: str,
                     jdbc_properties: dict | None = None) -> None:
    """Append every line, with the constant column, to a relational table."""
    jdbc.jdbc_append(value_insert(spark, tables), jdbc_url, table, jdbc_properties)


def tokens_to_cells(spark: SparkSession, tables: str) -> DataFrame:
    """One cell per distinct token under row '1', family 'f'."""
    return cell_ops.tokens_to_cells(_lines(spark, tables), "value", SEP, TOKEN_ROW_KEY, TOKEN_FAMILY)


def token_cell_put(spark: SparkSession, tables: str) -> DataFrame:
    """Bulk-put the token cells into the cell table; its visible cells after the put."""
    cells = read_table(spark, tables, "cells")
    puts = cell_ops.tokens_to_cells(_lines(spark, tables), "value", SEP, TOKEN_ROW_KEY, TOKEN_FAMILY, distinct=False)
    return cell_ops.cell_put(cells, puts)


def token_people_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens become named people: writes ``(id, name=token)`` upserted into the people table."""
    writes = token_ids(spark, tables).select("id", F.col("token").alias("name"), F.lit(0).alias("_order"))
    people = read_table(spark, tables, "people")
    return keyed.keyed_upsert(people, writes, ["id"], "_order")


def run_token_people_ingest(spark: SparkSession, people_location: str, file_location: str, output: str,
                            export: str) -> DataFrame:
    """The keyed-store job: tokens of the text file, numbered in file order, are
    written as people ``(id, name=token)`` into the people table keyed by id.

    The updated table is written to ``output`` (the stored table is read, never
    rewritten in place) and exported as text lines to ``export``; returns the
    table read back.
    """
    lines = text.text_scan_in_order(spark, file_location)
    tokens = ops.tokenize(lines, "value", SEP, keep=text.LINE_ORDER)
    writes = assign_row_ids(tokens, [*text.LINE_ORDER, "pos"]).select("id", F.col("token").alias("name"),
                                                                      F.lit(0).alias("_order"))
    table = keyed.keyed_upsert(spark.read.parquet(people_location), writes, ["id"], "_order")
    table.write.mode("errorifexists").parquet(output)
    result = spark.read.parquet(output)
    keyed.table_export_text(result, export)
    return result


def run_token_cell_put(spark: SparkSession, table_location: str, family: str, file_location: str,
                       row_key: str = TOKEN_ROW_KEY, version: int | None = None) -> DataFrame:
    """The put job: tokens of the text file become cells under ``row_key``, appended
    to the cell table at ``table_location`` as a newer version; returns the
    visible cells after the put."""
    import time

    lines = text.text_scan(spark, file_location)
    puts = cell_ops.tokens_to_cells(lines, "value", SEP, row_key, family)
    stamp = version if version is not None else time.time_ns() // 1_000_000
    puts.withColumn("version", F.lit(stamp).cast("bigint")).write.mode("append").parquet(table_location)
    return cell_ops.visible_cells(spark.read.parquet(table_location)).drop("version")
