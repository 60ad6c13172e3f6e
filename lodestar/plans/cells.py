"""Wide-column jobs over the cell table (``cells``), with requested row keys
taken from the ids of ``people_changes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.operators import cells as ops
from lodestar.sources.tables import read_table


def _cells(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "cells")


def _keys(spark: SparkSession, tables: str) -> DataFrame:
    return ops.requested_keys(read_table(spark, tables, "people_changes"), "id")


def visible_cells(spark: SparkSession, tables: str) -> DataFrame:
    """The newest version of every cell of the cell table."""
    return ops.visible_cells(_cells(spark, tables))


def cell_get(spark: SparkSession, tables: str) -> DataFrame:
    """Visible cells of the rows whose keys are the ids of the people changes."""
    return ops.cell_get(_cells(spark, tables), _keys(spark, tables))


def cell_rows_render(spark: SparkSession, tables: str) -> DataFrame:
    """One text line per requested row with its visible cells, counters decoded."""
    return ops.render_cell_rows(ops.cell_get(_cells(spark, tables), _keys(spark, tables)))


def counter_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per row of the cell table, the sum of its current counter cells."""
    return ops.counter_totals(ops.visible_cells(_cells(spark, tables)))


def cell_delete(spark: SparkSession, tables: str) -> DataFrame:
    """The cell table without the requested rows, all families and versions removed."""
    return ops.cell_delete(_cells(spark, tables), _keys(spark, tables))


def run_cell_get(spark: SparkSession, table_location: str, keys: DataFrame) -> DataFrame:
    """The get job: render the visible cells of the requested row keys as lines."""
    return ops.render_cell_rows(ops.cell_get(spark.read.parquet(table_location), keys))


def run_cell_delete(spark: SparkSession, table_location: str, keys: DataFrame, output: str) -> DataFrame:
    """The delete job: write the table without the requested rows to ``output``."""
    ops.cell_delete(spark.read.parquet(table_location), keys).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)
