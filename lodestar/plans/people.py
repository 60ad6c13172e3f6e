"""Keyed people table jobs (``people``, ``people_changes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.history import value_periods
from lodestar.session import new_work_dir
from lodestar.sources import keyed
from lodestar.sources.tables import read_table

# The name looked up by the keyed scan.
LOOKUP_NAME = "Anna"


def people_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """The people table after applying the latest change per id."""
    people = read_table(spark, tables, "people")
    changes = read_table(spark, tables, "people_changes").select("id", "name", "changed_at", "change_seq")
    return keyed.keyed_upsert(people, changes, ["id"], ["changed_at", "change_seq"])


def people_by_name(spark: SparkSession, tables: str, name: str = LOOKUP_NAME) -> DataFrame:
    """Ids of the people whose name equals ``name`` exactly."""
    people = read_table(spark, tables, "people")
    return keyed.keyed_scan(people, F.col("name") == F.lit(name), ["id"])


def people_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every name that each person had, with the period in which it was valid."""
    people, changes = read_table(spark, tables, "people"), read_table(spark, tables, "people_changes")
    return value_periods(people, changes, "id", "name", "changed_at", "change_seq")


def people_lines(people: DataFrame) -> DataFrame:
    """``(id, value)``: '{id: 1, name: Ann, birth_date: 1980-01-02T00:00:00Z}', NULLs as 'null'."""
    return keyed.row_lines(people.select("id", "name", "birth_date"), key="id")


def people_export_text(spark: SparkSession, tables: str) -> DataFrame:
    """Export every people row as a text line and read the export back."""
    out = new_work_dir(spark, "people-export")
    keyed.table_export_text(read_table(spark, tables, "people").select("id", "name", "birth_date"), out)
    lines = spark.read.text(out)
    return lines.select(F.regexp_extract("value", r"^\{id: (-?\d+),", 1).cast("bigint").alias("id"), "value")
