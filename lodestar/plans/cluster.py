"""Storage-cluster jobs over the status index (table ``monitor_status``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lodestar.operators import timeseries as ts
from lodestar.sources import documents
from lodestar.sources.tables import table_path

# The fixed three-day index of the series job.
INDEX_START = dt.date(2016, 1, 25)
INDEX_END = dt.date(2016, 1, 27)


def document_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every status document with its 19 declared text fields."""
    return documents.document_scan(spark, table_path(tables, "monitor_status"), documents.MONITOR_STATUS_SCHEMA,
                                   fmt="parquet")


def status_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Status messages reporting operation rates ('op/s')."""
    return ts.status_messages(document_scan(spark, tables))


def status_observations(spark: SparkSession, tables: str) -> DataFrame:
    """Dated per-monitor observations of the write-rate metric."""
    return ts.parse_cluster_status(document_scan(spark, tables))


def daily_index(spark: SparkSession, tables: str) -> DataFrame:
    """Every observed monitor paired with every day of the three-day index."""
    obs = status_observations(spark, tables)
    return ts.time_grid(obs.select("monitor").distinct(), "monitor", INDEX_START, INDEX_END)


def monitor_series(spark: SparkSession, tables: str) -> DataFrame:
    """One metric vector per observed monitor over the three-day index."""
    return ts.series_align(status_observations(spark, tables), "monitor", INDEX_START, INDEX_END)


def monitor_series_long(spark: SparkSession, tables: str) -> DataFrame:
    """The monitor vectors in long form: one row per monitor and index day."""
    return ts.series_long(status_observations(spark, tables), "monitor", INDEX_START, INDEX_END)


def monitor_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Index days on which a monitor reported no operation rates."""
    return ts.series_gaps(status_observations(spark, tables), "monitor", INDEX_START, INDEX_END)


def series_count(spark: SparkSession, tables: str) -> DataFrame:
    """The number of monitor series."""
    return ts.series_count(monitor_series(spark, tables))


def distinct_series_count(spark: SparkSession, tables: str) -> DataFrame:
    """The number of distinct monitor value vectors."""
    return ts.series_count(monitor_series(spark, tables), distinct_values=True)


def monitor_write_spikes(spark: SparkSession, tables: str) -> DataFrame:
    """Days on which a monitor's peak write rate far exceeds its preceding week."""
    return ts.write_spikes(ts.write_rates(document_scan(spark, tables)))


def storage_outlook(spark: SparkSession, tables: str) -> DataFrame:
    """How fast each monitor's used space grows, and the days until it is full."""
    return ts.space_outlook(ts.space_readings(document_scan(spark, tables)))


def run_cluster_job(spark: SparkSession, index_location: str, index_format: str = "json",
                    options: dict | None = None, start: dt.date = INDEX_START, end: dt.date = INDEX_END):
    """The series job: read status documents from the index, keep messages with
    operation rates, align one daily vector per monitor and report the count.

    Returns ``(series, count)`` DataFrames.
    """
    docs = documents.document_scan(spark, index_location, documents.MONITOR_STATUS_SCHEMA, index_format, options)
    series = ts.series_align(ts.parse_cluster_status(docs), "monitor", start, end)
    return series, ts.series_count(series)
