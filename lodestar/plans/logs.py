"""Access-log jobs over the log's text lines (table ``access_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.dates import utc_day
from lodestar.operators import accesslog as ops
from lodestar.operators import reach, visits
from lodestar.session import new_work_dir
from lodestar.sources import text
from lodestar.sources.tables import read_table, spread

REPLICA_COPIES = 8
COPY_FILES = 8
REACH_DAYS = (1, 7, 30)


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "access_lines")


def access_log_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Every log line with its nine parsed fields and whether it parsed."""
    return ops.parse_access_log(_lines(spark, tables))


def access_log_report(spark: SparkSession, tables: str) -> DataFrame:
    """Request count and byte total per (ip, user, request) over the whole log."""
    return ops.access_log_stats(_lines(spark, tables))


def access_log_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Requests and bytes per UTC hour of the logged time, for traffic reports."""
    return ops.hourly_traffic(_lines(spark, tables))


def access_log_top_clients(spark: SparkSession, tables: str) -> DataFrame:
    """The ten client IPs sending the most parsed requests, with their bytes."""
    return ops.top_clients(_lines(spark, tables), k=10)


def access_log_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Each client's visits, which end after more than 30 idle minutes."""
    return visits.visits(ops.timed_requests(_lines(spark, tables)))


def page_flow(spark: SparkSession, tables: str) -> DataFrame:
    """Which page follows which within a visit, and on which pages visits end."""
    return visits.page_flow(ops.timed_requests(_lines(spark, tables)))


def store_client_summaries(lines: DataFrame, location: str) -> DataFrame:
    """Write one summary of the distinct clients of each UTC day to ``location`` and read them back."""
    requests = ops.timed_requests(lines).select("ip", utc_day(F.col("at")).alias("day"))
    reach.daily_summaries(requests, "day", "ip").write.mode("errorifexists").parquet(location)
    return lines.sparkSession.read.parquet(location)


def client_reach(spark: SparkSession, tables: str) -> DataFrame:
    """About how many distinct clients came in the 1, 7 and 30 days that end on each day, from daily summaries."""
    summaries = store_client_summaries(_lines(spark, tables), new_work_dir(spark, "client-summaries"))
    return reach.trailing_distinct(summaries, REACH_DAYS, "clients")


def replicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The log multiplied into ``REPLICA_COPIES`` numbered copies, for load tests."""
    return text.replicate(_lines(spark, tables).select("value"), REPLICA_COPIES)


def text_copy(spark: SparkSession, tables: str) -> DataFrame:
    """Copy the log lines into ``COPY_FILES`` text files and read the copy back."""
    out = new_work_dir(spark, "text-copy")
    text.text_write(_lines(spark, tables), out, files=COPY_FILES)
    return text.text_scan(spark, out, text.LINE_END)


def run_log_job(spark: SparkSession, log_location: str, output: str, partitions: int | None = None) -> DataFrame:
    """The log job: request count and byte total per (ip, user, request) over the
    text files at ``log_location``, written to ``output`` as Parquet.
    ``partitions`` deals lines of few large files over that many tasks first."""
    lines = spread(text.text_scan(spark, log_location), partitions)
    ops.access_log_stats(lines).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def run_visit_job(spark: SparkSession, log_location: str, output: str, partitions: int | None = None) -> DataFrame:
    """The visit report over the text files at ``log_location``, written to ``output`` as Parquet."""
    lines = spread(text.text_scan(spark, log_location), partitions)
    visits.visits(ops.timed_requests(lines)).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def run_page_flow_job(spark: SparkSession, log_location: str, output: str, partitions: int | None = None) -> DataFrame:
    """The page flow over the text files at ``log_location``, written to ``output`` as Parquet."""
    lines = spread(text.text_scan(spark, log_location), partitions)
    visits.page_flow(ops.timed_requests(lines)).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)
