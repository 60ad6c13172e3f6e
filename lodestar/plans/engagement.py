"""Engagement and member jobs over the request-document index (table
``engagement_docs``) and the member table (``members``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.dates import java_date_local, java_date_to_iso_utc, utc_day
from lodestar.operators import engagement as ops
from lodestar.operators.influence import influence
from lodestar.operators.retention import cohort_retention
from lodestar.operators.rows import keep_non_null, keep_where
from lodestar.session import new_work_dir
from lodestar.sources import documents, jdbc
from lodestar.sources.tables import read_table, table_path

# The zone of the 'CST' text in request documents: UTC+8.
POSTED_ZONE = "Asia/Taipei"


def _docs(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "engagement_docs")


def request_urls(spark: SparkSession, tables: str) -> DataFrame:
    """``(id, url)`` of every request document with a URL."""
    return ops.field_project(_docs(spark, tables), "url")


def like_captures(spark: SparkSession, tables: str) -> DataFrame:
    """``(id, key)``: the liked post id captured from each matching URL."""
    return ops.captures(_docs(spark, tables), ops.LIKE_PATTERN)


def top_liked(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most liked post ids with counts."""
    return ops.top_captures(_docs(spark, tables), ops.LIKE_PATTERN)


def top_commented(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most commented post ids with counts."""
    return ops.top_captures(_docs(spark, tables), ops.COMMENT_PATTERN)


def top_followed(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most followed names with counts."""
    return ops.top_captures(_docs(spark, tables), ops.FOLLOW_PATTERN)


def weekly_engagement_top(spark: SparkSession, tables: str) -> DataFrame:
    """Per week and tag, the ten most frequent keys."""
    return ops.weekly_engagement_top(_docs(spark, tables))


def engagement_report(spark: SparkSession, tables: str) -> DataFrame:
    """The report rows: top-ten liked, commented and followed keys with their tag."""
    return ops.engagement_tops(_docs(spark, tables))


def gender_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Member counts with gender codes 0 (boys) and 1 (girls)."""
    return ops.gender_counts(read_table(spark, tables, "members"))


def posted_iso(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's posted time as ISO-8601 UTC, read in the documents' zone."""
    docs = _docs(spark, tables)
    return docs.select("id", java_date_to_iso_utc("posted", POSTED_ZONE).alias("posted_utc"))


def member_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Of the members who joined in each month, how many sent requests in each later month (UTC months)."""
    joined = F.trunc(utc_day(F.unix_seconds("joined_at")), "month")
    members = read_table(spark, tables, "members").select("member_id", joined.alias("cohort"))
    posted = F.convert_timezone(F.lit(POSTED_ZONE), F.lit("UTC"), java_date_local("posted"))
    activity = keep_non_null(_docs(spark, tables).select("member_id", F.trunc(posted, "month").alias("month")), ["month"])
    return cohort_retention(members, activity)


# The name after the leftmost '/follow/' of a URL, empty where there is none.
FOLLOWED_NAME = r"(?s)^.*?/follow/([^/?#]*)"


def member_influence(spark: SparkSession, tables: str) -> DataFrame:
    """The app's names ranked by how much they are followed by names that are much followed themselves."""
    follows = _docs(spark, tables).select("member_id", F.regexp_extract("url", FOLLOWED_NAME, 1).alias("followed"))
    follows = keep_where(follows, F.col("followed") != "").distinct()
    named = read_table(spark, tables, "members").where("nickname <> ''").select("member_id", F.col("nickname").alias("follower"))
    return influence(follows.join(named, "member_id").select("follower", "followed"))


def docs_export_json(spark: SparkSession, tables: str) -> DataFrame:
    """Export every request document as a JSON line and read the export back."""
    out = new_work_dir(spark, "docs-export")
    documents.export_json_lines(_docs(spark, tables), out, "posted", POSTED_ZONE)
    return _json_lines_with_id(spark, out)


def _json_lines_with_id(spark: SparkSession, location: str) -> DataFrame:
    lines = spark.read.text(location)
    return lines.select(F.get_json_object("value", "$.id").alias("id"), "value")


def docs_reindex(spark: SparkSession, tables: str) -> DataFrame:
    """Copy document bodies into a new index and read the new index back."""
    target = new_work_dir(spark, "reindex")
    documents.document_reindex(_docs(spark, tables), target, "id", fmt="json")
    return documents.document_scan(spark, target, documents.REQUEST_BODY_SCHEMA, fmt="json")


def collection_copy(spark: SparkSession, tables: str) -> DataFrame:
    """Copy the request documents by id into a new collection and read it back."""
    target = new_work_dir(spark, "collection")
    source = documents.document_scan(spark, table_path(tables, "engagement_docs"), documents.REQUEST_DOC_SCHEMA,
                                     fmt="parquet")
    documents.collection_copy(source, target)
    return documents.collection_read(spark, target)


def run_engagement_job(spark: SparkSession, index_location: str, jdbc_url: str, table: str,
                       index_format: str = "json", jdbc_properties: dict | None = None,
                       index_options: dict | None = None) -> DataFrame:
    """The engagement job: read request documents from the index, append the
    top-ten liked, commented and followed keys to a relational report table.

    Returns the appended rows. A failed insert fails the job.
    """
    docs = documents.document_scan(spark, index_location, documents.REQUEST_DOC_SCHEMA, index_format, index_options)
    report = ops.engagement_tops(docs).coalesce(1)  # 30 rows in one transaction: all or none
    jdbc.jdbc_append(report, jdbc_url, table, jdbc_properties)
    return report
