"""Document stores: search indexes and collections.

A store is addressed by a Spark data source format and a location: ``es`` or
``mongodb`` with their connector options on a cluster that has the connector,
or ``json`` / ``parquet`` folders anywhere. Documents are read with a declared
schema, never inferred, so a missing field is NULL and a scan of a large index
does not pay for a sampling pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodestar.functions.dates import java_date_to_iso_utc
from lodestar.sources import keyed

# The 19 text fields of a cluster-status record as the log shipper stores them.
MONITOR_STATUS_FIELDS = [
    "message", "log_version", "log_timestamp", "path", "host", "type", "date", "time", "mon", "ip",
    "pgmap", "pgs", "data", "used", "unused", "total", "rd", "wr", "ops",
]
MONITOR_STATUS_SCHEMA = ", ".join(f"{name} STRING" for name in MONITOR_STATUS_FIELDS)

# Request documents of the engagement index.
REQUEST_DOC_SCHEMA = "id STRING, url STRING, member_id BIGINT, posted STRING"
REQUEST_BODY_SCHEMA = "url STRING, member_id BIGINT, posted STRING"


def document_scan(spark: SparkSession, location: str, schema: str | StructType, fmt: str = "json",
                  options: dict | None = None) -> DataFrame:
    """Every document of an index or collection, in the declared typed columns."""
    return spark.read.format(fmt).options(**(options or {})).schema(schema).load(location)


def document_write(df: DataFrame, location: str, fmt: str = "json", options: dict | None = None) -> None:
    """Append ready-made documents, creating the index if it does not exist.

    No id is supplied, so the target assigns its own. Write errors propagate.
    """
    df.write.format(fmt).options(**(options or {})).mode("append").save(location)


def document_reindex(source: DataFrame, location: str, id_col: str = "id", fmt: str = "json",
                     options: dict | None = None) -> None:
    """Copy document bodies, without their ids, into another index."""
    document_write(source.drop(id_col), location, fmt, options)


def collection_copy(source: DataFrame, location: str, id_col: str = "id", fmt: str = "parquet",
                    options: dict | None = None) -> None:
    """Copy a collection keeping ids: documents are written by id, so copying
    twice leaves the same collection."""
    keyed.keyed_append(source, location, fmt=fmt, options=options)


def collection_read(spark: SparkSession, location: str, id_col: str = "id", fmt: str = "parquet") -> DataFrame:
    """The current documents of a collection written with :func:`collection_copy`, one per id."""
    return keyed.keyed_read(spark, location, [id_col], fmt=fmt)


def normalize_timestamps(docs: DataFrame, col: str, source_tz: str = "UTC") -> DataFrame:
    """Rewrite Java ``Date.toString`` text in ``col`` as ISO-8601 UTC to the second
    (NULL for other layouts and impossible dates)."""
    return docs.withColumn(col, java_date_to_iso_utc(col, source_tz))


def normalized_json_lines(docs: DataFrame, time_col: str = "posted", source_tz: str = "UTC",
                          id_col: str = "id") -> DataFrame:
    """``(id, value)``: each document as one JSON object, ``time_col`` rewritten as
    ISO-8601 UTC and NULL values written as ``null`` rather than left out."""
    fields = [F.col(c) for c in docs.columns if c != time_col]
    if time_col in docs.columns:
        fields.append(java_date_to_iso_utc(time_col, source_tz).alias(time_col))
    body = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return docs.select(F.col(id_col), body.alias("value"))


def export_json_lines(docs: DataFrame, location: str, time_col: str = "posted", source_tz: str = "UTC",
                      id_col: str = "id") -> None:
    """Write each document as one JSON line of text under ``location``."""
    normalized_json_lines(docs, time_col, source_tz, id_col).select("value").write.mode("errorifexists").text(location)
