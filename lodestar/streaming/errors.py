"""Error monitoring over the routed application logs: counts per host and time, and kinds of errors.

Both jobs keep a log of the documents that they have counted, one row per source position. A batch counts only
positions that no other batch has logged, so redelivered messages change nothing. What a batch writes goes to
partitions of its own, which a replay of the batch overwrites. Late messages count in the window of their logged
time, however late they are: the batch adds a correction to a window written before, and readers sum them up.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestar.functions.dates import clock_seconds
from lodestar.sources.keyed import load_or_empty
from lodestar.streaming.bus import POSITION
from lodestar.streaming.jobs import BATCH_COL, ERROR_KEYWORDS, replace_batch, routed_documents, start_batches

WINDOW_SECONDS = 300
DAY_COL = "_day"
# A log time such as 2016-05-04T11:12:23.018Z.
LOGGED_AT = r"^.{10}T.{8}\.[0-9]{3}Z\z"

SEEN_SCHEMA = ("topic STRING, partition INT, offset BIGINT, arrived_at TIMESTAMP, host STRING, kind STRING, "
               f"window_start TIMESTAMP, {DAY_COL} DATE, {BATCH_COL} BIGINT")
WINDOWS_SCHEMA = f"host STRING, window_start TIMESTAMP, n BIGINT, {BATCH_COL} BIGINT"
KINDS_SCHEMA = f"kind STRING, first_at TIMESTAMP, {BATCH_COL} BIGINT"


def json_text(document: Column, field: str) -> Column:
    """A top-level field of a JSON object where it is a string, else NULL."""
    value = F.try_variant_get(document, f"$.{field}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(document, f"$.{field}", "string"))


def error_kind(message: Column) -> Column:
    """The first line of a message with every run of digits as one '#', so errors that differ in numbers are equal."""
    return F.regexp_replace(F.regexp_extract(message, r"^[^\n\r]*", 0), "[0-9]+", "#")


def error_documents(messages: DataFrame, keywords=ERROR_KEYWORDS, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """One row per routed position that is a JSON object: its first arrival, host, kind and window of logged time."""
    routed = routed_documents(messages, keywords, keep=["arrived_at"]).where("is_object")
    parsed = routed.select(*POSITION, "arrived_at", F.try_parse_json("doc").alias("_doc"))
    texts = parsed.select(*POSITION, "arrived_at", json_text(F.col("_doc"), "host").alias("host"),
                          error_kind(json_text(F.col("_doc"), "message")).alias("kind"),
                          json_text(F.col("_doc"), "logged_at").alias("_logged"))
    logged = F.when(F.col("_logged").rlike(LOGGED_AT),
                    clock_seconds(F.substring("_logged", 1, 10), F.substring("_logged", 12, 8)))
    first = texts.groupBy(*POSITION).agg(F.min_by(F.struct("arrived_at", "host", "kind", logged.alias("_at")), "arrived_at").alias("_d"))
    start = F.col("_d._at") - F.pmod(F.col("_d._at"), F.lit(window_seconds))
    return first.select(*POSITION, "_d.arrived_at", "_d.host", "_d.kind", F.timestamp_seconds(start).alias("window_start"),
                        F.date_from_unix_date(F.floor(start / 86400).cast("int")).alias(DAY_COL))


def log_new_documents(documents: DataFrame, log: str, batch_id: int) -> DataFrame:
    """Add the documents that no other batch has logged to ``log``; returns what this batch has there.

    Deliveries of one position have the same body and so the same day. Only days that the batch touches are read.
    """
    spark = documents.sparkSession
    documents = documents.persist()
    try:
        days = [r[0] for r in documents.select(DAY_COL).distinct().collect()]
        touched = reduce(or_, [F.col(DAY_COL).eqNullSafe(F.lit(day).cast("date")) for day in days], F.lit(False))
        seen = load_or_empty(spark, log, "parquet", SEEN_SCHEMA).where(touched & (F.col(BATCH_COL) != batch_id))
        new = documents.join(seen.select(*POSITION), POSITION, "left_anti")
        replace_batch(new.hint("rebalance", DAY_COL), log, batch_id, [DAY_COL])  # a few files a day, not one per task
    finally:
        documents.unpersist()
    return load_or_empty(spark, log, "parquet", SEEN_SCHEMA).where(touched & (F.col(BATCH_COL) == batch_id))


def start_error_windows(messages: DataFrame, log: str, windows: str, checkpoint: str, trigger: dict | None = None,
                        keywords=ERROR_KEYWORDS) -> StreamingQuery:
    """Count routed documents per host and five minutes of logged time; resumes from ``checkpoint``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        new = log_new_documents(error_documents(batch, keywords), log, batch_id)
        replace_batch(new.groupBy("host", "window_start").agg(F.count(F.lit(1)).alias("n")), windows, batch_id)

    return start_batches(messages, checkpoint, write, trigger)


def read_error_windows(spark: SparkSession, windows: str) -> DataFrame:
    """``(host, window_start, n)``: each window's count with all its corrections."""
    rows = load_or_empty(spark, windows, "parquet", WINDOWS_SCHEMA)
    return rows.groupBy("host", "window_start").agg(F.sum("n").alias("n"))


def start_error_kinds(messages: DataFrame, log: str, announced: str, checkpoint: str, trigger: dict | None = None,
                      keywords=ERROR_KEYWORDS) -> StreamingQuery:
    """Log routed documents by kind and add each kind to ``announced`` once, when it first appears."""
    def write(batch: DataFrame, batch_id: int) -> None:
        new = log_new_documents(error_documents(batch, keywords), log, batch_id)
        kinds = new.groupBy("kind").agg(F.min("arrived_at").alias("first_at"))
        known = load_or_empty(batch.sparkSession, announced, "parquet", KINDS_SCHEMA).where(F.col(BATCH_COL) != batch_id)
        known = known.select(F.col("kind").alias("_known"))
        replace_batch(kinds.join(known, F.col("kind").eqNullSafe(F.col("_known")), "left_anti"), announced, batch_id)

    return start_batches(messages, checkpoint, write, trigger)


def read_announced_kinds(spark: SparkSession, announced: str) -> DataFrame:
    """``(kind, first_at)`` of every kind announced so far."""
    return load_or_empty(spark, announced, "parquet", KINDS_SCHEMA).drop(BATCH_COL)


def read_error_kinds(spark: SparkSession, log: str) -> DataFrame:
    """``(kind, n, hosts, first_at, last_at)`` over all logged documents."""
    per_host = load_or_empty(spark, log, "parquet", SEEN_SCHEMA).groupBy("kind", "host").agg(
        F.count(F.lit(1)).alias("n"), F.min("arrived_at").alias("_first"), F.max("arrived_at").alias("_last"))
    return per_host.groupBy("kind").agg(F.sum("n").alias("n"), F.count("host").alias("hosts"),
                                        F.min("_first").alias("first_at"), F.max("_last").alias("last_at"))
