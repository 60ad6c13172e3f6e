"""Access-log statistics: requests and bytes per (client ip, user, request).

Lines are parsed with built-in regular expressions (Java syntax, compiled once
per task): one pass tests the match and one pass rewrites a matching line into
its nine groups. The statistics are a group-by with map-side combining: a
client sending a tenth of all lines costs one partial row per map task before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.dates import log_time_seconds, month_number
from lodestar.operators.rows import keep_non_null

from lodestar.functions.accesslog import access_log_field, access_log_matched, access_log_pieces, bytes_or_null

FIELDS = ["ip", "ident", "user", "time", "request", "status", "bytes", "referrer", "agent"]


def _with_pieces(lines: DataFrame, col: str) -> DataFrame:
    matched = access_log_matched(col)
    return lines.select(
        F.col(col).alias("value"), matched.alias("matched"),
        F.when(matched, access_log_pieces(col)).alias("_pieces"),
    )


def parse_access_log(lines: DataFrame, col: str = "value") -> DataFrame:
    """Every line with ``matched`` and its nine combined-log fields; NULL fields
    for lines that do not parse. The user keeps its quotes, the time its zone."""
    parsed = _with_pieces(lines, col)
    p = F.col("_pieces")

    def field(name: str):
        return F.when(F.col("matched"), access_log_field("value", p, name))

    return parsed.select(
        "value", "matched",
        field("ip").alias("ip"), field("ident").alias("ident"), field("user").alias("user"),
        field("time").alias("time"), field("request").alias("request"),
        field("status").cast("int").alias("status"),
        bytes_or_null(field("bytes_text")).alias("bytes"),
        field("referrer").alias("referrer"), field("agent").alias("agent"),
    )


def access_log_stats(lines: DataFrame, col: str = "value") -> DataFrame:
    """``(ip, user, request, n, bytes)`` over all lines.

    Anonymous users ('-' in any case) and unparsed lines share the NULL key;
    bytes that are not all digits count as 0. The counts add up to the number
    of input lines.
    """
    parsed = _with_pieces(lines, col)
    p = F.col("_pieces")
    fields = parsed.select(
        "matched",
        access_log_field("value", p, "ip").alias("_ip"),
        access_log_field("value", p, "user").alias("_user"),
        access_log_field("value", p, "request").alias("_request"),
        access_log_field("value", p, "bytes_text").alias("_bytes_text"),
    )
    keyed = F.col("matched") & (F.lower("_user") != "-")
    rows = fields.select(
        F.when(keyed, F.col("_ip")).alias("ip"),
        F.when(keyed, F.col("_user")).alias("user"),
        F.when(keyed, F.col("_request")).alias("request"),
        F.coalesce(F.when(F.col("matched"), bytes_or_null(F.col("_bytes_text"))), F.lit(0).cast("bigint")).alias("_b"),
    )
    return rows.groupBy("ip", "user", "request").agg(F.count(F.lit(1)).alias("n"), F.sum("_b").alias("bytes"))


def top_clients(lines: DataFrame, k: int = 10, col: str = "value") -> DataFrame:
    """``(rank, ip, n, bytes)``: the k client IPs of parsed lines with the most
    requests (ties by ip ascending), with their byte totals (non-digit bytes as 0)."""
    parsed = keep_non_null(_with_pieces(lines, col), ["_pieces"])
    p = F.col("_pieces")
    rows = parsed.select(
        access_log_field("value", p, "ip").alias("ip"),
        F.coalesce(bytes_or_null(access_log_field("value", p, "bytes_text")), F.lit(0).cast("bigint")).alias("_b"),
    )
    counts = rows.groupBy("ip").agg(F.count(F.lit(1)).alias("n"), F.sum("_b").alias("bytes"))
    order = [F.col("n").desc(), F.col("ip").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "ip", "n", "bytes")


def with_log_epoch(df: DataFrame, text_col: str, out_col: str = "epoch") -> DataFrame:
    """Add ``out_col``: seconds since the epoch of a log time field
    'dd/MMM/yyyy:HH:mm:ss +zzzz', its own zone applied, or NULL.

    Integer arithmetic over the field's parts, computed step by step on named
    columns so each intermediate value is evaluated once per row.
    """
    parts = F.split(F.col(text_col), "[/: ]", -1)
    step = df.withColumn("_tp", parts)
    p = F.col("_tp")
    zone = F.element_at(p, 7)
    step = step.withColumns({
        "_local": F.when(
            (F.size(p) == 7) & zone.rlike(r"^[+-][0-9]{4}\z"),
            F.try_make_timestamp_ntz(
                F.element_at(p, 3).try_cast("int"), month_number(F.element_at(p, 2)),
                F.element_at(p, 1).try_cast("int"), F.element_at(p, 4).try_cast("int"),
                F.element_at(p, 5).try_cast("int"), F.element_at(p, 6).try_cast("int"),
            ),
        ),
        "_offset": F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
        * (F.substring(zone, 2, 2).try_cast("int") * 3600 + F.substring(zone, 4, 2).try_cast("int") * 60),
    })
    local = F.col("_local")
    seconds = (
        F.datediff(F.to_date(local), F.lit("1970-01-01").cast("date")).cast("bigint") * 86400
        + F.hour(local) * 3600 + F.minute(local) * 60 + F.second(local)
    )
    return step.withColumn(out_col, seconds - F.col("_offset")).drop("_tp", "_local", "_offset")


def timed_requests(lines: DataFrame, col: str = "value") -> DataFrame:
    """``(ip, at, request, bytes)`` of every line that parses and was logged at a real time.

    ``at`` is the logged instant in seconds since the epoch; bytes that are not all digits count as 0.
    """
    parsed = keep_non_null(_with_pieces(lines, col), ["_pieces"])
    p = F.col("_pieces")
    fields = parsed.select(
        access_log_field("value", p, "ip").alias("ip"),
        access_log_field("value", p, "time").alias("_time"),
        access_log_field("value", p, "request").alias("request"),
        F.coalesce(bytes_or_null(access_log_field("value", p, "bytes_text")), F.lit(0).cast("bigint")).alias("bytes"),
    )
    # As a generator's output, the time is computed once, whatever filters on it follow.
    real_time = F.explode(F.array_compact(F.array(log_time_seconds(F.col("_time")))))
    return fields.select("ip", real_time.alias("at"), "request", "bytes")


def hourly_traffic(lines: DataFrame, col: str = "value") -> DataFrame:
    """``(hour, n, bytes)``: requests and bytes per hour of the logged instant.

    Each line's time is read with its own zone, so lines logged in different
    zones land in the same UTC hour. Lines that do not parse, or whose time does
    not, are left out; bytes that are not all digits count as 0.
    """
    parsed = keep_non_null(_with_pieces(lines, col), ["_pieces"])
    p = F.col("_pieces")
    fields = parsed.select(
        access_log_field("value", p, "time").alias("_time"),
        F.coalesce(bytes_or_null(access_log_field("value", p, "bytes_text")), F.lit(0).cast("bigint")).alias("_b"),
    )
    timed = keep_non_null(with_log_epoch(fields, "_time", "_epoch"), ["_epoch"])
    hours = timed.select(F.timestamp_seconds(F.col("_epoch") - F.pmod("_epoch", F.lit(3600))).alias("hour"), "_b")
    return hours.groupBy("hour").agg(F.count(F.lit(1)).alias("n"), F.sum("_b").alias("bytes"))
