"""Storage-cluster status lines turned into per-monitor daily metric series.

Observations come from status messages reporting operation rates. Series are
aligned to one uniform daily index shared by every monitor. The slot value of a
(monitor, day) is chosen by a map-side-combined aggregation, so a hot monitor
costs one partial row per map task; series are then assembled per monitor from
at most one row per index day, which bounds every group by the index length.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.dates import clock_seconds
from lodestar.functions.text import contains_any, split_keep_inner
from lodestar.operators.rows import keep_non_null

OPS_MARKER = "op/s"
# Token positions counted from the end of a full status message: the write rate
# sits fifth from the end and its unit fourth, whatever the unit.
METRIC_FROM_END = 5
UNIT_FROM_END = 4
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def status_messages(docs: DataFrame, field: str = "message", marker: str = OPS_MARKER) -> DataFrame:
    """The message field of records whose message contains ``marker`` (case-sensitive)."""
    return docs.select(field).where(contains_any(F.col(field), [marker]))


def _token(tokens: Column, i: int) -> Column:
    return F.try_element_at(tokens, F.lit(i))


def parse_cluster_status(docs: DataFrame, field: str = "message", metric_from_end: int = METRIC_FROM_END,
                         unit_from_end: int = UNIT_FROM_END) -> DataFrame:
    """``(ts, day, monitor, metric, unit)`` per status message reporting operation rates.

    Tokens are the texts between single spaces, without empty ones at the end. day is token 1 as yyyy-MM-dd,
    monitor token 3, metric and unit the tokens at the given positions from the
    end, ts tokens 1 and 2 read as UTC. Records whose day or metric does not
    parse are dropped.
    """
    msgs = status_messages(docs, field)
    tokens = split_keep_inner(field, " ")
    metric_text = _token(tokens, -metric_from_end)
    parsed = msgs.select(
        F.concat(_token(tokens, 1), F.lit(" "), _token(tokens, 2), F.lit("Z")).try_cast("timestamp").alias("ts"),
        F.try_to_date(_token(tokens, 1), "yyyy-MM-dd").alias("day"),
        _token(tokens, 3).alias("monitor"),
        F.when(metric_text.rlike(_DECIMAL), metric_text.try_cast("double")).alias("metric"),
        _token(tokens, -unit_from_end).alias("unit"),
    )
    return keep_non_null(parsed, ["day", "metric"])


def index_days(start: dt.date, end: dt.date, step_days: int = 1) -> Column:
    """The index as an array of dates, both ends included."""
    return F.sequence(F.lit(start), F.lit(end), F.expr(f"INTERVAL {int(step_days)} DAYS"))


def time_grid(keys: DataFrame, key: str, start: dt.date, end: dt.date, step_days: int = 1) -> DataFrame:
    """``(key, day)`` for every key row and every index day; the index is a
    constant array exploded on each key row."""
    return keys.select(key, F.explode(index_days(start, end, step_days)).alias("day"))


def series_long(obs: DataFrame, key: str, start: dt.date, end: dt.date, step_days: int = 1) -> DataFrame:
    """One row per (observed key, index day) with the slot value or NULL.

    The wide vectors of :func:`series_align` are exploded next to the index days,
    so the long form needs no join against a key-by-day grid.
    """
    days = index_days(start, end, step_days)
    wide = series_align(obs, key, start, end, step_days)
    pairs = F.arrays_zip(days.alias("day"), F.col("values").alias("value"))
    return wide.select(key, F.explode(pairs).alias("_p")).select(key, "_p.day", "_p.value")


def series_align(obs: DataFrame, key: str, start: dt.date, end: dt.date, step_days: int = 1) -> DataFrame:
    """``(key, values)``: one vector per observed key over the index, NULL for gaps.

    Every key with any observation gets a vector, even with no point in the index.
    """
    days = index_days(start, end, step_days)
    slot_day = F.when(F.array_contains(days, F.col("day")), F.col("day"))
    best = F.max_by("metric", F.struct("ts", "metric"))
    per_slot = obs.groupBy(key, slot_day.alias("_day")).agg(best.alias("_value"))
    per_key = per_slot.groupBy(key).agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("_day").isNotNull(), F.struct("_day", "_value")))
        ).alias("_slots")
    )
    values = F.transform(days, lambda d: F.try_element_at(F.col("_slots"), d).cast("double"))
    return per_key.select(key, values.alias("values"))


def series_gaps(obs: DataFrame, key: str, start: dt.date, end: dt.date, step_days: int = 1) -> DataFrame:
    """``(key, day)`` for every observed key and index day with no observation."""
    return series_long(obs, key, start, end, step_days).where(F.col("value").isNull()).select(key, "day")


def series_count(series: DataFrame, distinct_values: bool = False, values_col: str = "values") -> DataFrame:
    """One row ``n``: number of series, or of distinct value vectors."""
    if distinct_values:
        series = series.select(values_col).distinct()
    return series.agg(F.count(F.lit(1)).alias("n"))


# The token that follows a write rate and its unit, and the bytes per second of each unit.
WRITE_MARKER = "wr,"
RATE_UNITS = {"B/s": 1, "kB/s": 1024, "MB/s": 1024 * 1024}
SPIKE_FACTOR = 3


def write_rates(docs: DataFrame, field: str = "message") -> DataFrame:
    """``(monitor, day, rate)`` per status message with a write rate, in bytes per second.

    The rate is the number of ASCII digits and the unit just before the first 'wr,'; day and monitor are tokens 1
    and 3. Messages without a rate or a real day are left out.
    """
    tokens = docs.select(F.split(field, " ", -1).alias("_t")).where(F.col(field).contains(WRITE_MARKER))
    at = F.array_position("_t", WRITE_MARKER).cast("int")
    t = F.col("_t")
    unit = F.create_map(*[F.lit(x) for pair in RATE_UNITS.items() for x in pair])
    parts = tokens.select(
        F.try_element_at(t, F.lit(3)).alias("monitor"), F.try_element_at(t, F.lit(1)).alias("_day"),
        F.when(at > 2, F.get(t, at - 3)).alias("_number"), F.when(at > 2, unit[F.get(t, at - 2)]).alias("_unit"))
    return keep_non_null(parts.select(
        "monitor", F.when(F.col("_day").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("_day").try_cast("date")).alias("day"),
        F.when(F.col("_number").rlike(r"^[0-9]+\z"), F.col("_number").try_cast("double") * F.col("_unit")).alias("rate"),
    ), ["day", "rate"])


def _days_before(key: str, first: int, last: int):
    """The rows of a key's calendar days from ``first`` to ``last``, counted from the current day."""
    return Window.partitionBy(key).orderBy(F.unix_date("day")).rangeBetween(first, last)


def write_spikes(rates: DataFrame, days: int = 7, factor: float = SPIKE_FACTOR) -> DataFrame:
    """``(monitor, day, peak, baseline, spike)``: is a day's peak far above the peaks of the ``days`` days before?

    ``baseline`` is the median of the peaks on those calendar days, skipping days without a rate; without any, it
    and ``spike`` are NULL. A monitor's records are combined to one row per day before the window.
    """
    peaks = rates.groupBy("monitor", "day").agg(F.max("rate").alias("peak"))
    baseline = F.percentile("peak", 0.5).over(_days_before("monitor", -days, -1))
    return peaks.withColumn("baseline", baseline).select(
        "monitor", "day", "peak", "baseline", (F.col("peak") > factor * F.col("baseline")).alias("spike"))


# Slopes up to this many gigabytes a day count as no growth.
LEAST_GROWTH = 0.001


def space_readings(docs: DataFrame) -> DataFrame:
    """``(monitor, day, used_gb, total_gb)``: a monitor's last space reading of each day, by the shipper's parse.

    A reading has a monitor, used and total of 1 to 18 ASCII digits, and a real date and time.
    """
    digits, fraction = r"^[0-9]{1,18}\z", r"\.[0-9]+\z"
    clock = F.regexp_replace("time", fraction, "")
    gigabytes = {c: F.when(F.col(c).rlike(digits), F.col(c).try_cast("bigint")) for c in ("used", "total")}
    rows = keep_non_null(docs.select(
        F.col("mon").alias("monitor"), clock_seconds(F.col("date"), clock).alias("_at"),
        F.rpad(F.regexp_extract("time", r"\.([0-9]+)\z", 1), 9, "0").alias("_part"),
        F.col("date").try_cast("date").alias("day"), *[x.alias(c) for c, x in gigabytes.items()],
    ), ["monitor", "_at", "used", "total"])
    last = rows.groupBy("monitor", "day").agg(F.max(F.struct("_at", "_part", "used", "total")).alias("_last"))
    return last.select("monitor", "day", F.col("_last.used").alias("used_gb"), F.col("_last.total").alias("total_gb"))


def space_outlook(readings: DataFrame, days: int = 30) -> DataFrame:
    """``(monitor, day, used_gb, total_gb, growth_gb, days_left)``: how fast each monitor fills, and when it is full.

    ``growth_gb`` is the slope per calendar day of the least-squares line through the used space of the ``days`` days
    that end on the row's day; NULL with fewer than two readings. ``days_left`` is NULL without growth.
    """
    recent = _days_before("monitor", 1 - days, 0)
    x, y = F.unix_date("day").cast("decimal(10, 0)"), F.col("used_gb").cast("decimal(18, 0)")
    # Sums of whole numbers are exact in any order; only the last division rounds.
    n, sx, sy, sxy, sxx = (F.sum(v).over(recent) for v in (F.lit(1), x, y, x * y, x * x))
    slope = F.try_divide((n * sxy - sx * sy).cast("double"), (n * sxx - sx * sx).cast("double"))
    left = (F.col("total_gb") - F.col("used_gb")) / F.col("growth_gb")
    return readings.withColumn("growth_gb", slope).withColumn(
        "days_left", F.when(F.col("growth_gb") > LEAST_GROWTH, left))
