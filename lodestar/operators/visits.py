"""Visits: the requests of one client with no long idle time between them.

Requests are rows ``(ip, at, request, bytes)`` with ``at`` in seconds since the epoch. A client that sends a tenth of
all requests must not fill one task, so its time is cut into blocks. Each block is worked on by itself, and what
crosses a block's end is settled over a few rows per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

IDLE_SECONDS = 1800
DAY = 86400


def _session(start: Column, seconds: Column) -> Column:
    return F.session_window(F.timestamp_seconds(start), F.make_interval(secs=seconds))


def visits(requests: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """``(ip, started_at, ended_at, requests, bytes)``: one row per visit.

    A visit ends where the client's next request is more than ``idle_seconds`` later. The order of the rows does not
    matter: a late line belongs where its time falls and may join two visits. Sessions are built per client and day
    first, from at most one row per second, and then joined across days from at most a few dozen rows per day.
    """
    idle = F.lit(idle_seconds)
    totals = [F.min("_from").alias("_from"), F.max("_to").alias("_to"), F.sum("_n").alias("_n"), F.sum("_b").alias("_b")]
    rows = requests.select("ip", F.col("at").alias("_from"), F.col("at").alias("_to"), F.lit(1).alias("_n"),
                           F.col("bytes").alias("_b"), F.floor(F.col("at") / DAY).alias("_day"))
    of_day = rows.groupBy("ip", "_day", _session(F.col("_from"), idle)).agg(*totals).drop("session_window")
    whole = of_day.groupBy("ip", _session(F.col("_from"), F.col("_to") - F.col("_from") + idle)).agg(*totals)
    return whole.select("ip", F.timestamp_seconds("_from").alias("started_at"), F.timestamp_seconds("_to").alias("ended_at"),
                        F.col("_n").alias("requests"), F.col("_b").alias("bytes"))


def page_of(request: Column) -> Column:
    """The page of a request line: its second word, or all of a text without spaces, up to the first '?'."""
    words = F.split(request, " ", -1)
    return F.substring_index(F.coalesce(F.try_element_at(words, F.lit(2)), request), "?", 1)


def page_flow(requests: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """``(page, next_page, n, share)``: how often a visit goes from one page to another, NULL where it ends.

    Requests of a visit are ordered by time and request text. Equal requests of one second are one row with a count,
    of which all but the last lead to their own page. Blocks are longer than the idle time, so a visit's next request
    lies in the same block or the one after; the first request of each block is also shown to the block before it.
    """
    block = 2 * idle_seconds
    rows = requests.groupBy("ip", "at", "request").agg(F.count(F.lit(1)).alias("_n")).withColumns(
        {"_block": F.floor(F.col("at") / block), "_page": page_of(F.col("request"))})
    first = F.min(F.struct("at", "request", "_page")).alias("_first")
    shown = rows.groupBy("ip", "_block").agg(first).select(
        "ip", "_first.at", "_first.request", F.lit(None).cast("bigint").alias("_n"), (F.col("_block") - 1).alias("_block"),
        "_first._page")
    order = Window.partitionBy("ip", "_block").orderBy("at", "request")
    following = F.lead(F.struct("at", "_page")).over(order)
    seen = rows.unionByName(shown).withColumn("_next", following).where(F.col("_n").isNotNull())
    onward = F.when(F.col("_next.at") - F.col("at") <= idle_seconds, F.col("_next._page"))
    steps = seen.select("_page", F.explode(F.array(
        F.struct(onward.alias("next_page"), F.lit(1).cast("bigint").alias("_steps")),
        F.struct(F.col("_page").alias("next_page"), (F.col("_n") - 1).alias("_steps")))).alias("_s"))
    counts = steps.where("_s._steps > 0").groupBy(F.col("_page").alias("page"), "_s.next_page").agg(
        F.sum("_s._steps").alias("n"))
    totals = counts.groupBy("page").agg(F.sum("n").alias("_all"))
    return counts.join(totals, "page").select("page", "next_page", "n", (F.col("n") / F.col("_all")).alias("share"))
