"""Visits, page flow and client reach over made-up log lines."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from lodestar.operators import accesslog, reach, visits
from lodestar.plans import logs

T0 = dt.datetime(2015, 5, 1, tzinfo=dt.timezone.utc)


def _requests(spark, rows):
    return spark.createDataFrame(rows, "ip string, at bigint, request string, bytes bigint")


def _seconds(moment):
    return int(moment.replace(tzinfo=dt.timezone.utc).timestamp())


def test_thirty_idle_minutes_continue_a_visit_and_one_second_more_ends_it(spark):
    rows = [("a", at, "GET / HTTP/1.1", 1) for at in (0, 1800, 3601)]
    got = sorted((_seconds(r.started_at), _seconds(r.ended_at), r.requests) for r in visits.visits(_requests(spark, rows)).collect())
    assert got == [(0, 1800, 2), (3601, 3601, 1)]


def test_a_late_line_joins_two_visits_across_midnight(spark):
    midnight = 86400
    rows = [("a", midnight - 1500, "x", 1), ("a", midnight + 1500, "x", 2)]
    assert visits.visits(_requests(spark, rows)).count() == 2
    joined = visits.visits(_requests(spark, [*rows, ("a", midnight, "x", 4)])).collect()
    assert [(r.requests, r.bytes) for r in joined] == [(3, 7)]


def _plain_visits(rows, idle=1800):
    found, last = [], {}
    for ip, at, request, size in sorted(rows):
        if ip not in last or at - last[ip][-1][1] > idle:
            last[ip] = []
            found.append((ip, last[ip]))
        last[ip].append((request, at, size))
    return found


def test_visits_and_steps_equal_a_plain_loop(spark):
    rng = random.Random(7)
    pages = ["GET /a?x=1 HTTP/1.1", "GET /a HTTP/1.1", "GET /b HTTP/1.1", "odd", "odd?q", "GET  /double"]
    rows = [(rng.choice("aaab"), rng.randrange(0, 400) * 900 + rng.choice([0, 0, 1]), rng.choice(pages), rng.randrange(9))
            for _ in range(900)]
    expected = _plain_visits(rows)
    got = {(r.ip, _seconds(r.started_at), _seconds(r.ended_at), r.requests, r.bytes) for r in visits.visits(_requests(spark, rows)).collect()}
    assert got == {(ip, v[0][1], v[-1][1], len(v), sum(x[2] for x in v)) for ip, v in expected}

    def page(request):
        return (request.split(" ")[1] if " " in request else request).split("?")[0]

    steps = {}
    for _, visit in expected:
        for here, there in zip(visit, [*visit[1:], None]):
            key = page(here[0]), there and page(there[0])
            steps[key] = steps.get(key, 0) + 1
    flow = visits.page_flow(_requests(spark, rows)).collect()
    assert {(r.page, r.next_page): r.n for r in flow} == steps
    for name in {r.page for r in flow}:
        assert abs(sum(r.share for r in flow if r.page == name) - 1) < 1e-9


def test_only_real_log_times_count(spark):
    def line(time):
        return f'10.0.0.1 - - [{time}] "GET / HTTP/1.1" 200 5 "-" "a"'

    # made-up lines: a day, an hour, a second and a zone that do not exist, and a short day
    bad = ["31/Apr/2015:00:00:00 +0000", "01/May/2015:24:00:00 +0000", "01/May/2015:00:00:60 +0000",
           "01/May/2015:00:00:00 +9999", "1/May/2015:00:00:00 +0000", "01/may/2015:00:00:00 +0000"]
    lines = spark.createDataFrame([(line(t),) for t in [*bad, "01/May/2015:08:45:15 +0800", "30/Apr/2015:23:15:15 -0130"]],
                                  "value string")
    assert [r["at"] - _seconds(T0) for r in accesslog.timed_requests(lines).collect()] == [2715, 2715]


def test_daily_summaries_answer_any_period(spark):
    days = [T0.date() + dt.timedelta(d) for d in (0, 1, 5)]
    rows = [(days[0], str(i)) for i in range(2000)] + [(days[1], str(i)) for i in range(1000, 4000)] + [(days[2], "new")]
    summaries = reach.daily_summaries(spark.createDataFrame(rows * 2, "day date, ip string"), "day", "ip").cache()

    def near(value, exact):
        return abs(value - exact) <= 0.05 * exact

    trailing = {r.day: r for r in reach.trailing_distinct(summaries, (1, 2, 5), "clients").collect()}
    assert sorted(trailing) == days
    assert near(trailing[days[1]].clients_1, 3000) and near(trailing[days[1]].clients_2, 4000)
    assert trailing[days[2]].clients_1 == 1 and near(trailing[days[2]].clients_5, 3001)
    assert near(reach.distinct_between(summaries, days[0], days[2]).first().n, 4001)
    assert reach.distinct_between(summaries, days[2] + dt.timedelta(1), days[2] + dt.timedelta(9)).first().n == 0


def test_client_reach_of_the_log_is_near_the_exact_counts(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    lines = spark.read.parquet(f"{tables}/access_lines.parquet")
    seen = accesslog.timed_requests(lines).select("ip", F.expr("date_from_unix_date(CAST(at DIV 86400 AS INT))").alias("day")).distinct().collect()
    for row in logs.client_reach(spark, tables).collect():
        for length, value in ((1, row.clients_1), (7, row.clients_7), (30, row.clients_30)):
            exact = len({r.ip for r in seen if row.day - dt.timedelta(length) < r.day <= row.day})
            assert abs(value - exact) <= 0.05 * exact


def test_jobs_read_text_and_write_tables(spark, scratch):
    source = os.path.join(scratch, "log.txt")
    with open(source, "w") as fh:
        fh.write('10.0.0.1 - - [01/May/2015:08:45:15 +0800] "GET /a HTTP/1.1" 200 5 "-" "a"\nnot a log line\n')
    assert logs.run_visit_job(spark, source, os.path.join(scratch, "visits")).first().requests == 1
    assert logs.run_page_flow_job(spark, source, os.path.join(scratch, "flow")).first().page == "/a"
