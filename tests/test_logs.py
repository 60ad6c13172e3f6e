import os

from pyspark.sql import functions as F

from lodestar.operators import accesslog as ops
from lodestar.plans import logs as plans


def _line(ip="10.0.0.1", user='"ann"', request="GET /a HTTP/1.1", status="200", size="1204"):
    return f'{ip} - {user} [01/May/2015:08:45:15 +0800] "{request}" {status} {size} "-" "agent/1.0"'


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_two_lines_of_one_key(spark):
    stats = ops.access_log_stats(_lines(spark, [_line(size="1204"), _line(size="77")])).collect()
    assert [tuple(r) for r in stats] == [("10.0.0.1", '"ann"', "GET /a HTTP/1.1", 2, 1281)]


def test_anonymous_and_unparsed_lines_share_the_null_key(spark):
    stats = ops.access_log_stats(_lines(spark, [_line(user="-", size="40"), "junk", _line(user="-", size="-")]))
    assert [tuple(r) for r in stats.collect()] == [(None, None, None, 3, 40)]


def test_dash_bytes_count_zero(spark):
    stats = ops.access_log_stats(_lines(spark, [_line(user="bob", size="-")])).collect()
    assert [(r.user, r.n, r.bytes) for r in stats] == [("bob", 1, 0)]


def test_fields_of_parsed_and_unparsed_lines(spark):
    # made-up lines: a host name in place of an IP, a NUL inside the request, a space-led line
    rows = ops.parse_access_log(_lines(spark, [
        _line(), "host.example - - [01/May/2015:08:45:15 +0800] \"GET / HTTP/1.1\" 200 1 \"-\" \"a\"",
        _line(request="GET /p\u0000q HTTP/1.1"), " " + _line(),
    ])).collect()
    first = rows[0]
    assert first.matched and first.user == '"ann"' and first.time == "01/May/2015:08:45:15 +0800"
    assert (first.status, first.bytes, first.referrer, first.agent) == (200, 1204, "-", "agent/1.0")
    assert not rows[1].matched and rows[1].ip is None and rows[1].bytes is None
    # a NUL inside a field is extracted exactly, group by group
    assert rows[2].matched and rows[2].request == "GET /p\u0000q HTTP/1.1" and rows[2].bytes == 1204
    assert not rows[3].matched


def test_counts_add_up_to_input_lines(spark, data_root):
    tables = os.path.join(data_root, "odd")
    total = spark.read.parquet(f"{tables}/access_lines.parquet").count()
    assert plans.access_log_report(spark, tables).agg(F.sum("n")).first()[0] == total


def test_log_job_reads_text_and_writes_table(spark, scratch):
    src = os.path.join(scratch, "log.txt")
    with open(src, "w") as fh:
        fh.write(_line() + "\n" + _line(size="5") + "\nnot a log line\n")
    out = plans.run_log_job(spark, src, os.path.join(scratch, "out"))
    assert {(r.user, r.n, r.bytes) for r in out.collect()} == {('"ann"', 2, 1209), (None, 1, 0)}
