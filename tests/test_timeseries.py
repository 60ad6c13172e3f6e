import datetime as dt

from lodestar.operators import timeseries as ts

# A made-up status line in the storage cluster's log layout.
STATUS = ("2017-02-14 11:42:17.120000 mon.0 10.0.0.1:6789/0 120 : cluster [INF] pgmap v99: 64 pgs: 64 active+clean; "
          "10 GB data, 30 GB used, 70 GB / 100 GB avail; 120 B/s rd, 20512 kB/s wr, 37 op/s")


def test_parse_status_message(spark):
    docs = spark.createDataFrame([(STATUS,), ("2017-02-14 09:00:00 mon.0 osd.1 boot",), (None,),
                                  (STATUS.replace("20512", "n/a"),)], "message string")
    rows = ts.parse_cluster_status(docs).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.day, r.monitor, r.metric, r.unit) == (dt.date(2017, 2, 14), "mon.0", 20512.0, "kB/s")
    assert r.ts == dt.datetime(2017, 2, 14, 11, 42, 17, 120000)


def test_series_slots(spark):
    obs = spark.createDataFrame([
        ("m", dt.datetime(2016, 1, 25, 1), dt.date(2016, 1, 25), 1.0),
        ("m", dt.datetime(2016, 1, 25, 2), dt.date(2016, 1, 25), 2.0),
        ("m", dt.datetime(2016, 1, 27, 2), dt.date(2016, 1, 27), 5.0),
        ("m", dt.datetime(2016, 1, 28, 2), dt.date(2016, 1, 28), 9.0),
        ("n", dt.datetime(2016, 2, 1, 2), dt.date(2016, 2, 1), 9.0),
    ], "monitor string, ts timestamp, day date, metric double")
    start, end = dt.date(2016, 1, 25), dt.date(2016, 1, 27)
    series = {r.monitor: r["values"] for r in ts.series_align(obs, "monitor", start, end).collect()}
    assert series == {"m": [2.0, None, 5.0], "n": [None, None, None]}
    long = sorted(tuple(r) for r in ts.series_long(obs, "monitor", start, end).collect())
    assert long[:3] == [("m", start, 2.0), ("m", dt.date(2016, 1, 26), None), ("m", end, 5.0)]
    assert len(long) == 6
    assert ts.series_count(ts.series_align(obs, "monitor", start, end)).first().n == 2
    assert ts.series_count(ts.series_align(obs, "monitor", start, end), distinct_values=True).first().n == 2
