"""Write spikes and space outlook over made-up status records."""

import datetime as dt

from lodestar.operators import timeseries as ts


def _status(day, rate, unit="B/s", monitor="mon.0"):
    return f"{day} 10:00:00.0 {monitor} addr : cluster; 1 B/s rd, {rate} {unit} wr, 3 op/s"


def test_median_of_the_seven_days_before_skips_missing_days(spark):
    days = {1: 10, 2: 40, 4: 20, 8: 31, 9: 91, 20: 5}
    messages = [_status(f"2016-01-{d:02}", rate) for d, rate in days.items()]
    # lower rates, repeats, unreadable numbers, units and days change nothing
    messages += [messages[0], _status("2016-01-02", 1), _status("2016-01-02", "n/a"), _status("2016-01-02", 9999, "GB/s"),
                 _status("2016-02-30", 5), _status("2016-1-02", 9999), "2016-01-02 wr, x 5 B/s wr,", None]
    docs = spark.createDataFrame([(m,) for m in messages], "message string")
    got = {r.day.day: (r.peak, r.baseline, r.spike) for r in ts.write_spikes(ts.write_rates(docs)).collect()}
    assert got == {1: (10, None, None), 2: (40, 10, True), 4: (20, 25, False), 8: (31, 20, False), 9: (91, 31, False),
                   20: (5, None, None)}


def test_rate_units(spark):
    docs = spark.createDataFrame([(_status("2016-01-01", 2, unit, unit),) for unit in ("B/s", "kB/s", "MB/s")], "message string")
    assert {r.monitor: r.rate for r in ts.write_rates(docs).collect()} == {"B/s": 2, "kB/s": 2048, "MB/s": 2097152}


def test_space_outlook_follows_the_last_reading_of_each_day(spark):
    rows = [("m", "2016-01-01", "10:00:00", "100", "1000"), ("m", "2016-01-01", "10:00:00.25", "110", "1000"),
            ("m", "2016-01-03", "09:00:00.9", "130", "1000"), ("m", "2016-01-03", "08:59:59", "900", "1000"),
            ("m", "2016-03-01", "00:00:00", "50", "1000"), ("m", "2016-01-04", "25:00:00", "1", "1"),
            (None, "2016-01-04", "10:00:00", "1", "1"), ("m", "2016-01-04", "10:00:00", "-1", "1"), ("m", None, None, None, None)]
    docs = spark.createDataFrame(rows * 2, "mon string, date string, time string, used string, total string")
    got = {r.day: tuple(r)[2:] for r in ts.space_outlook(ts.space_readings(docs)).collect()}
    assert got == {dt.date(2016, 1, 1): (110, 1000, None, None), dt.date(2016, 1, 3): (130, 1000, 10.0, 87.0),
                   dt.date(2016, 3, 1): (50, 1000, None, None)}


def test_a_message_ending_in_a_space_keeps_its_tokens(spark):
    docs = spark.createDataFrame([(_status("2016-01-01", 7) + "  ",)], "message string")
    assert [(r.metric, r.unit) for r in ts.parse_cluster_status(docs).collect()] == [(7.0, "B/s")]
