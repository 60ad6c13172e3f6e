"""The deployable jobs, run on files the tests write."""

import datetime as dt
import json
import os
from lodestar.plans import cells as cell_plans
from lodestar.plans import cluster, pipetext


def _status(day, monitor, rate):
    # a made-up status line in the storage cluster's log layout
    return (f"{day} 10:00:00.000001 {monitor} 10.0.0.1:6789/0 1 : cluster [INF] pgmap v1: 8 pgs: 8 active+clean; "
            f"1 GB data, 2 GB used, 3 GB / 5 GB avail; 10 B/s rd, {rate} kB/s wr, 7 op/s")


def test_cluster_job_over_a_json_index(spark, scratch):
    index = os.path.join(scratch, "index.json")
    docs = [{"message": _status("2016-01-25", "mon.a", 5), "host": "h"},
            {"message": _status("2016-01-27", "mon.a", 9), "host": "h"},
            {"message": _status("2016-02-01", "mon.b", 1), "host": "h"},
            {"message": "2016-01-25 10:00:00 mon.a osd.3 boot", "host": "h"}, {"host": "h"}]
    with open(index, "w") as fh:
        fh.write("\n".join(json.dumps(d) for d in docs) + "\n")
    series, count = cluster.run_cluster_job(spark, index)
    assert {r.monitor: r["values"] for r in series.collect()} == {"mon.a": [5.0, None, 9.0], "mon.b": [None] * 3}
    assert count.first().n == 2


def test_token_cell_put_job_appends_a_newer_version(spark, scratch):
    table = os.path.join(scratch, "cells")
    stored = spark.createDataFrame([(bytearray(b"1"), bytearray(b"f"), bytearray(b"a"), bytearray(b"old"), 5),
                                    (bytearray(b"2"), bytearray(b"f"), bytearray(b"b"), bytearray(b"x"), 5)],
                                   "row_key binary, family binary, qualifier binary, value binary, version bigint")
    stored.write.parquet(table)
    src = os.path.join(scratch, "names.txt")
    with open(src, "w") as fh:
        fh.write("a|c|\nc\n")
    visible = pipetext.run_token_cell_put(spark, table, "f", src, version=6)
    got = {(bytes(r.row_key), bytes(r.qualifier)): bytes(r.value) for r in visible.collect()}
    assert got == {(b"1", b"a"): b"1", (b"1", b"c"): b"1", (b"2", b"b"): b"x"}


def test_cell_delete_job_writes_the_remaining_rows(spark, scratch):
    table = os.path.join(scratch, "cells")
    spark.createDataFrame([(bytearray(str(i).encode()), bytearray(b"f"), bytearray(b"q"), bytearray(b"v"), v)
                           for i in (1, 2, 3) for v in (1, 2)],
                          "row_key binary, family binary, qualifier binary, value binary, version bigint") \
        .write.parquet(table)
    keys = spark.createDataFrame([(bytearray(b"2"),), (bytearray(b"9"),)], "row_key binary")
    left = cell_plans.run_cell_delete(spark, table, keys, os.path.join(scratch, "out"))
    assert sorted((bytes(r.row_key), r.version) for r in left.collect()) == [(b"1", 1), (b"1", 2), (b"3", 1), (b"3", 2)]
    lines = {bytes(r.row_key): r.line for r in cell_plans.run_cell_get(spark, table, keys).collect()}
    assert lines == {b"2": "2:(q,v)"}


def test_people_ingest_job_upserts_tokens_and_exports(spark, scratch):
    people = os.path.join(scratch, "people")
    spark.createDataFrame([(1, "Old", dt.datetime(1990, 1, 1)), (7, "Keep", None)],
                          "id bigint, name string, birth_date timestamp").write.parquet(people)
    src = os.path.join(scratch, "names.txt")
    with open(src, "w") as fh:
        fh.write("Ann|Bo\nCy\n")
    table = pipetext.run_token_people_ingest(spark, people, src, os.path.join(scratch, "out"),
                                             os.path.join(scratch, "export"))
    got = sorted(tuple(r) for r in table.collect())
    assert got == [(0, "Ann", None), (1, "Bo", dt.datetime(1990, 1, 1)), (2, "Cy", None), (7, "Keep", None)]
    lines = sorted(r.value for r in spark.read.text(os.path.join(scratch, "export")).collect())
    assert lines[1] == "{id: 1, name: Bo, birth_date: 1990-01-01T00:00:00Z}"


def test_command_line_runs_the_log_job(spark, scratch):
    from lodestar.cli import main

    src = os.path.join(scratch, "log.txt")
    with open(src, "w") as fh:
        fh.write('10.0.0.1 - - [01/May/2015:08:45:15 +0800] "GET / HTTP/1.1" 200 7 "-" "a"\n')
    main(["logs", src, os.path.join(scratch, "out")])
    assert [(r.n, r.bytes) for r in spark.read.parquet(os.path.join(scratch, "out")).collect()] == [(1, 7)]


def test_text_lines_keep_file_order_across_files_and_splits(spark, scratch):
    from lodestar.operators.keyed import assign_row_ids
    from lodestar.sources import text

    folder = os.path.join(scratch, "texts")
    os.makedirs(folder)
    expected = []
    for name, count in (("a.txt", 3), ("b.txt", 4000), ("c.txt", 1)):
        with open(os.path.join(folder, name), "w") as fh:
            rows = [f"{name}-{i:05d}" for i in range(count)]
            fh.write("\n".join(rows) + "\n")
            expected += rows
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = text.text_scan_in_order(spark, folder)
        assert lines.rdd.getNumPartitions() > 3
        numbered = assign_row_ids(lines, text.LINE_ORDER).orderBy("id").select("value").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.value for r in numbered] == expected


def test_command_line_runs_the_order_and_cluster_jobs(spark, scratch):
    from lodestar.cli import main

    orders, views = os.path.join(scratch, "orders"), os.path.join(scratch, "views")
    os.makedirs(orders)
    os.makedirs(views)
    with open(os.path.join(orders, "o.csv"), "w") as fh:
        fh.write("storeid,catid_1,catid_2,orderno,datestime,amt,userid\n3,a,b,1,20150902000000,10,u9\n,,\n")
    with open(os.path.join(views, "v.csv"), "w") as fh:
        fh.write("dates,time,storeid,catid_1,catid_2,userid\n")
    main(["orders", views, orders, os.path.join(scratch, "out"), os.path.join(scratch, "bad")])
    assert [tuple(r) for r in spark.read.parquet(os.path.join(scratch, "out")).collect()] == [("u9", 3, 1, 10)]
    assert [r.reason for r in spark.read.parquet(os.path.join(scratch, "bad")).collect()] == ["short"]
    index = os.path.join(scratch, "index.json")
    with open(index, "w") as fh:
        fh.write(json.dumps({"message": _status("2016-01-26", "mon.b", 3)}) + "\n")
    main(["cluster", index, os.path.join(scratch, "series")])
    assert [r["values"] for r in spark.read.parquet(os.path.join(scratch, "series")).collect()] == [[None, 3.0, None]]
