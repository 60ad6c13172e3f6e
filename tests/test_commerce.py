import os
from lodestar.plans import commerce as plans
from lodestar.sources import shop

ORDERS = "storeid bigint, orderno string, datestime string, amt bigint, userid string"
ORDER_HEADER = "storeid,catid_1,catid_2,orderno,datestime,amt,userid"


def _lines(spark, values, file="orders/a.csv"):
    return spark.createDataFrame([(file, v) for v in values], "file string, value string")


def _order(store, orderno, datestime, amt, user):
    return f"{store},c1,c2,{orderno},{datestime},{amt},{user}"


def test_order_scan_drops_headers_and_quarantines_incomplete_lines(spark):
    lines = _lines(spark, [
        "﻿" + ORDER_HEADER,
        _order(7, "0001", "20150601000000", 10, "u1"),
        _order(7, "0002", "20150601000000", 10, "u1") + ",extra,fields",
        "7,c1,updates,0003,20150601000000,10,u1",
        "7,c1,c2,0004,20150601000000",
        "",
        "x7,c1,c2,0005,20150601000000,10,u1",
        "7,c1,c2,0006,20150601000000,12.50,u1",
        "7,c1,c2,0007,20150601000000, 5,u1",
        "7,c1,c2,0008,20150601000000,-5,",
        "7,c1,c2,0009,20150601000000,-5,u2",
        "7,c1,c2,0010,2015-06-01 00:00:00,N/A,u2",
        "a line with dates in it",
    ])
    kept = sorted(shop.order_scan(lines).collect(), key=lambda r: r.orderno)
    # 'updates' contains the header marker, so that data line is dropped like a header
    assert [r.orderno for r in kept] == ["0001", "0002", "0009"]
    assert kept[2].amt == -5 and kept[2].storeid == 7
    reasons = {r.value.split(",")[3] if r.value else "": r.reason for r in shop.order_rejects(lines).collect()}
    assert reasons == {"0004": "short", "": "short", "0005": "bad_store", "0006": "bad_amount",
                       "0007": "bad_amount", "0008": "no_user", "0010": "bad_amount"}


def test_view_scan_keeps_pieces_as_written(spark):
    lines = _lines(spark, ["dates,time,storeid,catid_1,catid_2,userid", "2015-06-02,10:00:00, 3,a,b,u1,x",
                           "2015-06-02,10:00:00,3,a,b", "2015-06-02,10:00:00,3,a,b,"], "views/v.csv")
    rows = shop.view_scan(lines).collect()
    assert [tuple(r) for r in rows] == [("2015-06-02", "10:00:00", " 3", "a", "b", "u1")]


def _profiles(spark, rows):
    return spark.createDataFrame(rows, "userid string, period string, store bigint, n bigint, avg_amt bigint")


def test_order_job_writes_result_and_quarantine(spark, scratch):
    orders_dir, views_dir = os.path.join(scratch, "orders"), os.path.join(scratch, "views")
    os.makedirs(orders_dir)
    os.makedirs(views_dir)
    rows = [ORDER_HEADER]
    rows += [_order(5, f"{i}", f"2015{m}01000000", 10, "u1") for i, m in enumerate(["06", "07", "08"])]
    rows += [_order(6, "9", "20150905000000", 20, "u2"), "1,2,3"]
    with open(os.path.join(orders_dir, "part-1.csv"), "w") as fh:
        fh.write("\n".join(rows) + "\n")
    with open(os.path.join(views_dir, "part-1.csv"), "w") as fh:
        fh.write("dates,time,storeid,catid_1,catid_2,userid\n2015-06-01,00:00:01,1,1,1,u1\n")
    result = plans.run_order_job(spark, views_dir, orders_dir, os.path.join(scratch, "out"), os.path.join(scratch, "bad"))
    assert [tuple(r) for r in result.collect()] == [("u2", 6, 1, 20)]
    bad = spark.read.parquet(os.path.join(scratch, "bad")).collect()
    assert [(r.value, r.reason) for r in bad] == [("1,2,3", "short")]
    assert bad[0].file.endswith("part-1.csv")


def test_backtest_of_the_summer_equals_the_forecast_accuracy(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    summer = plans.forecast_backtest(spark, tables).where("first_month = '2015-06'").first()
    assert tuple(summer)[1:] == tuple(plans.forecast_accuracy(spark, tables).first())
