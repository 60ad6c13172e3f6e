"""The learned forecast: better than repeating the past, and blind to the month that it forecasts."""

import os

from pyspark.sql import functions as F

from lodestar.operators import learned_forecast as learned
from lodestar.plans import commerce

ORDERS = "storeid bigint, orderno string, datestime string, amt bigint, userid string"


def test_beats_repeating_the_past_and_ignores_september(spark, data_root):
    orders = commerce.order_scan(spark, os.path.join(data_root, "sf0.1"))
    forecast = learned.learned_forecast(orders).cache()
    assert forecast.count() >= 500 and forecast.where("n < 0 OR store IS NULL").count() == 0
    report = learned.forecast_report(orders, forecast).first()
    assert report.store_hits > report.past_store_hits and report.n_error < report.past_n_error
    blind = learned.learned_forecast(orders.where(F.col("datestime") < "201509"))
    rounded = lambda df: {(r.userid, r.store, round(r.n, 6)) for r in df.collect()}
    assert rounded(blind) == rounded(forecast)


def test_buyers_without_anything_to_learn_from(spark):
    rows = [(1, "a", "20150605000000", 5, "u"), (1, "b", "20150606000000", 5, "u"), (2, "c", "20150607000000", 5, "u")]
    orders = spark.createDataFrame(rows, ORDERS)
    assert [(r.userid, r.store) for r in learned.learned_forecast(orders).collect()] == [("u", 1)]
    assert learned.learned_forecast(orders.limit(0)).count() == 0


def test_job_reads_files_and_reports(spark, scratch):
    source = os.path.join(scratch, "orders.csv")
    with open(source, "w") as fh:
        fh.writelines(f"{u % 3},1,2,n{u}{m},20150{m}05000000,5,u{u}\n" for u in range(9) for m in (6, 7, 8, 9) if u % 4 != m % 4)
    forecast, report = commerce.run_learned_forecast_job(spark, source, os.path.join(scratch, "out"))
    assert forecast.count() == 9 and report.first().past_n_error is not None
