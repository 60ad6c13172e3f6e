"""Order and view jobs over the shop's export lines (table ``shop_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.operators import commerce as ops
from lodestar.operators import learned_forecast as learned
from lodestar.sources import shop
from lodestar.sources.tables import read_table

ORDER_FILES = "orders/"
VIEW_FILES = "views/"
JUNE_2015 = ("2015-06-01", "2015-06-31")


def _order_lines(spark: SparkSession, tables: str) -> DataFrame:
    return shop.files_under(read_table(spark, tables, "shop_lines"), ORDER_FILES)


def _view_lines(spark: SparkSession, tables: str) -> DataFrame:
    return shop.files_under(read_table(spark, tables, "shop_lines"), VIEW_FILES)


def _orders(spark: SparkSession, tables: str) -> DataFrame:
    return shop.order_scan(_order_lines(spark, tables))


def _profiles(spark: SparkSession, tables: str) -> DataFrame:
    return ops.monthly_profiles(_orders(spark, tables))


def order_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Typed order rows of the order export lines; headers dropped, incomplete lines left out."""
    return _orders(spark, tables)


def order_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Order lines lacking a required field, with the first failing check."""
    return shop.order_rejects(_order_lines(spark, tables))


def view_scan(spark: SparkSession, tables: str) -> DataFrame:
    """View rows of the view export lines as six text columns."""
    return shop.view_scan(_view_lines(spark, tables))


def order_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Orders inside one of the four 2015 study months, labelled with it."""
    return ops.order_periods(_orders(spark, tables))


def monthly_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Per user and study month: last store, order count and truncated mean amount."""
    return _profiles(spark, tables)


def three_month_join(spark: SparkSession, tables: str) -> DataFrame:
    """Users with a June, July and August profile, the three side by side."""
    return ops.three_month_join(_profiles(spark, tables))


def cross_month_average(spark: SparkSession, tables: str) -> DataFrame:
    """For three-month users, truncated means of monthly counts and monthly means."""
    return ops.cross_month_average(_profiles(spark, tables))


def store_vote(spark: SparkSession, tables: str) -> DataFrame:
    """For three-month users, the majority-vote candidate of their monthly stores."""
    return ops.store_vote(_profiles(spark, tables))


def purchase_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """The September forecast of each June-to-August buyer."""
    return ops.purchase_forecast(_profiles(spark, tables))


def unforecast_buyers(spark: SparkSession, tables: str) -> DataFrame:
    """September profiles of users who received no forecast."""
    return ops.users_without_forecast(_profiles(spark, tables))


def forecast_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Share of forecasts whose store matches the September profile."""
    return ops.forecast_accuracy(_profiles(spark, tables))


def forecast_by_store(spark: SparkSession, tables: str) -> DataFrame:
    """Per forecast store, its forecasts and how many of them were right."""
    return ops.forecast_by_store(_profiles(spark, tables))


def holdout_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """September orders of forecast users with the forecast attached."""
    orders = _orders(spark, tables)
    return ops.holdout_lookup(orders, ops.purchase_forecast(ops.monthly_profiles(orders)))


def store_month_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Views, orders and distinct buyers per store and month."""
    return ops.store_month_funnel(view_scan(spark, tables), _orders(spark, tables))


def order_last_view(spark: SparkSession, tables: str) -> DataFrame:
    """Every order with the buyer's last earlier view at the same store and the time between them."""
    return ops.credited_views(_orders(spark, tables), view_scan(spark, tables))


def forecast_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Store accuracy of the forecast for every three-month training window of 2015."""
    return ops.forecast_backtest(_orders(spark, tables))


def learned_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """The September store and order count of every summer buyer, by models learnt from the summer's orders."""
    return learned.learned_forecast(_orders(spark, tables))


def june_view_dates(spark: SparkSession, tables: str) -> DataFrame:
    """The thirty smallest view dates of June 2015, numbered."""
    return ops.range_preview(view_scan(spark, tables), "dates", *JUNE_2015, n=30)


def run_order_job(
    spark: SparkSession,
    views_location: str,
    orders_location: str,
    output: str,
    quarantine: str,
) -> DataFrame:
    """The order job: September buyers without a June-to-August forecast.

    Takes the view and order CSV folders, writes order lines lacking a required
    field (with file and reason) to ``quarantine`` and the result table to
    ``output`` as Parquet, and returns the result read back. The views take no
    part in this result (:func:`june_view_dates` reads them); their location is
    accepted so the job keeps the export's two-folder interface.
    """
    order_lines = shop.read_lines_with_file(spark, orders_location)
    shop.order_rejects(order_lines).write.mode("errorifexists").parquet(quarantine)
    result = ops.users_without_forecast(ops.monthly_profiles(shop.order_scan(order_lines)))
    result.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def run_last_view_job(spark: SparkSession, views_location: str, orders_location: str, output: str) -> DataFrame:
    """Credit the orders of one folder of export files to the views of another, written to ``output`` as Parquet."""
    orders = shop.order_scan(shop.read_lines_with_file(spark, orders_location))
    views = shop.view_scan(shop.read_lines_with_file(spark, views_location))
    ops.credited_views(orders, views).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def run_learned_forecast_job(spark: SparkSession, orders_location: str, output: str) -> tuple[DataFrame, DataFrame]:
    """Forecast September from the order files at ``orders_location``.

    Writes the forecast to ``output`` as Parquet; returns it and a report of how well it and repeating the past do.
    """
    orders = shop.order_scan(shop.read_lines_with_file(spark, orders_location))
    learned.learned_forecast(orders).write.mode("errorifexists").parquet(output)
    forecast = spark.read.parquet(output)
    return forecast, learned.forecast_report(orders, forecast)
