"""A forecast of next month's store and order count that is learnt from the months before.

The models learn to tell the last training month from the months before it, and are then applied to all training
months to tell the next one. So each buyer gets a forecast, also one who skipped a month. Orders are combined to one
row per buyer, store and month first; the models are fitted by Spark ML over those rows, and only their weights come
to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.commerce import HOLDOUT, STUDY_PERIODS_2015, TRAINING, order_periods

STORE_SIGNS = ["share", "recent_share", "is_last"]
COUNT_SIGNS = ["n_last", "n_before", "n_max"]


def monthly_orders(orders: DataFrame, periods=STUDY_PERIODS_2015) -> DataFrame:
    """``(userid, store, period, n, last)``: orders per buyer, store and month, and the place in time of the last one."""
    return order_periods(orders, periods).groupBy("userid", F.col("storeid").alias("store"), "period").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("datestime", "orderno", "storeid")).alias("last"))


def store_signs(monthly: DataFrame, months: tuple[str, ...]) -> DataFrame:
    """For each buyer and store: its share of the buyer's orders in ``months`` and in the last of them, and whether the
    buyer's last order was there."""
    of_store = monthly.where(F.col("period").isin(*months)).groupBy("userid", "store").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("period") == months[-1], F.col("n")).otherwise(0)).alias("recent"),
        F.max("last").alias("last"))
    of_user = of_store.groupBy("userid").agg(F.sum("n").alias("_n"), F.sum("recent").alias("_recent"), F.max("last").alias("_last"))
    recent_share = F.coalesce(F.try_divide(F.col("recent").cast("double"), F.col("_recent").cast("double")), F.lit(0.0))
    return of_store.join(of_user, "userid").select(
        "userid", "store", (F.col("n") / F.col("_n")).alias("share"), recent_share.alias("recent_share"),
        (F.col("last") == F.col("_last")).cast("double").alias("is_last"))


def count_signs(monthly: DataFrame, months: tuple[str, ...]) -> DataFrame:
    """For each buyer with an order in ``months``: the orders of the last two of them, and the most in any."""
    per_month = monthly.where(F.col("period").isin(*months)).groupBy("userid", "period").agg(F.sum("n").alias("n"))
    of = lambda month: F.coalesce(F.max(F.when(F.col("period") == month, F.col("n"))), F.lit(0)).cast("double")
    return per_month.groupBy("userid").agg(
        of(months[-1]).alias("n_last"), of(months[-2]).alias("n_before"), F.max("n").cast("double").alias("n_max"))


def profile_stores(monthly: DataFrame, month: str) -> DataFrame:
    """``(userid, actual)``: the store of each buyer's last order in ``month``."""
    return monthly.where(F.col("period") == month).groupBy("userid").agg(F.max("last")["storeid"].alias("actual"))


def fit_models(monthly: DataFrame, training: tuple[str, ...] = TRAINING) -> tuple[PipelineModel | None, PipelineModel | None]:
    """The store and the count model, which learn the last training month from those before; None without such orders."""
    before, target = training[:-1], training[-1]
    known = store_signs(monthly, before).join(profile_stores(monthly, target), "userid")
    stores = known.withColumn("label", F.coalesce(F.col("store") == F.col("actual"), F.lit(False)).cast("double"))
    bought = monthly.where(F.col("period") == target).groupBy("userid").agg(F.sum("n").alias("label"))
    counts = count_signs(monthly, before).join(bought, "userid", "left").select(
        *COUNT_SIGNS, F.coalesce("label", F.lit(0)).cast("double").alias("label"))

    def fit(rows: DataFrame, signs: list[str], model) -> PipelineModel | None:
        if rows.select("label").distinct().count() < 2:
            return None
        return Pipeline(stages=[VectorAssembler(inputCols=signs, outputCol="features"), model]).fit(rows)

    # The robust loss keeps a few resellers from setting everyone's count.
    return (fit(stores, STORE_SIGNS, LogisticRegression(regParam=1e-4)),
            fit(counts, COUNT_SIGNS, LinearRegression(loss="huber", regParam=1e-4, epsilon=1.1)))


def learned_forecast(orders: DataFrame, training: tuple[str, ...] = TRAINING) -> DataFrame:
    """``(userid, store, n)``: next month's store and expected number of orders of every buyer with a training order.

    Orders outside the training months play no part. If there is nothing to learn from, the forecast is the buyer's
    most frequent store and last month's count.
    """
    monthly = monthly_orders(orders).where(F.col("period").isin(*training))
    store_model, count_model = fit_models(monthly, training)
    signs, counts = store_signs(monthly, training), count_signs(monthly, training)
    if store_model:
        signs = store_model.transform(signs).withColumn("score", vector_to_array("probability")[1])
    else:
        signs = signs.withColumn("score", F.col("share"))
    counts = count_model.transform(counts) if count_model else counts.withColumn("prediction", F.col("n_last"))
    best = signs.groupBy("userid").agg(F.max_by("store", F.struct("score", "is_last", "store")).alias("store"))
    return best.join(counts, "userid").select("userid", "store", F.greatest(F.col("prediction"), F.lit(0.0)).alias("n"))


def forecast_report(orders: DataFrame, forecast: DataFrame, training: tuple[str, ...] = TRAINING, test: str = HOLDOUT) -> DataFrame:
    """One row: how well a forecast and repeating the past tell the test month.

    ``store_hits`` is the share of right stores among buyers of that month, ``past_store_hits`` that of the buyers'
    last stores; ``n_error`` and ``past_n_error`` are the mean differences of the order counts.
    """
    monthly = monthly_orders(orders)
    last = monthly.where(F.col("period").isin(*training)).groupBy("userid").agg(F.max("last")["storeid"].alias("past"))
    of = lambda month: F.coalesce(F.sum(F.when(F.col("period") == month, F.col("n"))), F.lit(0))
    counts = monthly.groupBy("userid").agg(of(test).alias("bought"), of(training[-1]).alias("before"))
    rows = forecast.join(last, "userid").join(counts, "userid").join(profile_stores(monthly, test), "userid", "left")
    hits = lambda store: F.avg(F.when(F.col("bought") > 0, F.coalesce(F.col(store) == F.col("actual"), F.lit(False)).cast("int")))
    return rows.agg(hits("store").alias("store_hits"), hits("past").alias("past_store_hits"),
                    F.avg(F.abs(F.col("n") - F.col("bought"))).alias("n_error"),
                    F.avg(F.abs(F.col("before") - F.col("bought"))).alias("past_n_error"))
