"""A temperature forecast learned from all locations: the seven-day mean, corrected by what usually follows.

The correction is linear in how the latest value, the last three and the last sixty days lie against the seven-day mean,
with coefficients of its own for each day ahead.  It is fitted for all locations together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .forecast import MODEL_WINDOW


def _mean_of_last(n: int) -> Column:
    """Mean of the newest ``n`` values of ``past``, NULL if it is empty."""
    newest = F.slice("past", F.greatest(F.size("past") - n + 1, F.lit(1)), F.lit(n))
    return F.aggregate(newest, F.lit(0.0), lambda total, x: total + x) / F.nullif(F.size(newest), F.lit(0))


def forecast_origins(actuals: DataFrame, *, history_days: int = 60, horizon_days: int = 7) -> DataFrame:
    """One row for each stored day of a location and each day ahead of it: what was known then, and what came.

    ``level`` is the rolling-mean forecast, 0.0 without any value in the look-back window.  ``actual`` is NULL where the day
    ahead has no value.  Only rows dated up to ``origin_date`` enter the other columns.  All frames share one sort by location.
    """
    series = Window.partitionBy("location_name").orderBy(F.unix_date("date"))
    ahead = F.collect_list(F.when(F.col("temp_max").isNotNull(), F.struct("date", "temp_max"))).over(series.rangeBetween(1, horizon_days))
    level = _mean_of_last(MODEL_WINDOW)
    return actuals.select(
        "location_name", F.col("date").alias("origin_date"), F.map_from_entries(ahead).alias("ahead"),
        F.collect_list("temp_max").over(series.rangeBetween(-history_days, 0)).alias("past"),
    ).select(
        "location_name", "origin_date", "ahead", F.coalesce(level, F.lit(0.0)).alias("level"), (F.size("past") == 0).alias("unknown"),
        *[F.coalesce(_mean_of_last(n) - level, F.lit(0.0)).alias(name)
          for name, n in (("latest", 1), ("last_three", 3), ("long_term", history_days + 1))],
        F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("days_ahead"),
    ).select("*", F.try_element_at("ahead", F.date_add("origin_date", F.col("days_ahead"))).alias("actual")).drop("ahead")


def _with_features(origins: DataFrame, horizon_days: int) -> DataFrame:
    """``features``: for each day ahead a constant and the three differences, zero for the other days; then ``unknown``."""
    known = F.when(F.col("unknown"), 0.0).otherwise(1.0)
    values = [F.when(F.col("days_ahead") == day, v).otherwise(0.0)
              for day in range(1, horizon_days + 1) for v in (known, F.col("latest"), F.col("last_three"), F.col("long_term"))]
    return origins.withColumn("features", array_to_vector(F.array(*values, 1.0 - known)))


def train(origins: DataFrame, until: dt.date, *, horizon_days: int = 7) -> LinearRegressionModel:
    """The correction fitted on all forecasts whose outcome was known by ``until``; raises if there is none.

    Solved from sums of products, which Spark adds up in one pass whatever the number of locations.
    """
    past = origins.where((F.date_add("origin_date", F.col("days_ahead")) <= F.lit(until)) & F.col("actual").isNotNull())
    if past.isEmpty():
        raise ValueError(f"no actuals up to {until} to train on")
    return LinearRegression(labelCol="missed", fitIntercept=False, regParam=1e-3, solver="normal").fit(
        _with_features(past, horizon_days).withColumn("missed", F.col("actual") - F.col("level")))


def predict(model: LinearRegressionModel, origins: DataFrame, *, horizon_days: int = 7) -> DataFrame:
    """``origins`` with ``predicted_temp_max``, never NULL."""
    return model.transform(_with_features(origins, horizon_days)).withColumn(
        "predicted_temp_max", F.col("level") + F.col("prediction")).drop("features", "prediction")


def error_report(predicted: DataFrame) -> DataFrame:
    """Mean absolute error by days ahead of the model and of the rolling mean, over outcomes that are known."""
    return predicted.where("actual IS NOT NULL").groupBy("days_ahead").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg(F.abs(F.col("predicted_temp_max") - F.col("actual"))).alias("model_error"),
        F.avg(F.abs(F.col("level") - F.col("actual"))).alias("rolling_mean_error"))
