"""Training, keeping and checking the temperature model."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import temperature_model as M
from ..store import Warehouse, new_workspace
from . import settings as S
from .ingest import replayed_raw


def train_job(wh: Warehouse, actuals: DataFrame, *, until: dt.date, model_dir: str) -> DataFrame:
    """Train on ``actuals`` up to ``until``, save the model as the new folder ``model_dir``, and forecast from each later day.

    The error on the later days is stored beside that of the rolling mean, as table ``model_errors``.
    """
    origins = wh.replace("forecast_origins", M.forecast_origins(actuals))
    M.train(origins, until).save(model_dir)
    later = origins.where(F.col("origin_date") > F.lit(until))
    predicted = wh.replace("model_forecasts", M.predict(LinearRegressionModel.load(model_dir), later))
    wh.replace("model_errors", M.error_report(predicted))
    return predicted.select("location_name", "origin_date", "days_ahead", "predicted_temp_max")


def trained_forecasts(spark: SparkSession, tables_dir: str, *, until: dt.date = S.TRAINING_END,
                      warehouse: Warehouse | None = None) -> DataFrame:
    """Forecasts one to seven days ahead from every actual after ``until``, by a model that saw none of them."""
    wh = warehouse or Warehouse(spark, new_workspace(spark, "temperature-model"), seed_dir=tables_dir)
    return train_job(wh, replayed_raw(wh.read("fetch_log"), wh.read("raw_daily")), until=until,
                     model_dir=new_workspace(spark, "trained-model"))
