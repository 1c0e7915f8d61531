"""The final table of actuals plus forecasts, its staging view and the analytics mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import pct_change

MA_ROWS = 7


def tag_actuals(current: DataFrame) -> DataFrame:
    """Raw rows as final rows: ``is_forecast = false``, no model name."""
    return current.select(
        "location_name", "date", "temp_max", "temp_min", "temp_mean",
        F.lit(False).alias("is_forecast"), F.lit(None).cast("string").alias("model_name"),
    )


def tag_forecasts(forecast: DataFrame) -> DataFrame:
    """Forecast rows as final rows: the prediction becomes ``temp_max``, min and mean NULL."""
    return forecast.select(
        "location_name",
        F.col("forecast_date").alias("date"),
        F.col("predicted_temp_max").alias("temp_max"),
        F.lit(None).cast("double").alias("temp_min"),
        F.lit(None).cast("double").alias("temp_mean"),
        F.lit(True).alias("is_forecast"),
        "model_name",
    )


def final_table(current: DataFrame, forecast: DataFrame) -> DataFrame:
    """``UNION ALL`` of actuals and forecasts: no filter and no de-duplication.

    A date may hold both an actual and a forecast, and unlisted locations
    stay.  A union adds no shuffle.
    """
    return tag_actuals(current).unionByName(tag_forecasts(forecast))


def staging_projection(final: DataFrame) -> DataFrame:
    """The typed staging view: seven cast columns, ``date`` renamed ``observation_date``."""
    return final.select(*[
        F.col("date" if f.name == "observation_date" else f.name).cast(f.dataType).alias(f.name)
        for f in schemas.STAGING_FINAL.fields
    ])


def series_window(keys: list[str], order: str) -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def moving_average(metric: str, keys: list[str], order: str, rows: int = MA_ROWS) -> Column:
    """Mean of the non-NULL ``metric`` over the current row and ``rows - 1`` before it.

    Rows, not days: gaps are stepped over and a NULL takes a slot.
    """
    return F.avg(metric).over(series_window(keys, order).rowsBetween(-(rows - 1), 0))


def previous_value(c: str, keys: list[str], order: str) -> Column:
    """The value on the previous row of the series, whatever the gap."""
    return F.lag(c).over(series_window(keys, order))


def daily_mart(staging: DataFrame) -> DataFrame:
    """Every staging row with its 7-row moving average and guarded percent change.

    Partitioned by ``(location_name, is_forecast)``, so actuals and forecasts
    never mix.  Both windows share keys and order, so they plan as one
    exchange, one sort and one ``Window`` node.  A series holds one row per
    day, so a partition is bounded by the calendar, however many series
    there are.
    """
    keys, order = ["location_name", "is_forecast"], "observation_date"
    prev = previous_value("temp_max", keys, order)
    return staging.select(
        *staging.columns,
        moving_average("temp_max", keys, order).alias("temp_max_7d_moving_avg"),
        pct_change(F.col("temp_max"), prev).alias("temp_max_pct_change_vs_prior_day"),
    )
