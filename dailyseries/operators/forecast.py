"""Rolling-mean forecasting of every series in one plan.

The forecast level of a location is the mean of its last seven non-NULL
values in the training window (all of them if fewer), repeated flat over the
horizon.  Training bounds count every row in the window, NULL values
included.  Locations come from the registry: listed ones without history get
a cold start, unlisted ones get nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions import shift_days
from .raw import history_window

MODEL_WINDOW = 7


def resolve_metric(df: DataFrame, name: str) -> str:
    """The numeric column of ``df`` that ``name`` names, ignoring case and stray spaces.

    The name is matched against the schema rather than pasted into SQL, so an
    unknown or non-numeric name fails the job before any work starts.
    """
    wanted = (name or "").strip().lower()
    for f in df.schema.fields:
        if f.name.lower() == wanted and isinstance(f.dataType, T.NumericType):
            return f.name
    raise ValueError(f"target metric {name!r} is not a numeric column of the raw table")


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns of ``df``, the metrics a run may choose."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def last_n_values(history: DataFrame, metric: str = "temp_max", n: int = MODEL_WINDOW) -> DataFrame:
    """The newest ``n`` non-NULL values per location with ``rank`` 1 for the latest date.

    ``rank <= n`` right after ``row_number`` plans as a ``WindowGroupLimit``,
    which also runs before the shuffle, so at most ``n`` rows per location and
    map partition cross the network.
    """
    w = Window.partitionBy("location_name").orderBy(F.col("date").desc())
    return (
        history.where(F.col(metric).isNotNull())
        .select("location_name", "date", metric, F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= n)
        .select("location_name", "rank", "date", metric)
    )


def training_stats(history: DataFrame, metric: str = "temp_max", n: int = MODEL_WINDOW) -> DataFrame:
    """Per location: training bounds, row and value counts, and the forecast level.

    ``prediction`` is the mean of the last ``n`` non-NULL values (NULL when
    there are none) and ``n_used`` how many were averaged.  Ranking by
    ``(value IS NULL, date DESC)`` puts the values first, so bounds over all
    rows and the mean over the newest values come from one shuffle and one
    sort by location.
    """
    w = Window.partitionBy("location_name").orderBy(F.col(metric).isNull(), F.col("date").desc())
    ranked = history.select("location_name", "date", F.col(metric).alias("_v"),
                            F.row_number().over(w).alias("_rn"))
    used = F.when(F.col("_rn") <= n, F.col("_v"))
    return ranked.groupBy("location_name").agg(
        F.min("date").alias("train_start_date"),
        F.max("date").alias("train_end_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count("_v").alias("n_values"),
        F.avg(used).alias("prediction"),
        F.count(used).cast("int").alias("n_used"),
    )


def forecast_starts(locations: DataFrame, stats: DataFrame, as_of: dt.date) -> DataFrame:
    """Per listed location: level, training bounds and first forecast date.

    A location with rows but no values predicts 0.0 from ``train_end + 1``;
    one without rows predicts 0.0 from ``as_of`` with NULL bounds.  A stale
    series starts from its own last date, which may lie in the past.  The join
    is driven by the registry, so unlisted locations drop out.
    """
    return locations.join(stats, "location_name", "left").select(
        "location_name",
        F.coalesce(F.col("prediction"), F.lit(0.0)).alias("prediction"),
        "train_start_date",
        "train_end_date",
        F.coalesce(shift_days("train_end_date", 1), F.lit(as_of)).alias("first_date"),
    )


def expand_horizon(starts: DataFrame, horizon_days, model_name: str = schemas.MODEL_NAME) -> DataFrame:
    """``horizon_days`` consecutive forecast rows per location, all with the same level.

    ``horizon_days`` is an int or a column; zero or less gives no rows.
    ``array_repeat`` of a non-positive count is empty, unlike ``sequence(0, h - 1)``.
    """
    h = horizon_days if not isinstance(horizon_days, int) else F.lit(horizon_days)
    reps = F.array_repeat(F.col("prediction"), F.greatest(h, F.lit(0)))
    return starts.select(
        "*", F.posexplode(reps).alias("_offset", "_level"),
    ).select(
        *[c for c in starts.columns if c not in ("prediction", "first_date")],
        F.date_add("first_date", F.col("_offset")).alias("forecast_date"),
        F.col("_level").alias("predicted_temp_max"),
        F.lit(model_name).alias("model_name"),
    )


def rolling_mean_forecast(current: DataFrame, locations: DataFrame, *, as_of: dt.date,
                          history_days: int, horizon_days: int,
                          metric: str = "temp_max") -> DataFrame:
    """The forecast batch: ``horizon_days`` rows for every listed location.

    ``current`` is the clean raw table (``raw.current_rows``), ``locations``
    the distinct registry names.  The metric's value is stored as
    ``predicted_temp_max`` whichever metric it is.
    """
    metric = resolve_metric(current, metric)
    history = history_window(current, as_of, history_days)
    stats = training_stats(history, metric)
    starts = forecast_starts(locations, stats, as_of)
    return expand_horizon(starts, horizon_days).select(
        "location_name", "forecast_date", "predicted_temp_max", "model_name",
        "train_start_date", "train_end_date",
    )
