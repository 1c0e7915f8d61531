"""Forecast reports and the forecast batch over the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import forecast as fc
from ..operators.raw import history_window, ordered_history
from . import settings as S
from . import sqltext
from .inputs import current_raw, listed_locations


def raw_current_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table read as one clean row per location and day."""
    return current_raw(spark, tables_dir)


def training_history(spark: SparkSession, tables_dir: str, *, as_of: dt.date = S.FORECAST_DAY,
                     history_days: int = S.HISTORY_DAYS, metric: str = S.METRIC) -> DataFrame:
    """Current raw rows from the look-back date onward, with no upper bound."""
    current = current_raw(spark, tables_dir)
    metric = fc.resolve_metric(current, metric)
    return history_window(current, as_of, history_days).select("location_name", "date", metric)


def training_bounds(spark: SparkSession, tables_dir: str, *, as_of: dt.date = S.FORECAST_DAY,
                    history_days: int = S.HISTORY_DAYS, metric: str = S.METRIC) -> DataFrame:
    """First and last training date per location, NULL-valued rows included."""
    hist = training_history(spark, tables_dir, as_of=as_of, history_days=history_days, metric=metric)
    metric = hist.columns[-1]
    return hist.groupBy("location_name").agg(
        F.min("date").alias("train_start_date"),
        F.max("date").alias("train_end_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(metric).alias("n_values"),
    )


def last_values(spark: SparkSession, tables_dir: str, *, as_of: dt.date = S.FORECAST_DAY,
                history_days: int = S.HISTORY_DAYS, metric: str = S.METRIC) -> DataFrame:
    """The newest seven non-NULL values per location, ranked from the latest."""
    hist = training_history(spark, tables_dir, as_of=as_of, history_days=history_days, metric=metric)
    return fc.last_n_values(hist, hist.columns[-1])


def trailing_mean(spark: SparkSession, tables_dir: str, *, as_of: dt.date = S.FORECAST_DAY,
                  history_days: int = S.HISTORY_DAYS, metric: str = S.METRIC) -> DataFrame:
    """Forecast level per location with history: mean of its last seven values."""
    hist = training_history(spark, tables_dir, as_of=as_of, history_days=history_days, metric=metric)
    return fc.training_stats(hist, hist.columns[-1]).select("location_name", "prediction", "n_used")


def forecast_start_dates(spark: SparkSession, tables_dir: str, *, as_of: dt.date = S.FORECAST_DAY,
                         history_days: int = S.HISTORY_DAYS, metric: str = S.METRIC) -> DataFrame:
    """Per listed location: level, training bounds and first forecast date."""
    hist = training_history(spark, tables_dir, as_of=as_of, history_days=history_days, metric=metric)
    stats = fc.training_stats(hist, hist.columns[-1])
    return fc.forecast_starts(listed_locations(spark, tables_dir), stats, as_of)


def forecast_batch(spark: SparkSession, tables_dir: str, *, as_of: dt.date = S.FORECAST_DAY,
                   history_days: int = S.HISTORY_DAYS, horizon_days: int = S.HORIZON_DAYS,
                   metric: str = S.METRIC) -> DataFrame:
    """The rolling-mean forecast batch for every listed location."""
    return fc.rolling_mean_forecast(
        current_raw(spark, tables_dir), listed_locations(spark, tables_dir),
        as_of=as_of, history_days=history_days, horizon_days=horizon_days, metric=metric)


def forecast_chosen_metric(spark: SparkSession, tables_dir: str, *, metric: str = " Temp_Mean",
                           as_of: dt.date = S.FORECAST_DAY, history_days: int = S.HISTORY_DAYS,
                           horizon_days: int = S.HORIZON_DAYS) -> DataFrame:
    """The forecast batch for a metric named at run time (trimmed, any case)."""
    return forecast_batch(spark, tables_dir, as_of=as_of, history_days=history_days,
                          horizon_days=horizon_days, metric=metric)


def series_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's rows in ascending date order with a position from 1."""
    return ordered_history(current_raw(spark, tables_dir))


# Reference SQL of the reports above, over views named after the stored tables.
RAW_CURRENT_ROWS_SQL = "WITH " + sqltext.CURRENT_RAW + "\nSELECT * FROM cur"

TRAINING_HISTORY_SQL = "WITH " + sqltext.history() + "\nSELECT location_name, date, v AS temp_max FROM hist"

TRAINING_BOUNDS_SQL = "WITH " + sqltext.history() + """
SELECT location_name, train_start_date, train_end_date, n_rows, n_values FROM stats"""

LAST_VALUES_SQL = "WITH " + sqltext.history() + """
SELECT location_name, CAST(rn AS INTEGER) AS rank, date, v AS temp_max FROM ranked
WHERE v IS NOT NULL AND rn <= 7"""

TRAILING_MEAN_SQL = "WITH " + sqltext.history() + "\nSELECT location_name, prediction, n_used FROM stats"

FORECAST_START_DATES_SQL = "WITH " + sqltext.history() + "\nSELECT * FROM starts"

FORECAST_BATCH_SQL = sqltext.forecast()

FORECAST_CHOSEN_METRIC_SQL = sqltext.forecast(metric="temp_mean")

SERIES_POSITIONS_SQL = "WITH " + sqltext.CURRENT_RAW + """
SELECT location_name, CAST(row_number() OVER (PARTITION BY location_name ORDER BY date) AS INTEGER) AS pos,
       date, temp_max FROM cur"""


def backtest_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location: error of stored forecasts against same-day actual ``temp_max``."""
    from .inputs import table
    act = current_raw(spark, tables_dir).where(F.col("temp_max").isNotNull()).select(
        "location_name", F.col("date").alias("forecast_date"), "temp_max")
    err = F.col("predicted_temp_max") - F.col("temp_max")
    return table(spark, tables_dir, "forecast_daily").join(act, ["location_name", "forecast_date"]).groupBy(
        "location_name").agg(F.count(F.lit(1)).alias("n_pairs"), F.avg(F.abs(err)).alias("mae"),
                             F.avg(err).alias("bias"), F.max(F.abs(err)).alias("max_abs_error"))


def coverage(spark: SparkSession, tables_dir: str, *, as_of: dt.date = S.FORECAST_DAY,
             horizon_days: int = S.HORIZON_DAYS) -> DataFrame:
    """Per listed location: stored forecast rows and whether they form a complete run.

    Complete means exactly ``horizon_days`` rows on consecutive dates, at least
    one on or after ``as_of``.
    """
    from .inputs import table
    fc = table(spark, tables_dir, "forecast_daily").groupBy("location_name").agg(
        F.count(F.lit(1)).alias("n_forecast_rows"),
        F.min("forecast_date").alias("first_forecast_date"),
        F.max("forecast_date").alias("last_forecast_date"),
        F.count_distinct("forecast_date").alias("_days"),
    )
    out = listed_locations(spark, tables_dir).join(fc, "location_name", "left")
    complete = ((F.col("n_forecast_rows") == horizon_days) & (F.col("_days") == horizon_days)
                & (F.datediff("last_forecast_date", "first_forecast_date") == horizon_days - 1)
                & (F.col("last_forecast_date") >= F.lit(as_of)))
    return out.select(
        "location_name", F.coalesce("n_forecast_rows", F.lit(0)).alias("n_forecast_rows"),
        "first_forecast_date", "last_forecast_date",
        F.coalesce(complete, F.lit(False)).alias("complete"))


BACKTEST_ERROR_SQL = "WITH " + sqltext.CURRENT_RAW + """
SELECT f.location_name, count(*) AS n_pairs, avg(abs(f.predicted_temp_max - c.temp_max)) AS mae,
       avg(f.predicted_temp_max - c.temp_max) AS bias, max(abs(f.predicted_temp_max - c.temp_max)) AS max_abs_error
FROM forecast_daily f JOIN cur c ON c.location_name = f.location_name AND c.date = f.forecast_date
WHERE c.temp_max IS NOT NULL GROUP BY f.location_name"""

COVERAGE_SQL = """
WITH reg AS (SELECT DISTINCT location_name FROM site_registry WHERE location_name IS NOT NULL),
f AS (SELECT location_name, count(*) AS n, min(forecast_date) AS lo, max(forecast_date) AS hi,
             count(DISTINCT forecast_date) AS d FROM forecast_daily GROUP BY location_name)
SELECT reg.location_name, coalesce(n, 0) AS n_forecast_rows, lo AS first_forecast_date, hi AS last_forecast_date,
       coalesce(n = 7 AND d = 7 AND hi - lo = 6 AND hi >= DATE '2025-04-01', false) AS complete
FROM reg LEFT JOIN f USING (location_name)"""


def per_run_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast batches for every scheduled run with usable settings, tagged with the run id."""
    from ..operators import runs as R
    from .inputs import table
    current = current_raw(spark, tables_dir)
    runs = R.valid_runs(table(spark, tables_dir, "run_settings"), R.raw_metrics(current))
    return R.forecasts_for_runs(current, listed_locations(spark, tables_dir), runs)


def history_over_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast version history after every scheduled run forecasts, merges and snapshots."""
    from ..operators import runs as R
    from .inputs import table
    current = current_raw(spark, tables_dir)
    runs = R.valid_runs(table(spark, tables_dir, "run_settings"), R.raw_metrics(current))
    batches = R.forecasts_for_runs(current, listed_locations(spark, tables_dir), runs)
    return R.history_over_runs(table(spark, tables_dir, "forecast_history"),
                               table(spark, tables_dir, "forecast_daily"), batches, runs)
