"""Catching up after an outage: all scheduled runs that were missed, as one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import backfill as B
from ..operators.quality import require_unique_keys
from ..operators.raw import current_rows
from ..operators.runs import history_over_runs, raw_metrics, valid_runs
from ..sources.registry import registry_names
from ..store import Warehouse, new_workspace
from .jobs import FC_KEY, rebuild_final_job


def backfill_job(wh: Warehouse) -> DataFrame:
    """Bring all tables to where the scheduled runs would have left them; returns the forecast history.

    Gives what running each attempt of ``run_settings`` in order would: ingest the day's responses, all or nothing;
    forecast with the run's own settings; merge; snapshot.  A run whose ingest is rejected does no more, and one with
    unusable settings only ingests.  Intermediate results are stored tables, so each is computed once.  All are derived
    before the first table changes; then the history, the forecasts and the raw rows are written, in this order, so a
    backfill that stopped before the raw rows can simply run again.
    """
    raw, forecast = current_rows(wh.read("raw_daily")), wh.read("forecast_daily")
    require_unique_keys(forecast, FC_KEY, "forecast_daily")
    days = wh.read("run_settings").select(F.col("as_of").alias("fetch_day")).distinct()
    batches = wh.replace("backfill_batches", B.daily_batches(wh.read("fetch_log")).join(F.broadcast(days), "fetch_day", "left_semi"))
    runs = wh.replace("backfill_runs", B.loading_runs(wh.read("run_settings"), batches))
    versions = wh.replace("backfill_versions", B.raw_over_runs(raw, batches, runs))
    usable = valid_runs(runs, raw_metrics(raw)).join(runs.select("run_id", "run"), "run_id")
    forecasts = wh.replace("backfill_forecasts", B.forecasts_over_runs(versions, registry_names(wh.read("site_registry")), usable))

    history = wh.replace("forecast_history", history_over_runs(
        wh.read("forecast_history"), forecast, forecasts.drop("run_ts"), usable))
    columns = [f.name for f in schemas.FORECAST_DAILY.fields]
    merged = forecasts.withColumnRenamed("run_ts", "created_at").groupBy(*FC_KEY).agg(
        F.max_by(F.struct(*[c for c in columns if c not in FC_KEY]), "run_id").alias("newest"))
    wh.upsert("forecast_daily", merged.select(*FC_KEY, "newest.*"))
    wh.upsert("raw_daily", versions.where("run > 0 AND last_run IS NULL"))
    rebuild_final_job(wh)
    return history


def backfilled_history(spark: SparkSession, tables_dir: str, *, warehouse: Warehouse | None = None) -> DataFrame:
    """The forecast history after catching up on every scheduled run."""
    return backfill_job(warehouse or Warehouse(spark, new_workspace(spark, "backfill"), seed_dir=tables_dir))
