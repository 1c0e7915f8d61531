"""Many daily runs at once: what each would have loaded, seen and forecast, without running them one by one.

Runs are numbered in order (``run``, from 1); the tables as they were before the first run count as run 0.  A loaded row
stays current until a later run loads its key again, so the raw table as any run saw it follows from one window per
location and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.payloads import staged_rows
from .forecast import MODEL_WINDOW, expand_horizon, numeric_columns
from .raw import KEY


def daily_batches(log: DataFrame) -> DataFrame:
    """The typed rows that the daily run of each ``fetch_day`` loads, with a ``reason`` where a response is unusable.

    A day's batch is each location's latest response of that day.  Bodies are parsed where they are read; only the
    typed rows are shuffled, and redelivered copies are dropped among them.
    """
    latest = log.groupBy("location_name", F.to_date("fetched_at")).agg(F.max(F.struct("fetched_at", "payload_id")).alias("latest"))
    return (staged_rows(log).join(latest.select("latest.payload_id"), "payload_id", "left_semi")
            .dropDuplicates(["payload_id", "pos"]).withColumn("fetch_day", F.to_date("fetched_at")))


def loading_runs(runs: DataFrame, batches: DataFrame) -> DataFrame:
    """The runs whose batch loads, numbered in order of ``run_id``.

    One unusable response, or a NULL or repeated key, rejects the whole batch and ends its runs there.  A day without
    responses loads nothing and goes on.  The schedule has a few rows a day, so one task numbers it.
    """
    rejected = batches.groupBy("fetch_day", *KEY).agg(F.count("reason").alias("faults"), F.count(F.lit(1)).alias("rows")).where(
        "faults > 0 OR rows > 1 OR location_name IS NULL OR date IS NULL").select(F.col("fetch_day").alias("as_of")).distinct()
    return runs.join(rejected, "as_of", "left_anti").withColumn("run", F.row_number().over(Window.orderBy("run_id")))


def raw_over_runs(current: DataFrame, batches: DataFrame, runs: DataFrame) -> DataFrame:
    """Every raw row that some run left behind, with the first and last ``run`` that saw it (``last_run`` NULL: still current)."""
    loads = F.broadcast(runs.select("run", F.col("as_of").alias("fetch_day"), F.col("run_ts").alias("ingested_at")))
    loaded = batches.join(loads, "fetch_day").select("run", *current.columns)
    in_order = Window.partitionBy(*KEY).orderBy("run")
    return current.withColumn("run", F.lit(0)).unionByName(loaded).withColumn("last_run", F.lead("run").over(in_order) - 1)


def forecasts_over_runs(versions: DataFrame, locations: DataFrame, runs: DataFrame) -> DataFrame:
    """The forecast batch of each run from the raw table as that run saw it.

    ``versions`` comes from ``raw_over_runs``; ``runs`` holds the numbered runs with usable settings (``metric`` and
    ``lookback_start``), one row per run, and is broadcast: the calendar bounds it.  Each row meets only the runs that saw it,
    and of those only the ones that look back as far.
    """
    schedule = F.broadcast(runs)
    last = runs.agg(F.max("run")).first()[0] or 0
    value = F.coalesce(*[F.when(F.col("metric") == m, F.col(m).cast("double")) for m in numeric_columns(versions.drop("run", "last_run"))])
    seen = versions.withColumn("last_run", F.least(F.coalesce("last_run", F.lit(last)), F.lit(last))).where(
        "last_run >= greatest(run, 1)").withColumn("run", F.explode(F.sequence(F.greatest("run", F.lit(1)), "last_run")))
    newest = F.slice(F.reverse(F.array_sort("known")), 1, MODEL_WINDOW)
    trained = (seen.join(schedule, "run").where("date >= lookback_start")
               .select("run", "location_name", "date", value.alias("value")).groupBy("run", "location_name").agg(
                   F.min("date").alias("train_start_date"), F.max("date").alias("train_end_date"),
                   F.collect_list(F.when(F.col("value").isNotNull(), F.struct("date", "value"))).alias("known"))
               .withColumn("newest", newest))
    level = F.aggregate("newest", F.lit(0.0), lambda total, x: total + x["value"]) / F.nullif(F.size("newest"), F.lit(0))
    starts = (locations.withColumn("run", F.explode(F.sequence(F.lit(1), F.lit(max(last, 1))))).join(schedule, "run")
              .join(trained, ["run", "location_name"], "left").select(
                  "run_id", "run_ts", "location_name", "horizon_days", "train_start_date", "train_end_date",
                  F.coalesce(level, F.lit(0.0)).alias("prediction"),
                  F.coalesce(F.date_add("train_end_date", 1), "as_of").alias("first_date")))
    return expand_horizon(starts, F.col("horizon_days")).drop("horizon_days")
