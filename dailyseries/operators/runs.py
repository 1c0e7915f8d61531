"""Forecasting for many scheduled runs at once, each with its own settings.

Every run trains on the rows dated on or after its own look-back date, with
no upper bound.  Because a run's window is a suffix of each series, a run
never needs the rows themselves, only three per-series facts:

* the newest seven non-NULL values of each metric, with their dates: the
  run's values are the ones on or after its look-back date;
* the series' last date: the window has rows iff it is on or after the
  look-back date, and it is then the training end;
* the first date on or after the look-back date, the training start, found
  by an as-of lookup: look-back dates and stored dates of a series are
  sorted together and each look-back date takes the nearest later date.

The (run, location) grid comes from an equi-join of per-(location, metric)
summaries with the runs on their metric, so every pair produced is an
output row; nothing pairs runs with stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from .forecast import MODEL_WINDOW, numeric_columns


def valid_runs(runs: DataFrame, raw_columns: list[str]) -> DataFrame:
    """Runs whose look-back is set and whose metric names a numeric raw column.

    Adds ``metric`` (the matched column name) and ``lookback_start``.
    """
    name = F.lower(F.regexp_replace("target_metric", r"^\s+|\s+$", ""))
    metric = F.lit(None).cast("string")
    for c in raw_columns:
        metric = F.when(name == F.lit(c.lower()), F.lit(c)).otherwise(metric)
    return runs.select(
        "run_id", "as_of", "run_ts", "history_days", "horizon_days", metric.alias("metric"),
    ).where(F.col("history_days").isNotNull() & F.col("metric").isNotNull()).withColumn(
        "lookback_start", F.date_sub("as_of", F.col("history_days")))


def forecasts_for_runs(current: DataFrame, locations: DataFrame, runs: DataFrame) -> DataFrame:
    """Forecast batches of every valid run, tagged with ``run_id``.

    ``runs`` is the output of ``valid_runs``; it is a schedule, bounded by
    the calendar, so it is broadcast.  ``locations`` are the distinct
    registry names.
    """
    metrics = sorted({r["metric"] for r in runs.select("metric").distinct().collect()})
    runs_b = F.broadcast(runs)
    if not metrics:
        return _empty(current.sparkSession)
    long = current.select("location_name", "date", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
    ])).alias("_m")).select("location_name", "date", "_m.metric", "_m.value")
    w = Window.partitionBy("location_name", "metric").orderBy(F.col("date").desc())
    top = (long.where(F.col("value").isNotNull())
           .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= MODEL_WINDOW)
           .groupBy("location_name", "metric")
           .agg(F.collect_list(F.struct("date", "value")).alias("top")))
    last = current.groupBy("location_name").agg(F.max("date").alias("last_date"))
    grid = (locations.select("location_name", F.explode(F.array(*[F.lit(m) for m in metrics])).alias("metric"))
            .join(top, ["location_name", "metric"], "left")
            .join(last, "location_name", "left")
            .join(runs_b, "metric"))
    # As-of lookup of the training start: per series, stored dates and the
    # runs' look-back dates sorted together, newest first, stored dates ahead
    # of look-back dates on the same day; a running "last stored date seen"
    # is then the first stored date on or after each look-back date.
    dates = current.select("location_name", "date").distinct()
    probes = grid.select("location_name", F.col("lookback_start").alias("date")).distinct()
    both = (dates.select("location_name", "date", F.lit(0).alias("_kind"), F.col("date").alias("_stored"))
            .unionByName(probes.select("location_name", "date", F.lit(1).alias("_kind"),
                                       F.lit(None).cast("date").alias("_stored"))))
    wa = (Window.partitionBy("location_name").orderBy(F.col("date").desc(), F.col("_kind"))
          .rowsBetween(Window.unboundedPreceding, 0))
    starts = both.select("location_name", "date", "_kind",
                         F.last("_stored", ignorenulls=True).over(wa).alias("_first_on_or_after")
                         ).where(F.col("_kind") == 1).select(
        "location_name", F.col("date").alias("lookback_start"), "_first_on_or_after")
    g = grid.join(starts, ["location_name", "lookback_start"], "left")
    has_rows = F.coalesce(F.col("last_date") >= F.col("lookback_start"), F.lit(False))
    used = F.filter(F.coalesce(F.col("top"), F.array().cast("array<struct<date:date,value:double>>")),
                    lambda x: x["date"] >= F.col("lookback_start"))
    mean = F.aggregate(used, F.lit(0.0), lambda acc, x: acc + x["value"]) / F.size(used)
    level = F.when(F.size(used) > 0, mean).otherwise(F.lit(0.0))
    per_run = g.select(
        "run_id", "location_name", "horizon_days", level.alias("prediction"),
        F.when(has_rows, F.col("_first_on_or_after")).alias("train_start_date"),
        F.when(has_rows, F.col("last_date")).alias("train_end_date"),
        F.when(has_rows, F.date_add("last_date", 1)).otherwise(F.col("as_of")).alias("first_date"),
    )
    return per_run.select(
        "*", F.posexplode(F.array_repeat("prediction", F.greatest(F.col("horizon_days"), F.lit(0))))
        .alias("_k", "_v"),
    ).select(
        "run_id", "location_name", F.date_add("first_date", F.col("_k")).alias("forecast_date"),
        F.col("prediction").alias("predicted_temp_max"), F.lit(schemas.MODEL_NAME).alias("model_name"),
        "train_start_date", "train_end_date",
    )


def _empty(spark) -> DataFrame:
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("run_id", T.LongType())] + [
        f for f in schemas.FORECAST_DAILY.fields if f.name != "created_at"])
    return spark.createDataFrame([], schema)


def raw_metrics(current: DataFrame) -> list[str]:
    return numeric_columns(current)


def history_over_runs(history: DataFrame, forecast: DataFrame, batches: DataFrame,
                      runs: DataFrame) -> DataFrame:
    """The version history after every run in ``run_id`` order forecasts, merges and snapshots.

    Sequential semantics without a loop: the merge of run r stamps the keys
    it touches with its ``run_ts``, and the snapshot after it opens a new
    version exactly when that stamp is later than everything the key has
    shown before (its open version in ``history`` and all earlier stamps).
    So per key the events are its stored ``created_at`` (seen by the first
    snapshot unless the first run touches the key) and the stamp of every
    run that touches it; a running maximum over earlier events, in a window
    per key bounded by the schedule, decides which open a version.

    ``batches`` is the output of ``forecasts_for_runs``; ``runs`` the output
    of ``valid_runs``, every one of which snapshots, even with an empty batch.
    """
    from .history import KEY, VALUE_COLS, version_id
    from .quality import require_unique_keys

    require_unique_keys(forecast, KEY, "forecast_daily")
    seq = runs.select("run_id", "run_ts",
                      (F.row_number().over(Window.orderBy("run_id")) - 1).alias("_p"))
    first = seq.where(F.col("_p") == 0).select("run_id")
    ev_runs = batches.join(F.broadcast(seq), "run_id").select(
        *KEY, "_p", F.col("run_ts").alias("_c"), *VALUE_COLS, F.lit(1).alias("_prio"))
    ev_stored = forecast.select(*KEY, F.lit(0).alias("_p"), F.col("created_at").alias("_c"),
                                *VALUE_COLS, F.lit(0).alias("_prio"))
    if first.limit(1).count() == 0:
        return history
    events = (ev_runs.unionByName(ev_stored).groupBy(*KEY, "_p")
              .agg(F.max_by(F.struct("_c", *VALUE_COLS), "_prio").alias("_e"))
              .select(*KEY, "_p", "_e.*"))
    v0 = (history.where(F.col("valid_to").isNull()).groupBy(*KEY)
          .agg(F.max("valid_from").alias("_v0")))
    w = Window.partitionBy(*KEY).orderBy("_p")
    before = F.max("_c").over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = events.join(v0, KEY, "left").withColumn("_bar", F.greatest(F.col("_v0"), before))
    accepted = marked.where(F.col("_bar").isNull() | (F.col("_c") > F.col("_bar")))
    nxt = F.lead("_c").over(Window.partitionBy(*KEY).orderBy("_p"))
    new_versions = accepted.select(
        *KEY, *VALUE_COLS, F.col("_c").alias("created_at"),
        version_id(*KEY, "_c").alias("scd_id"),
        F.col("_c").alias("updated_at"), F.col("_c").alias("valid_from"),
        nxt.alias("valid_to"),
    )
    close_at = accepted.groupBy(*KEY).agg(F.min("_c").alias("_close_at"))
    h = history.alias("h").join(
        close_at.alias("c"),
        [F.col(f"h.{k}") == F.col(f"c.{k}") for k in KEY]
        + [F.col("h.valid_to").isNull(), F.col("h.valid_from") < F.col("c._close_at")],
        "left",
    )
    closed = h.select(*[F.col(f"h.{c}") for c in history.columns if c != "valid_to"],
                      F.coalesce(F.col("h.valid_to"), F.col("c._close_at")).alias("valid_to"))
    return closed.select(*history.columns).unionByName(new_versions.select(*history.columns))
