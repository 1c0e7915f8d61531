"""Loading responses into the raw table: the daily upsert and the log replay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import quality as Q
from ..operators.feed import approx_quantiles
from ..operators.mart import daily_mart, final_table, staging_projection
from ..operators.raw import current_rows
from ..operators.replay import apply_reports
from ..operators.reports import monthly_report, rolling_backtest
from ..operators.upsert import append_stamped, delete_matching, stamped_batch
from ..sources import payloads as PL
from ..sources.http import Transport, fetch_payloads, urllib_transport
from ..sources.registry import parse_registry
from ..sources.requests import request_plan, request_url
from ..store import Warehouse, new_workspace
from . import settings as S
from . import sqltext
from .feed import quarantined
from .inputs import current_raw, table, utc_now

RAW_KEY = ["location_name", "date"]
RAW_COLS = [f.name for f in schemas.RAW_DAILY.fields]


def day_batch(log: DataFrame, day: dt.date, *, valid_only: bool = True) -> DataFrame:
    """Flattened rows of the responses the daily run on ``day`` loads.

    Per location the latest response fetched that day; with ``valid_only``
    invalid ones are skipped.  The fetch-day bound reaches the Parquet scan.
    """
    chosen = PL.fetch_day_batches(log, day)
    if valid_only:
        chosen = chosen.where("valid")
    start = dt.datetime.combine(day, dt.time())
    day_log = log.where((F.col("fetched_at") >= F.lit(start).cast("timestamp_ntz"))
                        & (F.col("fetched_at") < F.lit(start + dt.timedelta(days=1)).cast("timestamp_ntz")))
    rows = PL.flatten(day_log.join(chosen.select("payload_id"), "payload_id", "left_semi"))
    return rows.select(*[c for c in RAW_COLS if c != "ingested_at"])


def _wh(spark: SparkSession, tables_dir: str, label: str, warehouse: Warehouse | None) -> Warehouse:
    return warehouse or Warehouse(spark, new_workspace(spark, label), seed_dir=tables_dir)


def upsert_day(spark: SparkSession, tables_dir: str, *, day: dt.date = S.INGEST_DAY,
               run_ts: dt.datetime = S.INGEST_RUN_TS, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace raw rows by key with the day's valid responses, stamped with the run time.

    Only the loaded rows are written; readers see the old or the new table, never a mix.
    """
    wh = _wh(spark, tables_dir, "upsert", warehouse)
    staged = stage_batch(wh, PL.latest_of_day(wh.read("fetch_log"), day))
    batch = staged.where("reason IS NULL").select(*[c for c in RAW_COLS if c != "ingested_at"])
    return current_rows(wh.upsert("raw_daily", stamped_batch(batch, RAW_KEY, "ingested_at", run_ts)))


def delete_survivors(spark: SparkSession, tables_dir: str, *, day: dt.date = S.INGEST_DAY) -> DataFrame:
    """Current raw rows whose key the day's batch does not hold."""
    batch = day_batch(table(spark, tables_dir, "fetch_log"), day)
    return delete_matching(current_raw(spark, tables_dir), batch, RAW_KEY)


def reload_changes(spark: SparkSession, tables_dir: str, *, day: dt.date = S.INGEST_DAY) -> DataFrame:
    """Existing keys the day's reload replaces, with old and new ``temp_max``."""
    batch = day_batch(table(spark, tables_dir, "fetch_log"), day).select(
        *RAW_KEY, F.col("temp_max").alias("new_temp_max"))
    cur = current_raw(spark, tables_dir).select(*RAW_KEY, F.col("temp_max").alias("old_temp_max"))
    return cur.join(batch, RAW_KEY).select(
        *RAW_KEY, "old_temp_max", "new_temp_max",
        (~F.col("old_temp_max").eqNullSafe(F.col("new_temp_max"))).alias("changed"))


def append_day(spark: SparkSession, tables_dir: str, *, day: dt.date = S.INGEST_DAY,
               run_ts: dt.datetime = S.INGEST_RUN_TS, warehouse: Warehouse | None = None) -> DataFrame:
    """Append the day's batch to the raw table as stored; nothing is rewritten or merged."""
    wh = _wh(spark, tables_dir, "append", warehouse)
    batch = day_batch(wh.read("fetch_log"), day)
    stamped = append_stamped(wh.read("raw_daily").limit(0), batch, "ingested_at", run_ts)
    return wh.append("raw_daily", stamped)


def stage_batch(wh: Warehouse, responses: DataFrame) -> DataFrame:
    """Store the typed rows of a batch of responses; checks, delete and insert all read this table."""
    return wh.replace("staged_batch", PL.staged_rows(responses))


def load_staged(wh: Warehouse, staged: DataFrame, run_ts: dt.datetime) -> tuple[bool, DataFrame]:
    """Replace raw rows by key with a staged batch, all or nothing.  Returns ``(loaded, raw)``.

    One response that cannot be loaded, or a NULL or repeated key, rejects the batch and leaves the raw table as
    it was.  An empty batch is loaded without a change.
    """
    current = current_rows(wh.read("raw_daily"))
    faults = staged.agg(F.count("*"), F.count("reason")).first()
    if not faults[0]:
        return True, current
    if faults[1] or Q.key_violations(staged, RAW_KEY).limit(1).count():
        return False, current
    batch = staged.select(*[c for c in RAW_COLS if c != "ingested_at"])
    return True, current_rows(wh.upsert("raw_daily", stamped_batch(batch, RAW_KEY, "ingested_at", run_ts, check_keys=False)))


def ingest_job(wh: Warehouse, day: dt.date, run_ts: dt.datetime) -> tuple[bool, DataFrame]:
    """The daily ingest from the response log: all of the day's chosen responses, or nothing."""
    return load_staged(wh, stage_batch(wh, PL.latest_of_day(wh.read("fetch_log"), day)), run_ts)


def live_ingest_job(wh: Warehouse, run_ts: dt.datetime, *, base_url: str, history_days: int = S.HISTORY_DAYS,
                    transport: Transport = urllib_transport, parallelism: int = 16) -> tuple[bool, DataFrame]:
    """The daily ingest from the weather API.  Returns ``(loaded, raw)``.

    Requests every listed location with usable coordinates for the days up to that of ``run_ts``.  All responses are
    appended to the response log first, errors too, in one job that makes each call; the rest reads them from there.
    A registry without usable locations changes nothing.
    """
    plan = request_plan(parse_registry(wh.read("site_registry")), base_url=base_url, as_of=run_ts.date(), history_days=history_days)
    if plan.isEmpty():
        return False, current_rows(wh.read("raw_daily"))
    last_id = wh.read("fetch_log").agg(F.coalesce(F.max("payload_id"), F.lit(0))).first()[0]
    wh.append("fetch_log", fetch_payloads(request_url(plan), transport, parallelism=parallelism)
              .withColumn("payload_id", F.monotonically_increasing_id() + last_id + 1).withColumn("received_at", F.col("fetched_at")))
    return load_staged(wh, stage_batch(wh, wh.newest_part("fetch_log")), run_ts)


def live_ingest(spark: SparkSession, tables_dir: str, *, base_url: str, run_ts: dt.datetime | None = None,
                history_days: int = S.HISTORY_DAYS, transport: Transport = urllib_transport,
                warehouse: Warehouse | None = None) -> DataFrame:
    """The raw table after loading every listed location from the API at ``base_url``; the run's time is now unless given."""
    return live_ingest_job(_wh(spark, tables_dir, "live-ingest", warehouse), run_ts or utc_now(), base_url=base_url,
                           history_days=history_days, transport=transport)[1]


def ingest_daily_run(spark: SparkSession, tables_dir: str, *, day: dt.date = S.INGEST_DAY,
                     run_ts: dt.datetime = S.INGEST_RUN_TS, warehouse: Warehouse | None = None) -> DataFrame:
    """The raw table after the day's all-or-nothing ingest."""
    return ingest_job(_wh(spark, tables_dir, "ingest", warehouse), day, run_ts)[1]


def replayed_raw(log: DataFrame, raw: DataFrame) -> DataFrame:
    """The raw table rebuilt by applying every valid response of the log."""
    return apply_reports(current_rows(raw), PL.reports(log))


def replay_job(wh: Warehouse) -> DataFrame:
    """Quarantine the invalid responses, then write the replayed raw table."""
    log = wh.read("fetch_log")
    wh.replace("payload_quarantine", quarantined(log))
    return wh.replace("raw_daily", replayed_raw(log, wh.read("raw_daily")))


def replay_log(spark: SparkSession, tables_dir: str, *, warehouse: Warehouse | None = None) -> DataFrame:
    """The raw table after replaying the whole response log."""
    return replay_job(_wh(spark, tables_dir, "replay", warehouse))


def _replayed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replayed_raw(table(spark, tables_dir, "fetch_log"), table(spark, tables_dir, "raw_daily"))


def replay_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the replayed raw table that are NULL in a part or held more than once."""
    return Q.key_violations(_replayed(spark, tables_dir), RAW_KEY).select(*RAW_KEY, "rows")


def replayed_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart over the replayed raw table plus the stored forecasts."""
    final = final_table(_replayed(spark, tables_dir), table(spark, tables_dir, "forecast_daily"))
    return daily_mart(staging_projection(final))


def replayed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of ``temp_max`` per location."""
    return approx_quantiles(_replayed(spark, tables_dir))


def replayed_monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly weather per location over the replayed actuals."""
    return monthly_report(_replayed(spark, tables_dir))


def replayed_rolling_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the rolling-mean forecast by days ahead, from every past day of the replayed actuals."""
    return rolling_backtest(_replayed(spark, tables_dir))


def replayed_forecast_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored forecasts scored against the replayed actuals, per model and horizon."""
    act = _replayed(spark, tables_dir).where(F.col("temp_max").isNotNull()).select(
        "location_name", F.col("date").alias("forecast_date"), "temp_max")
    fc = table(spark, tables_dir, "forecast_daily")
    err = F.col("predicted_temp_max") - F.col("temp_max")
    return fc.join(act, ["location_name", "forecast_date"]).groupBy(
        "model_name", F.datediff("forecast_date", "train_end_date").alias("horizon")
    ).agg(F.count(F.lit(1)).alias("n_pairs"), F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("bias"))


# Reference SQL of the loads above, over views named after the stored tables.
_DAY_BATCH = sqltext.CURRENT_RAW + "," + sqltext.CLASSIFIED + """,
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY location_name ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM cls WHERE CAST(fetched_at AS DATE) = DATE '2025-06-15') WHERE rn = 1
),
batch AS (
  SELECT f.location_name, f.latitude, f.longitude, f.date, f.temp_max, f.temp_min, f.temp_mean, f.precip_mm
  FROM flat f JOIN chosen c ON f.payload_id = c.payload_id WHERE c.reason IS NULL
),
survivors AS (
  SELECT * FROM cur c WHERE NOT EXISTS (
    SELECT 1 FROM batch b WHERE b.location_name = c.location_name AND b.date = c.date)
)"""

UPSERT_DAY_SQL = "WITH " + _DAY_BATCH + """
SELECT *, TIMESTAMP '2025-06-15 07:00:00' AS ingested_at FROM batch
UNION ALL SELECT * FROM survivors"""

DELETE_SURVIVORS_SQL = "WITH " + _DAY_BATCH + "\nSELECT * FROM survivors"

RELOAD_CHANGES_SQL = "WITH " + _DAY_BATCH + """
SELECT c.location_name, c.date, c.temp_max AS old_temp_max, b.temp_max AS new_temp_max,
       c.temp_max IS DISTINCT FROM b.temp_max AS changed
FROM cur c JOIN batch b ON b.location_name = c.location_name AND b.date = c.date"""

APPEND_DAY_SQL = "WITH " + _DAY_BATCH + """
SELECT * FROM raw_daily
UNION ALL SELECT *, TIMESTAMP '2025-06-15 07:00:00' FROM batch"""

INGEST_DAILY_RUN_SQL = "WITH " + _DAY_BATCH + """,
rejected AS (SELECT count(*) > 0 AS r FROM chosen WHERE reason IS NOT NULL)
SELECT * FROM (
  SELECT *, TIMESTAMP '2025-06-15 07:00:00' AS ingested_at FROM batch
  UNION ALL SELECT * FROM survivors) WHERE NOT (SELECT r FROM rejected)
UNION ALL SELECT * FROM cur WHERE (SELECT r FROM rejected)"""

REPLAY_LOG_SQL = "WITH " + sqltext.REPLAYED + "\nSELECT * FROM replayed"

REPLAY_KEY_VIOLATIONS_SQL = "WITH " + sqltext.REPLAYED + """
SELECT location_name, date, count(*) AS rows FROM replayed GROUP BY 1, 2
HAVING count(*) > 1 OR location_name IS NULL OR date IS NULL"""

REPLAYED_MART_SQL = "WITH " + sqltext.REPLAYED + """,
final AS (
  SELECT location_name, date, temp_max, temp_min, temp_mean, false AS is_forecast,
         CAST(NULL AS VARCHAR) AS model_name FROM replayed
  UNION ALL
  SELECT location_name, forecast_date, predicted_temp_max, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), true,
         model_name FROM forecast_daily
)
SELECT location_name, date AS observation_date, temp_max, temp_min, temp_mean, is_forecast, model_name,
  avg(temp_max) OVER (PARTITION BY location_name, is_forecast ORDER BY date
                      ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS temp_max_7d_moving_avg,
  CASE WHEN lag(temp_max) OVER w IS NOT NULL AND abs(lag(temp_max) OVER w) > 1e-9 AND temp_max IS NOT NULL
       THEN (temp_max - lag(temp_max) OVER w) / lag(temp_max) OVER w * 100.0 END
    AS temp_max_pct_change_vs_prior_day
FROM final WINDOW w AS (PARTITION BY location_name, is_forecast ORDER BY date)"""

REPLAYED_FORECAST_ERROR_SQL = "WITH " + sqltext.REPLAYED + """
SELECT f.model_name, CAST(f.forecast_date - f.train_end_date AS INTEGER) AS horizon, count(*) AS n_pairs,
       avg(abs(f.predicted_temp_max - r.temp_max)) AS mae, avg(f.predicted_temp_max - r.temp_max) AS bias
FROM forecast_daily f JOIN replayed r ON r.location_name = f.location_name AND r.date = f.forecast_date
WHERE r.temp_max IS NOT NULL GROUP BY 1, 2"""

REPLAYED_MONTHLY_REPORT_SQL = f"""
SELECT location_name, CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(count(*) AS INTEGER) AS days_reported,
       CAST(day(last_day(min(date))) - count(*) AS INTEGER) AS days_missing,
       avg(temp_mean) AS mean_temp, max(temp_max) AS highest_temp_max,
       first(date ORDER BY temp_max DESC, date) FILTER (temp_max IS NOT NULL) AS hottest_date,
       min(temp_min) AS lowest_temp_min,
       first(date ORDER BY temp_min, date) FILTER (temp_min IS NOT NULL) AS coldest_date,
       sum(precip_mm) AS total_precip_mm
FROM ({REPLAY_LOG_SQL}) GROUP BY 1, 2
"""

REPLAYED_ROLLING_BACKTEST_SQL = f"""
WITH actuals AS MATERIALIZED ({REPLAY_LOG_SQL}),
ranked AS (
  SELECT o.location_name, o.date, h.temp_max,
         row_number() OVER (PARTITION BY o.location_name, o.date ORDER BY h.date DESC) AS place
  FROM actuals o LEFT JOIN actuals h ON h.location_name = o.location_name AND h.temp_max IS NOT NULL
   AND h.date BETWEEN o.date - 60 AND o.date),
predicted AS (
  SELECT location_name, date, coalesce(avg(temp_max), 0.0) AS prediction FROM ranked WHERE place <= 7 GROUP BY 1, 2)
SELECT p.location_name, CAST(a.date - p.date AS INTEGER) AS days_ahead, count(*) AS n_pairs,
       avg(abs(prediction - temp_max)) AS mae, avg(prediction - temp_max) AS bias,
       sqrt(avg((prediction - temp_max) * (prediction - temp_max))) AS rmse
FROM predicted p JOIN actuals a ON a.location_name = p.location_name AND a.date BETWEEN p.date + 1 AND p.date + 7
WHERE a.temp_max IS NOT NULL GROUP BY 1, 2
"""
