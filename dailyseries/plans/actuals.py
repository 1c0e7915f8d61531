"""Reports on the actuals that the response log adds up to, and the mart kept up to date with each day's load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.mart import daily_mart, staging_projection, tag_actuals
from ..operators.raw import current_rows
from ..operators.refresh import mart_changes
from ..operators.replay import apply_reports
from ..operators.reports import hot_spells
from ..operators.versions import value_versions
from ..sources.payloads import flatten, reports
from ..store import Warehouse, new_workspace
from . import settings as S
from . import sqltext
from .ingest import REPLAY_LOG_SQL, replayed_raw
from .inputs import current_raw, table


def location_hot_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat waves: three or more days in a row above the 90th percentile of their location."""
    return hot_spells(replayed_raw(table(spark, tables_dir, "fetch_log"), table(spark, tables_dir, "raw_daily")))


def known_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each location and day's actuals, to audit or repeat an old forecast."""
    return value_versions(current_raw(spark, tables_dir), flatten(table(spark, tables_dir, "fetch_log"), dedupe=False))


def refresh_mart_job(wh: Warehouse, responses: DataFrame) -> DataFrame:
    """Load new responses into the raw table and bring the stored mart up to date; returns the mart rows that changed.

    Both tables are upserted: only the loaded and the changed rows are written, and readers see each table before or
    after.  The changed rows are also stored by themselves, as ``mart_changes``.
    """
    loaded = wh.replace("loaded_rows", apply_reports(wh.read("raw_daily").limit(0), reports(responses)))
    raw = wh.upsert("raw_daily", loaded)
    changes = wh.replace("mart_changes", mart_changes(wh.read("mart_daily"), current_rows(raw), loaded))
    wh.upsert("mart_daily", changes)
    return changes


def refreshed_mart_rows(spark: SparkSession, tables_dir: str, *, day: dt.date = S.REFRESH_DAY,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """The mart rows that the responses fetched on ``day`` add or change, after storing the mart as of the day before."""
    wh = warehouse or Warehouse(spark, new_workspace(spark, "refresh"), seed_dir=tables_dir)
    log, fetch_day = wh.read("fetch_log"), F.lit(day).cast("timestamp_ntz")
    raw = wh.replace("raw_daily", replayed_raw(log.where(F.col("fetched_at") < fetch_day), wh.read("raw_daily")))
    wh.replace("mart_daily", daily_mart(staging_projection(tag_actuals(raw))))
    next_day = F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")
    return refresh_mart_job(wh, log.where((F.col("fetched_at") >= fetch_day) & (F.col("fetched_at") < next_day)))


LOCATION_HOT_SPELLS_SQL = f"""
WITH actuals AS MATERIALIZED ({REPLAY_LOG_SQL}),
limits AS (
  SELECT location_name, min(temp_max) AS threshold FROM (
    SELECT location_name, temp_max, count(*) OVER (PARTITION BY location_name ORDER BY temp_max) AS below,
           count(*) OVER (PARTITION BY location_name) AS n FROM actuals WHERE temp_max IS NOT NULL)
  WHERE 10 * below >= 9 * n GROUP BY 1),
hot AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY location_name ORDER BY date) AS INTEGER) AS spell
  FROM actuals JOIN limits USING (location_name) WHERE temp_max > threshold)
SELECT location_name, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days,
       min(threshold) AS threshold, max(temp_max) AS peak_temp_max, first(date ORDER BY temp_max DESC, date) AS peak_date
FROM hot GROUP BY location_name, spell HAVING count(*) >= 3
"""

KNOWN_VALUES_SQL = "WITH " + sqltext.CURRENT_RAW + "," + sqltext.CLASSIFIED + """,
reports AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY location_name, date, known_at ORDER BY payload_id DESC, pos DESC) AS place FROM (
      SELECT location_name, date, temp_max, temp_min, temp_mean, precip_mm, fetched_at AS known_at, payload_id, pos FROM flat
      UNION ALL
      SELECT location_name, date, temp_max, temp_min, temp_mean, precip_mm, ingested_at, -1, -1 FROM cur))
  WHERE place = 1),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR lag(temp_max) OVER w IS DISTINCT FROM temp_max
                   OR lag(temp_min) OVER w IS DISTINCT FROM temp_min OR lag(temp_mean) OVER w IS DISTINCT FROM temp_mean
                   OR lag(precip_mm) OVER w IS DISTINCT FROM precip_mm THEN 1 ELSE 0 END AS opens
  FROM reports WINDOW w AS (PARTITION BY location_name, date ORDER BY known_at)),
versions AS (SELECT *, sum(opens) OVER (PARTITION BY location_name, date ORDER BY known_at) AS version FROM marked)
SELECT location_name, date, any_value(temp_max) AS temp_max, any_value(temp_min) AS temp_min,
       any_value(temp_mean) AS temp_mean, any_value(precip_mm) AS precip_mm, min(known_at) AS valid_from,
       lead(min(known_at)) OVER (PARTITION BY location_name, date ORDER BY min(known_at)) AS valid_to, count(*) AS reports
FROM versions GROUP BY location_name, date, version
"""


def _mart_before(day: str) -> str:
    return f"""
SELECT location_name, date AS observation_date, temp_max, temp_min, temp_mean, false AS is_forecast,
       CAST(NULL AS VARCHAR) AS model_name,
       avg(temp_max) OVER (PARTITION BY location_name ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
         AS temp_max_7d_moving_avg,
       CASE WHEN abs(lag(temp_max) OVER w) > 1e-9 THEN (temp_max - lag(temp_max) OVER w) / lag(temp_max) OVER w * 100.0 END
         AS temp_max_pct_change_vs_prior_day
FROM (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY location_name, date ORDER BY known_at DESC, payload_id DESC) AS place FROM (
      SELECT location_name, date, temp_max, temp_min, temp_mean, fetched_at AS known_at, payload_id FROM flat
      WHERE fetched_at < TIMESTAMP '{day}'
      UNION ALL SELECT location_name, date, temp_max, temp_min, temp_mean, TIMESTAMP '0001-01-01', -1 FROM cur))
  WHERE place = 1) WINDOW w AS (PARTITION BY location_name ORDER BY date)"""


REFRESHED_MART_ROWS_SQL = "WITH " + sqltext.CURRENT_RAW + "," + sqltext.CLASSIFIED + f""",
before AS ({_mart_before("2025-06-03")}),
after AS ({_mart_before("2025-06-04")}),
compared AS (
  SELECT a.*, CASE WHEN b.location_name IS NULL THEN 'added'
    WHEN {" OR ".join(f"(a.{c} IS NULL) <> (b.{c} IS NULL) OR coalesce(abs(a.{c} - b.{c}) >= 1e-9, false)" for c in (
      "temp_max", "temp_min", "temp_mean", "temp_max_7d_moving_avg", "temp_max_pct_change_vs_prior_day"))}
    THEN 'changed' END AS change
  FROM after a LEFT JOIN before b ON a.location_name = b.location_name AND a.observation_date = b.observation_date)
SELECT * FROM compared WHERE change IS NOT NULL
"""
