"""Reports over the API response log and the location registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import endpoint_url
from ..operators import feed as FD
from ..sources import payloads as PL
from ..sources.registry import parse_registry
from ..sources.requests import request_plan
from ..store import Warehouse, new_workspace
from . import settings as S
from . import sqltext
from .inputs import table


def registry_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean registry rows; fails when a name is listed with different coordinates."""
    return parse_registry(table(spark, tables_dir, "site_registry"))


def run_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast endpoint URL of each run's typed API host."""
    runs = table(spark, tables_dir, "run_settings")
    return runs.select("run_id", endpoint_url("base_url").alias("endpoint"))


def run_requests(spark: SparkSession, tables_dir: str, *, run_id: int = S.REQUEST_RUN_ID) -> DataFrame:
    """One API request per valid registry location for one scheduled run."""
    run = table(spark, tables_dir, "run_settings").where(F.col("run_id") == run_id).first()
    if run is None:
        raise ValueError(f"no scheduled run {run_id}")
    return request_plan(registry_rows(spark, tables_dir), base_url=run["base_url"],
                        as_of=run["as_of"], history_days=run["history_days"])


def payload_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct response with its validity, first failing reason and date count."""
    return PL.payload_status(table(spark, tables_dir, "fetch_log")).select(
        "payload_id", "location_name", "fetched_at", "valid", "reason", "n_dates")


def flattened_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows of every valid response, one per payload and date position."""
    return PL.flatten(table(spark, tables_dir, "fetch_log"))


def quarantine(spark: SparkSession, tables_dir: str, *, warehouse: Warehouse | None = None) -> DataFrame:
    """Writes every unloadable response once, with its reason and original row, and reads it back.

    Only invalid rows are de-duplicated, so valid bodies never reach a shuffle.
    """
    wh = warehouse or Warehouse(spark, new_workspace(spark, "quarantine"), seed_dir=tables_dir)
    return wh.replace("payload_quarantine", quarantined(wh.read("fetch_log")))


def quarantined(log: DataFrame) -> DataFrame:
    """Distinct invalid responses with their reason and the original columns."""
    return (PL.classify(log).where(~F.col("valid"))
            .select("payload_id", "location_name", "fetched_at", "received_at", "http_status",
                    "reason", "body")
            .dropDuplicates(["payload_id"]))


def redelivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each response once with its number of deliveries."""
    return PL.redelivery_counts(table(spark, tables_dir, "fetch_log"))


def run_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and fetch day, the response the daily run loads."""
    return PL.fetch_day_batches(table(spark, tables_dir, "fetch_log"))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses that reached the log after a newer one of the same location."""
    arrivals = table(spark, tables_dir, "fetch_log").select("payload_id", "location_name", "fetched_at", "received_at")
    return FD.late_payloads(arrivals.dropDuplicates(["payload_id"]))


def status_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch day: loadable and rejected responses by reason."""
    return FD.status_by_day(PL.classify(table(spark, tables_dir, "fetch_log")))


def volume_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls per location and each location's share of the log."""
    return FD.volume_by_location(PL.payload_status(table(spark, tables_dir, "fetch_log")))


def coordinate_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses whose request coordinates differ from the registry's."""
    return FD.coordinate_drift(table(spark, tables_dir, "fetch_log"), registry_rows(spark, tables_dir))


def revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How reported daily values change over successive fetches."""
    return FD.value_revisions(PL.reports(table(spark, tables_dir, "fetch_log"), dedupe=True))


def same_day_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location, the gap between the same-day and the final maximum temperature."""
    return FD.partial_day_bias(PL.reports(table(spark, tables_dir, "fetch_log")))


def locations_per_fetch_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct locations with a valid response per fetch day."""
    return FD.approx_locations_per_day(PL.classify(table(spark, tables_dir, "fetch_log")))


# Reference SQL of the reports above, over views named after the stored tables.
PAYLOAD_CLASSES_SQL = "WITH " + sqltext.CLASSIFIED + """
SELECT payload_id, location_name, fetched_at, reason IS NULL AS valid, reason,
       CASE WHEN reason IN ('http_error', 'bad_json') THEN NULL ELSE CAST(coalesce(len(t), 0) AS INTEGER) END AS n_dates
FROM cls"""

FLATTENED_ROWS_SQL = "WITH " + sqltext.CLASSIFIED + "\nSELECT * FROM flat"

QUARANTINE_SQL = "WITH " + sqltext.CLASSIFIED + """
SELECT payload_id, location_name, fetched_at, received_at, http_status, reason, body FROM cls
WHERE reason IS NOT NULL"""

REDELIVERED_SQL = """
SELECT payload_id, any_value(location_name) AS location_name, any_value(request_url) AS request_url,
       any_value(fetched_at) AS fetched_at, any_value(received_at) AS received_at,
       any_value(http_status) AS http_status, any_value(body) AS body, count(*) AS copies
FROM fetch_log GROUP BY payload_id"""

RUN_BATCHES_SQL = "WITH " + sqltext.CLASSIFIED + """,
d AS (SELECT *, CAST(fetched_at AS DATE) AS fetch_day FROM cls)
SELECT location_name, fetch_day, payload_id, reason IS NULL AS valid, polls FROM (
  SELECT *, row_number() OVER (PARTITION BY location_name, fetch_day ORDER BY fetched_at DESC, payload_id DESC) AS rn,
         count(*) OVER (PARTITION BY location_name, fetch_day) AS polls
  FROM d) WHERE rn = 1"""

LATE_ARRIVALS_SQL = """
WITH p AS (SELECT DISTINCT payload_id, location_name, fetched_at, received_at FROM fetch_log)
SELECT a.payload_id, a.location_name, a.fetched_at, a.received_at,
       CAST(floor(epoch(a.received_at) - epoch(a.fetched_at)) AS BIGINT) AS delay_seconds
FROM p a WHERE EXISTS (SELECT 1 FROM p b WHERE b.location_name = a.location_name
                       AND b.fetched_at > a.fetched_at AND b.received_at < a.received_at)"""

STATUS_PER_DAY_SQL = "WITH " + sqltext.CLASSIFIED + """
SELECT CAST(fetched_at AS DATE) AS fetch_day, coalesce(reason, 'ok') AS status,
       count(DISTINCT payload_id) AS payloads, count(DISTINCT location_name) AS locations
FROM cls GROUP BY 1, 2"""

VOLUME_PER_LOCATION_SQL = "WITH " + sqltext.CLASSIFIED + """
SELECT location_name, count(*) AS payloads, count(*) FILTER (WHERE reason IS NULL) AS valid_payloads,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
       count(*) / (SELECT count(*) FROM cls) AS share
FROM cls GROUP BY location_name"""

REVISIONS_SQL = "WITH " + sqltext.CLASSIFIED + """
SELECT location_name, date, count(DISTINCT payload_id) AS reports,
       arg_min_null(temp_max, (fetched_at, payload_id)) AS first_temp_max,
       arg_max_null(temp_max, (fetched_at, payload_id)) AS final_temp_max,
       count(DISTINCT temp_max) AS distinct_values,
       arg_min_null(temp_max, (fetched_at, payload_id)) IS DISTINCT FROM arg_max_null(temp_max, (fetched_at, payload_id))
         AS changed
FROM flat GROUP BY location_name, date"""

SAME_DAY_BIAS_SQL = "WITH " + sqltext.CLASSIFIED + """,
fin AS (SELECT location_name, date, arg_max_null(temp_max, (fetched_at, payload_id)) AS final FROM flat GROUP BY 1, 2),
sd AS (SELECT location_name, date, arg_max_null(temp_max, (fetched_at, payload_id)) AS same FROM flat
       WHERE CAST(fetched_at AS DATE) = date GROUP BY 1, 2),
pairs AS (SELECT fin.location_name, same - final AS gap FROM fin JOIN sd USING (location_name, date)
          WHERE same IS NOT NULL AND final IS NOT NULL)
SELECT location_name, count(*) AS days, avg(gap) AS mean_gap, max(abs(gap)) AS max_gap
FROM pairs GROUP BY location_name"""

RUN_ENDPOINTS_SQL = """
SELECT run_id, CASE WHEN lower(h) LIKE 'http://%' OR lower(h) LIKE 'https://%' THEN h ELSE 'https://' || h END
               || '/v1/forecast' AS endpoint
FROM (SELECT run_id, rtrim(trim(base_url), '/') AS h FROM run_settings)"""
