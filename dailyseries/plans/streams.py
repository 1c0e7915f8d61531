"""Streaming jobs over the stored response log, run until the log is fully read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..store import Warehouse, new_workspace
from ..streaming import feed as SF
from . import sqltext

# Progress of a resumable replay: the end of each applied fetch-time chunk.
PROGRESS = T.StructType([T.StructField("chunk_end", T.TimestampNTZType())])
SEEN = T.StructType([T.StructField("payload_id", T.LongType())])


def _wh(spark: SparkSession, tables_dir: str, label: str, warehouse: Warehouse | None) -> Warehouse:
    return warehouse or Warehouse(spark, new_workspace(spark, label), seed_dir=tables_dir)


def stream_ingest(spark: SparkSession, tables_dir: str, *, warehouse: Warehouse | None = None) -> DataFrame:
    """The raw table kept current by the continuous ingest, after the whole log."""
    return SF.ingest_stream(spark, _wh(spark, tables_dir, "stream-ingest", warehouse), tables_dir)


def stream_latest(spark: SparkSession, tables_dir: str, *, warehouse: Warehouse | None = None) -> DataFrame:
    """Each location's most recent reported day, from the log stream."""
    return SF.latest_reading_stream(spark, _wh(spark, tables_dir, "stream-latest", warehouse), tables_dir)


def stream_health(spark: SparkSession, tables_dir: str, *, warehouse: Warehouse | None = None) -> DataFrame:
    """Responses per fetch hour and status, from the log stream."""
    return SF.feed_health_stream(spark, _wh(spark, tables_dir, "stream-health", warehouse), tables_dir)


def resumable_replay(wh: Warehouse, *, chunk_days: int = 30, max_chunks: int | None = None) -> DataFrame:
    """Replay the log in chunks by time of arrival, saving progress after each; a later call resumes.

    Each chunk applies its payloads to the versioned raw table and then
    records the chunk's end in a progress table.  A stop between the two
    steps only means the chunk is applied again on resume, which changes
    nothing, since the latest version of each key wins.  The quarantine
    gains each invalid payload id once.  The ids of applied payloads are kept, so a response that is added after a
    stop counts even if its time of arrival lies in a chunk that was finished before.  ``max_chunks`` bounds how much one
    call does (a catch-up window); the final table is the same however the
    work is split.
    """
    import datetime as dt

    from pyspark.sql import functions as F

    spark = wh.spark
    wh.schemas["raw_daily_applied"] = SF.APPLIED
    wh.schemas["payload_quarantine"] = SF.QUARANTINE
    wh.schemas["replay_progress"] = PROGRESS
    wh.schemas["replay_seen"] = SEEN

    def apply(chunk: DataFrame) -> None:
        SF.apply_responses(wh, chunk)
        wh.append("replay_seen", chunk.select("payload_id").distinct())

    log = wh.read("fetch_log")
    bounds = log.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
    if wh.version("raw_daily_applied") == 0:
        wh.replace("raw_daily_applied", SF.initial_state(wh.read("raw_daily")))
    if bounds["lo"] is None:
        return wh.read("raw_daily_applied").select(*SF.RAW_COLS)
    done = wh.read("replay_progress").agg(F.max("chunk_end").alias("e")).first()["e"]
    if done:
        added = log.where(F.col("received_at") <= F.lit(done).cast("timestamp_ntz")).join(wh.read("replay_seen"), "payload_id", "left_anti")
        if not added.isEmpty():
            apply(added)
    start = done or bounds["lo"] - dt.timedelta(microseconds=1)
    n = 0
    while start < bounds["hi"] and (max_chunks is None or n < max_chunks):
        # Progress never passes the newest arrival, so what arrives after a stop is still ahead of it.
        end = min(start + dt.timedelta(days=chunk_days), bounds["hi"])
        chunk = log.where((F.col("received_at") > F.lit(start).cast("timestamp_ntz"))
                          & (F.col("received_at") <= F.lit(end).cast("timestamp_ntz")))
        apply(chunk)
        wh.append("replay_progress", spark.createDataFrame([(end,)], PROGRESS))
        start, n = end, n + 1
    return wh.read("raw_daily_applied").select(*SF.RAW_COLS)


def restarted_replay(spark: SparkSession, tables_dir: str, *, first_chunks: int = 2,
                     warehouse: Warehouse | None = None) -> DataFrame:
    """The raw table after a replay that stopped after ``first_chunks`` chunks and was resumed."""
    wh = _wh(spark, tables_dir, "replay-resume", warehouse)
    resumable_replay(wh, max_chunks=first_chunks)
    return resumable_replay(wh)



# Reference SQL of the streaming results once the whole log is read.
STREAM_LATEST_SQL = "WITH " + sqltext.CLASSIFIED + """,
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY location_name, date ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM flat) WHERE rn = 1 AND temp_max IS NOT NULL
)
SELECT location_name, date AS last_date, temp_max, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY location_name ORDER BY date DESC) AS r2 FROM latest) WHERE r2 = 1"""

STREAM_HEALTH_SQL = "WITH " + sqltext.CLASSIFIED + """
SELECT date_trunc('hour', fetched_at) AS window_start, coalesce(reason, 'ok') AS status,
       count(*) AS payloads, count(*) FILTER (WHERE received_at > fetched_at + INTERVAL 1 HOUR) AS late
FROM cls GROUP BY 1, 2"""

STREAM_INGEST_SQL = "WITH " + sqltext.REPLAYED + "\nSELECT * FROM replayed"
