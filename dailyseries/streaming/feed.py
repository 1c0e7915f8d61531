"""Continuous jobs that read the response log as files land.

The log folder is read with ``readStream`` and a fixed schema.  Each job
keeps its progress in a checkpoint under the warehouse root (a shared,
durable folder), and every micro-batch goes through ``foreachBatch`` into a
versioned table whose update is idempotent: running a batch twice, as Spark
does after a restart, gives the same table.  A restarted query therefore
neither loses nor repeats effects.

A micro-batch takes as many waiting files as make up ``BATCH_BYTES``, and writes only the keys that it changes.
The time to catch up thus grows with the size of the log, not with its number of files times the size of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions import report_version
from ..operators.raw import current_rows
from ..operators.replay import latest_by_key
from ..sources import payloads as PL
from ..store import Warehouse

RAW_COLS = [f.name for f in schemas.RAW_DAILY.fields]
#: Bytes of log files that a micro-batch reads; a larger file is read alone.
BATCH_BYTES = 1 << 30

# The raw table with the version of the report that wrote each row.
APPLIED = T.StructType(schemas.RAW_DAILY.fields + [
    T.StructField("applied_at", T.TimestampNTZType()),
    T.StructField("applied_id", T.LongType()),
])
QUARANTINE = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("body", T.StringType()),
])
LATEST = T.StructType([
    T.StructField("location_name", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("payload_id", T.LongType()),
    T.StructField("temp_max", T.DoubleType()),
])
HEALTH = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("payloads", T.LongType()),
    T.StructField("late", T.LongType()),
])


def log_stream(spark: SparkSession, log_dir: str, pattern: str = "fetch_log*.parquet",
               batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The response log as a stream with the log's fixed schema.

    ``pattern`` names the log inside ``log_dir``: single files, or folders of part files.
    """
    return (spark.readStream.schema(schemas.FETCH_LOG)
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(f"{log_dir.rstrip('/')}/{pattern}"))


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def newer_rows(state: DataFrame, reports: DataFrame) -> DataFrame:
    """The rows by which ``reports`` (of ``sources.payloads.reports``) change ``state`` (``APPLIED`` rows).

    Rows never written by a report carry a NULL version and lose to any
    report; among reports the larger ``(fetched_at, payload_id)`` wins, so a
    late, older report changes nothing, and applying the same
    reports twice gives the same table.
    """
    columns = [f.name for f in APPLIED.fields]
    version = F.when(F.col("applied_at").isNotNull(), report_version("applied_at", "applied_id")).otherwise(F.lit(-1))
    old = state.select(*columns, version.cast("decimal(38,0)").alias("version"), F.lit(False).alias("_new"))
    new = reports.where("counts").withColumns({
        "ingested_at": F.col("fetched_at"), "applied_at": F.col("fetched_at"), "applied_id": F.col("payload_id"), "_new": F.lit(True),
    }).select(*columns, "version", "_new")
    return latest_by_key(old.unionByName(new), [*columns, "_new"]).where("_new").drop("_new")


def initial_state(raw: DataFrame) -> DataFrame:
    return current_rows(raw).select(*RAW_COLS, F.lit(None).cast("timestamp_ntz").alias("applied_at"),
                                    F.lit(None).cast("bigint").alias("applied_id"))


def _new_quarantine(wh: Warehouse, batch: DataFrame) -> DataFrame:
    bad = (PL.classify(batch).where(~F.col("valid"))
           .select(*[f.name for f in QUARANTINE.fields]).dropDuplicates(["payload_id"]))
    return bad.join(wh.read("payload_quarantine").select("payload_id"), "payload_id", "left_anti")


def apply_responses(wh: Warehouse, responses: DataFrame) -> None:
    """Quarantine the invalid responses (each payload id once) and upsert the valid ones into ``raw_daily_applied``."""
    wh.append("payload_quarantine", _new_quarantine(wh, responses))
    wh.upsert("raw_daily_applied", newer_rows(wh.read("raw_daily_applied"), PL.reports(responses)))


def ingest_stream(spark: SparkSession, wh: Warehouse, log_dir: str) -> DataFrame:
    """Keep the raw table current from the log stream; returns it once the log is read.

    Each micro-batch quarantines its invalid payloads (each payload id once)
    and applies its valid reports to the versioned raw table.
    """
    wh.schemas["raw_daily_applied"] = APPLIED
    wh.schemas["payload_quarantine"] = QUARANTINE
    if wh.version("raw_daily_applied") == 0:
        wh.replace("raw_daily_applied", initial_state(wh.read("raw_daily")))

    _run(log_stream(spark, log_dir).writeStream.foreachBatch(lambda batch, _: apply_responses(wh, batch)),
         f"{wh.root}/_checkpoints/ingest")
    return wh.read("raw_daily_applied").select(*RAW_COLS)


def latest_reading_stream(spark: SparkSession, wh: Warehouse, log_dir: str) -> DataFrame:
    """Each location's most recent day with a reported ``temp_max``, kept as the log streams in.

    A streaming aggregation keeps, per (location, day), the report of the
    latest payload in Spark's checkpointed state store; update mode hands
    only the changed keys to the sink, which replaces them by key.
    """
    wh.schemas["latest_report"] = LATEST
    per_day = latest_by_key(PL.reports(log_stream(spark, log_dir)).where("counts"), [f.name for f in LATEST.fields])
    _run(per_day.writeStream.outputMode("update").foreachBatch(lambda batch, _: wh.upsert("latest_report", batch)),
         f"{wh.root}/_checkpoints/latest")
    latest = wh.read("latest_report").where(F.col("temp_max").isNotNull())
    return latest.groupBy("location_name").agg(
        F.max_by(F.struct("date", "temp_max", "fetched_at"), "date").alias("_l")
    ).select("location_name", F.col("_l.date").alias("last_date"), F.col("_l.temp_max").alias("temp_max"),
             F.col("_l.fetched_at").alias("fetched_at"))


def feed_health_stream(spark: SparkSession, wh: Warehouse, log_dir: str) -> DataFrame:
    """Responses per fetch hour and status, late arrivals counted in their fetch hour.

    ``dropDuplicates`` on the payload id counts redeliveries once; the hourly
    aggregation runs without a watermark, so a response is counted however
    late it arrives, and update mode re-emits every window that changed.
    """
    wh.schemas["feed_health"] = HEALTH
    cls = PL.classify(log_stream(spark, log_dir)).select(
        "payload_id",
        F.date_trunc("hour", "fetched_at").cast("timestamp_ntz").alias("window_start"),
        F.coalesce(F.col("reason"), F.lit("ok")).alias("status"),
        (F.col("received_at") > F.col("fetched_at") + F.expr("INTERVAL 1 HOUR")).alias("_late"),
    ).dropDuplicates(["payload_id"])
    counts = cls.groupBy("window_start", "status").agg(
        F.count(F.lit(1)).alias("payloads"), F.count_if("_late").alias("late"))

    _run(counts.writeStream.outputMode("update").foreachBatch(lambda batch, _: wh.upsert("feed_health", batch)),
         f"{wh.root}/_checkpoints/health")
    return wh.read("feed_health")
