"""API responses from the fetch log: validation, flattening and batch choice.

A response body is parsed once with a fixed schema (``schemas.PAYLOAD``);
validation and flattening are plain column expressions and ``posexplode``,
so all of it runs inside the JVM, row by row, before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import report_version, url_param

REASONS = ["http_error", "bad_json", "bad_date", "short_array", "missing_metric"]

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _iso_date(x: Column) -> Column:
    """A ``yyyy-MM-dd`` calendar date, or NULL when the text is not one."""
    return F.when(x.rlike(_ISO_DATE), F.try_to_date(x, "yyyy-MM-dd"))


def classify(log: DataFrame) -> DataFrame:
    """Adds ``daily`` (parsed), ``n_dates``, ``reason`` and ``valid`` to each log row.

    ``reason`` is the first that applies: ``http_error`` (status not 200),
    ``bad_json`` (body is not one JSON object), ``bad_date`` (a ``daily.time``
    entry is not an ISO calendar date), ``short_array`` (a metric array shorter
    than ``time``), ``missing_metric`` (a metric absent while ``time`` has two
    or more entries); NULL for a loadable response.  ``n_dates`` is the length
    of ``daily.time`` (0 without it), NULL for HTTP or JSON errors.

    Works on each row alone, so it adds no shuffle.
    """
    parsed = F.from_json(F.col("body"), schemas.PAYLOAD, {"mode": "PERMISSIVE"})
    # As the only element of an array, a body with anything after its object is no valid JSON or not alone.
    alone = F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit("]"))) == 1
    is_object = (F.json_object_keys(F.col("body")).isNotNull() & F.coalesce(alone, F.lit(False))
                 & F.rtrim(F.col("body"), F.lit(" \t\r\n")).endswith("}"))

    def verdict(p):
        daily = p.getField("daily")
        time = daily.getField("time")
        n = F.when(time.isNull(), F.lit(0)).otherwise(F.size(time))
        bad_date = F.coalesce(F.exists(time, lambda x: _iso_date(x).isNull()), F.lit(False))
        short, missing = F.lit(False), F.lit(False)
        for m in schemas.API_METRICS:
            a = daily.getField(m)
            short = short | (a.isNotNull() & (F.size(a) < n))
            missing = missing | a.isNull()
        reason = (
            F.when(F.col("http_status") != 200, F.lit("http_error"))
            .when(~is_object, F.lit("bad_json"))
            .when(bad_date, F.lit("bad_date"))
            .when(short, F.lit("short_array"))
            .when(missing & (n >= 2), F.lit("missing_metric"))
        )
        return F.struct(daily.alias("daily"), reason.alias("reason"), n.alias("n"))

    # The body is parsed once: the verdict struct is produced by a generator
    # (``inline`` of a one-element array), which Catalyst neither inlines into
    # later expressions nor lets a filter on the verdict move below.
    v = F.transform(F.array(parsed), verdict)
    out = log.select(*log.columns, F.inline(v))
    return out.select(
        *log.columns,
        "daily",
        "reason",
        F.col("reason").isNull().alias("valid"),
        F.when(~F.col("reason").isin("http_error", "bad_json") | F.col("reason").isNull(),
               F.col("n")).alias("n_dates"),
    )


def payload_status(log: DataFrame) -> DataFrame:
    """One row per distinct ``payload_id``: its location, fetch time, validity, reason, date count.

    Classification happens before the de-duplication, so only these small
    columns reach the shuffle, not the response bodies.  Copies of a payload
    are identical, so any of them stands for all.
    """
    return (
        classify(log)
        .select("payload_id", "location_name", "fetched_at", "received_at",
                "valid", "reason", "n_dates")
        .dropDuplicates(["payload_id"])
    )


def flatten(log: DataFrame, *, dedupe: bool = True) -> DataFrame:
    """Daily rows of the valid responses: one per payload and position of ``daily.time``.

    ``pos`` counts from 0.  Each metric is the element at the same position
    (NULL for a JSON null or an absent array; surplus elements are ignored).
    Coordinates come from the request URL, not from the response's grid cell.

    With ``dedupe`` each payload is flattened once however often it was
    redelivered; operators that keep only the latest report per key can skip
    it, since copies are identical.
    """
    valid = classify(log).where(F.col("valid") & F.col("daily.time").isNotNull())
    valid = valid.select("payload_id", "location_name", "fetched_at", *_coordinates(), "daily")
    if dedupe:
        valid = valid.dropDuplicates(["payload_id"])
    return _daily_rows(valid.select("*", F.posexplode("daily.time").alias("pos", "_date_text")))


def reports(log: DataFrame, *, dedupe: bool = False) -> DataFrame:
    """The rows of ``flatten`` with what tells which report of a location and day is the latest.

    ``version`` grows with ``fetched_at``, then ``payload_id``.  ``counts`` is false for a row whose payload lists the
    same day again with greater values, so each payload has one row per day that counts.
    """
    valid = classify(log).where(F.col("valid") & F.col("daily.time").isNotNull())
    if dedupe:
        valid = valid.select("payload_id", "location_name", "fetched_at", "request_url", "daily").dropDuplicates(["payload_id"])
    valid = valid.select("payload_id", "location_name", "fetched_at", *_coordinates(), "daily",
                         report_version("fetched_at", "payload_id").alias("version"), _outdone().alias("_outdone"))
    counts = F.col("_outdone").isNull() | ~F.array_contains("_outdone", F.col("pos"))
    return _daily_rows(valid.select("*", F.posexplode("daily.time").alias("pos", "_date_text")), "version", counts.alias("counts"))


def _outdone() -> Column:
    """Positions of ``daily`` whose day is listed again with greater values; NULL where no day is repeated."""
    time = F.col("daily.time")
    places = F.sequence(F.lit(0), F.size(time) - 1)
    values = lambda i: F.struct(*[F.get(F.col(f"daily.{m}"), i) for m in schemas.API_METRICS], i)
    return F.when(F.size(F.array_distinct(time)) < F.size(time), F.filter(places, lambda i: F.exists(
        places, lambda j: (F.get(time, i) == F.get(time, j)) & (values(j) > values(i)))))


def staged_rows(responses: DataFrame) -> DataFrame:
    """The daily rows of a batch of responses, and one row with its ``reason`` for each that cannot be loaded.

    Everything a load asks of the batch is in these typed rows, so bodies are parsed once however many steps
    follow.  ``responses`` holds no redelivered copies.
    """
    checked = classify(responses).select(
        "payload_id", "location_name", "fetched_at", *_coordinates(), "daily", "reason",
        F.posexplode_outer(F.when(F.col("valid"), F.col("daily.time"))).alias("pos", "_date_text"))
    return _daily_rows(checked.where("pos IS NOT NULL OR reason IS NOT NULL"), "reason")


def latest_of_day(log: DataFrame, day: dt.date) -> DataFrame:
    """The responses that the daily run on ``day`` loads: each location's latest one of that day, valid or not.

    Of responses fetched at the same time, the larger ``payload_id`` counts; redelivered copies count once.  Bodies
    are not read to choose, and the bound on the day reaches the Parquet scan.
    """
    start = dt.datetime.combine(day, dt.time())
    fetched = log.where((F.col("fetched_at") >= F.lit(start).cast("timestamp_ntz"))
                        & (F.col("fetched_at") < F.lit(start + dt.timedelta(days=1)).cast("timestamp_ntz")))
    latest = fetched.groupBy("location_name").agg(F.max(F.struct("fetched_at", "payload_id")).alias("_latest"))
    return fetched.join(latest.select("_latest.payload_id"), "payload_id", "left_semi").dropDuplicates(["payload_id"])


def _coordinates() -> list[Column]:
    return [url_param("request_url", name).try_cast("double").alias(name) for name in ("latitude", "longitude")]


def _daily_rows(exploded: DataFrame, *more: str | Column) -> DataFrame:
    """One row per date of ``daily``, with each metric's element at the same position ``pos``."""
    return exploded.select(
        "payload_id",
        F.col("pos").cast("int").alias("pos"),
        "location_name",
        "fetched_at",
        "latitude",
        "longitude",
        F.to_date("_date_text", "yyyy-MM-dd").alias("date"),
        *[F.get(F.col(f"daily.{m}"), F.col("pos")).alias(c)
          for m, c in schemas.METRIC_COLUMNS.items()],
        *more,
    )


def redelivery_counts(log: DataFrame) -> DataFrame:
    """Each distinct response once, with ``copies`` = how often it was delivered."""
    cols = [f.name for f in schemas.FETCH_LOG.fields if f.name != "payload_id"]
    return log.groupBy("payload_id").agg(
        *[F.first(c).alias(c) for c in cols], F.count(F.lit(1)).alias("copies"))


def fetch_day_batches(log: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Per location and fetch day, the response the daily run loads.

    That is the latest one fetched that day (by ``fetched_at``, then the larger
    ``payload_id``), valid or not, with ``polls`` = distinct responses of that
    location that day.  With ``day`` only that fetch day is read, and the
    bound reaches the Parquet scan.
    """
    status = classify(log).select("payload_id", "location_name", "fetched_at", "valid")
    if day is not None:
        start = dt.datetime.combine(day, dt.time())
        status = status.where((F.col("fetched_at") >= F.lit(start).cast("timestamp_ntz"))
                              & (F.col("fetched_at") < F.lit(start + dt.timedelta(days=1))
                                 .cast("timestamp_ntz")))
    status = status.withColumn("fetch_day", F.to_date("fetched_at"))
    latest = F.max(F.struct("fetched_at", "payload_id", "valid"))
    return status.groupBy("location_name", "fetch_day").agg(
        latest.alias("_latest"), F.count_distinct("payload_id").alias("polls"),
    ).select(
        "location_name", "fetch_day",
        F.col("_latest.payload_id").alias("payload_id"),
        F.col("_latest.valid").alias("valid"),
        "polls",
    )
