"""Reading the raw daily table as one clean row per location and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import nan_to_null, shift_days

METRICS = ["temp_max", "temp_min", "temp_mean", "precip_mm"]
KEY = ["location_name", "date"]


def clean_metrics(raw: DataFrame) -> DataFrame:
    """Stored NaN in any metric read as NULL."""
    return raw.select(*[nan_to_null(c).alias(c) if c in METRICS else F.col(c)
                        for c in raw.columns])


def current_rows(raw: DataFrame) -> DataFrame:
    """One row per ``(location_name, date)``: the current reading of the raw table.

    NaN becomes NULL; exact copies count once; where a key holds different
    rows, the one with the latest ``ingested_at`` wins, then the greatest
    ``temp_max`` (NULL lowest).  Remaining ties fall to the largest remaining
    column values, so the choice never depends on file order.

    A single ``max(struct)`` per key: partially aggregated before the shuffle,
    so repeated copies are combined map-side.
    """
    cols = [f.name for f in schemas.RAW_DAILY.fields]
    rest = [c for c in cols if c not in KEY + ["ingested_at", "temp_max"]]
    order = F.struct("ingested_at", "temp_max", *rest)
    return (
        clean_metrics(raw)
        .groupBy(*KEY)
        .agg(F.max(order).alias("_row"))
        .select(*[F.col(c) if c in KEY else F.col(f"_row.{c}").alias(c) for c in cols])
    )


def history_window(current: DataFrame, as_of: dt.date, history_days: int,
                   location: str | None = None) -> DataFrame:
    """Rows dated on or after ``as_of - history_days``, with no upper bound.

    The bound is on a grouping key of ``current_rows``, so Catalyst pushes it
    below the de-duplication and into the Parquet scan.
    """
    out = current.where(F.col("date") >= shift_days(as_of, -history_days))
    if location is not None:
        out = out.where(F.col("location_name") == F.lit(location))
    return out


def ordered_history(current: DataFrame, metric: str = "temp_max") -> DataFrame:
    """Each location's rows in ascending date order with ``pos`` from 1.

    Per-location windows are bounded by the calendar: one row per day.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("location_name").orderBy("date")
    return current.select("location_name", F.row_number().over(w).alias("pos"), "date", metric)
