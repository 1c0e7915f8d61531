"""Reports over the forecast version history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import history as H
from ..operators import quality as Q
from . import settings as S
from .inputs import table


def projected_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed forecast rows that a snapshot reads."""
    return H.snapshot_projection(table(spark, tables_dir, "forecast_daily"))


def changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each forecast row against its key's open version: new, changed or unchanged."""
    return H.snapshot_changes(table(spark, tables_dir, "forecast_history"),
                              table(spark, tables_dir, "forecast_daily"))


def as_of(spark: SparkSession, tables_dir: str, *, at: dt.datetime = S.SNAPSHOT_AT) -> DataFrame:
    """The forecast each key showed at ``at``."""
    return H.snapshot_as_of(table(spark, tables_dir, "forecast_history"), at)


def version_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per forecast key: versions, open versions, first and last start, value changes."""
    return H.version_counts(table(spark, tables_dir, "forecast_history"))


def open_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every open version, and whether the forecast table still holds its key."""
    return H.open_versions_in_source(table(spark, tables_dir, "forecast_history"),
                                     table(spark, tables_dir, "forecast_daily"))


def key_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored keys of the raw and forecast tables that are NULL or repeated."""
    from pyspark.sql import functions as F
    raw = Q.key_violations(table(spark, tables_dir, "raw_daily"), ["location_name", "date"])
    fc = Q.key_violations(table(spark, tables_dir, "forecast_daily"), ["location_name", "forecast_date"])
    return (raw.select(F.lit("raw_daily").alias("table_name"), "location_name",
                       F.col("date").alias("key_date"), "rows", "problem")
            .unionByName(fc.select(F.lit("forecast_daily").alias("table_name"), "location_name",
                                   F.col("forecast_date").alias("key_date"), "rows", "problem")))
