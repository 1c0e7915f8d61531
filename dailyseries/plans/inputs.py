"""Typed inputs of the jobs, read from a folder of stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators.raw import current_rows
from ..sources.registry import registry_names
from ..sources.tables import read_table


def utc_now() -> dt.datetime:
    """The time of a run, taken once at its start and passed to every step: UTC, without a time zone, in whole seconds."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def current_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table as one clean row per location and day."""
    return current_rows(read_table(spark, tables_dir, "raw_daily"))


def listed_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct registry names, exact text."""
    return registry_names(read_table(spark, tables_dir, "site_registry"))
