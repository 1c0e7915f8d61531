"""Bringing the stored mart up to date from the rows that a load wrote."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .mart import MA_ROWS, daily_mart, staging_projection, tag_actuals

KEY = ["location_name", "observation_date"]
VALUES = ["temp_max", "temp_min", "temp_mean", "temp_max_7d_moving_avg", "temp_max_pct_change_vs_prior_day"]
TOLERANCE = 1e-9


def _moved(new: str, old: str) -> Column:
    """True if one side is NULL and the other is not, or both are numbers at least ``TOLERANCE`` apart."""
    a, b = F.col(new), F.col(old)
    return (a.isNull() != b.isNull()) | F.coalesce(F.abs(a - b) >= TOLERANCE, F.lit(False))


def mart_changes(mart: DataFrame, actuals: DataFrame, loaded: DataFrame) -> DataFrame:
    """The mart rows of actuals to add or replace, each with its ``change``: ``added`` or ``changed``.

    ``mart`` is the stored mart, ``actuals`` the clean raw table after the load and ``loaded`` holds the
    ``location_name`` and ``date`` of the rows it wrote.  Each touched series is computed anew from the first day on which
    the mart disagrees with the raw table, led in by the rows that its averages reach back to; other series are not
    computed.  As the mart itself is compared, a refresh that was interrupted can simply run again.
    """
    stored = mart.where("NOT is_forecast").select(*KEY, F.struct(*VALUES).alias("old"))
    series = staging_projection(tag_actuals(actuals))
    written = loaded.select("location_name", F.col("date").alias("observation_date"))
    first = (series.join(written, KEY, "left_semi").join(stored, KEY, "left")
             .where(F.col("old").isNull() | _any_moved(VALUES[:3]))
             .groupBy("location_name").agg(F.min("observation_date").alias("first_change")))
    newest_first = Window.partitionBy("location_name").orderBy(F.col("observation_date").desc())
    earlier = F.count_if(F.col("observation_date") < F.col("first_change")).over(newest_first)
    affected = series.join(first, "location_name").withColumn("earlier", earlier).where(F.col("earlier") < MA_ROWS)
    fresh = daily_mart(affected).where("observation_date >= first_change").drop("first_change", "earlier")
    change = F.when(F.col("old").isNull(), "added").when(_any_moved(VALUES), "changed")
    return fresh.join(stored, KEY, "left").select(*[F.col(c) for c in fresh.columns], change.alias("change")
                                                  ).where("change IS NOT NULL")


def _any_moved(values: list[str]) -> Column:
    out = F.lit(False)
    for v in values:
        out = out | _moved(v, f"old.{v}")
    return out
