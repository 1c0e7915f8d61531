"""Which values of the actuals were known when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import values_differ
from .raw import KEY, METRICS


def value_versions(current: DataFrame, rows: DataFrame) -> DataFrame:
    """Every version of each location and day's metrics, with the time from and to which it was the latest known.

    ``current`` holds clean raw rows, timed by ``ingested_at``; ``rows`` flattened responses, timed by ``fetched_at``.
    Of several reports with one time the greatest ``payload_id``, then the greatest ``pos`` counts, and a raw row
    only without any response.  A report with the values of the one before it extends that version (``reports``
    counts them); a value that returns later opens a new one.  Redelivered responses change nothing.

    One shuffle and one sort by day and time serve all steps.  A window holds the reports of one day at one location,
    so a location that is polled all day long spreads over its days.
    """
    stored = current.select(*KEY, F.col("ingested_at").alias("valid_from"), F.lit(None).cast("bigint").alias("payload_id"),
                            F.lit(None).cast("int").alias("pos"), *METRICS)
    reported = rows.select(*KEY, F.col("fetched_at").alias("valid_from"), "payload_id", "pos", *METRICS)
    in_order = Window.partitionBy(*KEY).orderBy("valid_from", "payload_id", "pos")
    in_time = Window.partitionBy(*KEY).orderBy("valid_from")
    # The last report of each time counts.
    counted = (stored.unionByName(reported)
               .withColumn("_next", F.lead(F.struct("valid_from")).over(in_order))
               .where(~F.col("_next").eqNullSafe(F.struct("valid_from"))).drop("_next", "payload_id", "pos"))
    numbered = counted.select(
        "*", F.row_number().over(in_time).alias("_number"), F.count(F.lit(1)).over(Window.partitionBy(*KEY)).alias("_all"),
        values_differ([(F.col(m), F.lag(m).over(in_time)) for m in METRICS]).alias("_differs"))
    return numbered.where("_number = 1 OR _differs").select(
        *KEY, *METRICS, "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"),
        (F.coalesce(F.lead("_number").over(in_time), F.col("_all") + 1) - F.col("_number")).cast("bigint").alias("reports"))
