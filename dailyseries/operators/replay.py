"""Rebuilding the raw table from the response log.

For each key covered by any valid payload the row of the latest payload
(by ``fetched_at``, then ``payload_id``) wins, stamped with its fetch time;
other keys keep their raw row.  Order of arrival does not matter, so the
whole log is applied in one aggregate rather than one payload at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas

KEY = ["location_name", "date"]


def latest_by_key(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per location and day the ``columns`` of the row with the greatest ``version``.

    All of them have a fixed size, so each task folds its rows in a hash table with one entry per key.
    """
    return rows.groupBy(*KEY).agg(*[F.max_by(c, "version").alias(c) for c in columns if c not in KEY]).select(*columns)


def apply_reports(current: DataFrame, rows: DataFrame) -> DataFrame:
    """``current`` raw rows overlaid with the rows of ``sources.payloads.reports``, latest report per key.

    One union and one ``groupBy(key)``: existing rows rank below every
    report.  Redelivered copies are identical and so cannot change the result.
    """
    cols = [f.name for f in schemas.RAW_DAILY.fields]
    old = current.select(*cols, F.lit(-1).cast("decimal(38,0)").alias("version"))
    new = rows.where("counts").withColumn("ingested_at", F.col("fetched_at")).select(*cols, "version")
    return latest_by_key(old.unionByName(new), cols)
