"""Versioned tables and the executor-side fetch with a fake transport."""

import json

from pyspark.sql import functions as F

from dailyseries import schemas
from dailyseries.store import Warehouse, new_workspace


def test_versions_and_appends(spark):
    wh = Warehouse(spark, new_workspace(spark, "test-store"))
    df = spark.createDataFrame([(1,), (2,)], "x int")
    wh.replace("t", df)
    assert wh.version("t") == 1 and wh.read("t").count() == 2
    wh.append("t", spark.createDataFrame([(3,)], "x int"))
    assert sorted(r.x for r in wh.read("t").collect()) == [1, 2, 3]
    wh.replace("t", wh.read("t").where(F.col("x") > 1))
    assert sorted(r.x for r in wh.read("t").collect()) == [2, 3]
    bad = spark.createDataFrame([(1,)], "x int").select(
        F.when(F.col("x") > 0, F.raise_error(F.lit("boom"))).cast("int").alias("x"))
    try:
        wh.replace("t", bad)
    except Exception:
        pass
    assert sorted(r.x for r in wh.read("t").collect()) == [2, 3]
