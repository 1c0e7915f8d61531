"""Catching up on many runs at once against running them one by one, on small tables made up for the test."""

import datetime as dt
import json

import pytest

from dailyseries import schemas
from dailyseries.operators.forecast import resolve_metric
from dailyseries.plans import backfill
from dailyseries.store import Warehouse, new_workspace

DAY = dt.date(2025, 5, 1)


def at(day, hour=6):
    return dt.datetime.combine(DAY + dt.timedelta(day), dt.time(hour))


def body(first, values):
    dates = [str(DAY + dt.timedelta(first + i)) for i in range(len(values))]
    return json.dumps({"daily": {"time": dates, "temperature_2m_max": values, "temperature_2m_min": [1.5] * len(values),
                                 "temperature_2m_mean": values[::-1], "precipitation_sum": [None] * len(values)}})


def tables(spark):
    url = "https://h.test/v1/forecast?latitude=1.0&longitude=2.0"
    log = [(1, "A", url, at(0), at(0), 200, body(-4, [10, 11, None, 13])),
           (2, "B", url, at(0), at(0), 200, body(-2, [5, 6])),
           (3, "A", url, at(1, 5), at(1), 500, "{}"),                          # replaced by the retry below
           (4, "A", url, at(1), at(1), 200, body(-3, [21, 22, 23])), (4, "A", url, at(1), at(1), 200, body(-3, [21, 22, 23])),
           (5, "A", url, at(2), at(2), 200, body(-2, [31, 32, 33])), (6, "B", url, at(2), at(2), 503, "{}"),  # rejects the day
           (7, "B", url, at(4), at(4), 200, body(0, [7, None, 9])), (8, "A", url, at(4), at(4), 200, "{}"),  # no dates, but valid
           (9, "A", url, at(5), at(5), 200, body(3, [1, 2]).replace("2025-05-05", "2025-05-04"))]  # one date twice
    runs = [(1, DAY, at(0, 7), 3, 2, "temp_max", "h"), (2, DAY + dt.timedelta(1), at(1, 8), 2, 3, " TEMP_mean", "h"),
            (3, DAY + dt.timedelta(2), at(2, 7), 60, 7, "temp_max", "h"), (4, DAY + dt.timedelta(4), at(4, 7), None, 2, "temp_max", "h"),
            (5, DAY + dt.timedelta(5), at(5, 7), 9, 7, "temp_max", "h"), (6, DAY + dt.timedelta(6), at(6, 7), 5, 2, "temp_max", "h")]
    old = at(-9)
    stored = ("A", DAY, 3.0, schemas.MODEL_NAME, None, None, old)
    rows = {
        "site_registry": [(n, "1", "2", DAY) for n in ("A", "B", "New")], "fetch_log": log, "run_settings": runs,
        "raw_daily": [("A", 1.0, 2.0, DAY - dt.timedelta(d), float(d), 0.0, float("nan"), 0.0, old) for d in (3, 9)] * 2,
        "forecast_daily": [stored, ("Gone", DAY, 4.0, schemas.MODEL_NAME, None, None, old)],
        "forecast_history": [(*stored[:6], at(-10), "v1", at(-10), at(-10), None)],
    }
    wh = Warehouse(spark, new_workspace(spark, "test"))
    for name, values in rows.items():
        wh.replace(name, spark.createDataFrame(values, schemas.TABLES[name]))
    return wh


def contents(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else str(v) for v in row) for row in df.collect())


def test_without_runs_nothing_changes(spark):
    wh = tables(spark)
    wh.replace("run_settings", wh.read("run_settings").limit(0))
    before = contents(wh.read("forecast_daily")), contents(wh.read("forecast_history"))
    backfill.backfill_job(wh)
    assert before == (contents(wh.read("forecast_daily")), contents(wh.read("forecast_history")))
