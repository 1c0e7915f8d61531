"""Writes of changed rows alone, and the mart that follows them, on small tables made up for the test."""

import datetime as dt
import os

from dailyseries import schemas, store
from dailyseries.operators.mart import daily_mart, staging_projection, tag_actuals
from dailyseries.operators.raw import current_rows
from dailyseries.operators.refresh import mart_changes
from dailyseries.store import Warehouse, new_workspace

T0 = dt.datetime(2025, 5, 1, 7)


def forecast(spark, *rows):
    return spark.createDataFrame([(name, dt.date(2025, 5, day), value, schemas.MODEL_NAME, None, None, at)
                                  for name, day, value, at in rows], schemas.FORECAST_DAILY)


def values(df):
    return sorted((r.location_name, r.forecast_date.day, r.predicted_temp_max) for r in df.collect())


def files(wh, name):
    return {os.path.join(folder, f): os.path.getmtime(os.path.join(folder, f))
            for folder, _, found in os.walk(f"{wh.root}/{name}") for f in found}


def test_upsert_replaces_by_key_and_leaves_stored_files_alone(spark, monkeypatch):
    wh = Warehouse(spark, new_workspace(spark, "test"))
    wh.replace("forecast_daily", forecast(spark, ("A", 1, 1.0, T0), ("A", 1, 1.5, T0), ("A", 2, 2.0, T0), ("B", 1, 3.0, T0)))
    before = files(wh, "forecast_daily")
    wh.upsert("forecast_daily", forecast(spark, ("A", 1, 10.0, T0), ("C", 1, 5.0, T0)))
    wh.append("forecast_daily", forecast(spark, ("B", 1, 4.0, T0)))
    expected = [("A", 1, 10.0), ("A", 2, 2.0), ("B", 1, 3.0), ("B", 1, 4.0), ("C", 1, 5.0)]
    assert values(wh.read("forecast_daily")) == expected
    assert before.items() <= files(wh, "forecast_daily").items()
    wh.upsert("forecast_daily", forecast(spark))
    assert values(wh.read("forecast_daily")) == expected
    monkeypatch.setattr(store, "MAX_CHANGES", 4)      # the next write is the fourth in a row: the table is written whole
    assert values(wh.upsert("forecast_daily", forecast(spark, ("B", 1, 7.0, T0)))) == [
        ("A", 1, 10.0), ("A", 2, 2.0), ("B", 1, 7.0), ("C", 1, 5.0)]
    assert wh.newest_part("forecast_daily").count() == 4


def test_refreshed_mart_equals_a_full_rebuild(spark):
    def raw(*rows):
        return current_rows(spark.createDataFrame([(name, 1.0, 2.0, dt.date(2025, 5, day), value, 1.0, None, 0.0, T0)
                                                   for name, day, value in rows], schemas.RAW_DAILY))

    def mart(actuals):
        return {(r.location_name, r.observation_date): tuple(r) for r in daily_mart(staging_projection(tag_actuals(actuals))).collect()}
    old = [("A", day, float(day)) for day in range(1, 20) if day not in (9, 12)] + [("B", 1, 5.0)]
    new = [("A", 6, None), ("A", 9, 40.0), ("A", 19, 19.0), ("C", 1, 1.0)]
    before = raw(*old)
    after = raw(*[r for r in old if r[:2] != ("A", 6)], *[r for r in new if r[:2] != ("A", 19)])
    changes = mart_changes(daily_mart(staging_projection(tag_actuals(before))), after, raw(*new)).collect()
    merged = mart(before) | {(r.location_name, r.observation_date): tuple(r)[:-1] for r in changes}
    assert merged == mart(after)
    assert {(r.location_name, r.observation_date.day) for r in changes if r.change == "added"} == {("A", 9), ("C", 1)}
    assert {r.observation_date.day for r in changes if r.change == "changed"} == {6, 7, 8, 10, 11, 13, 14, 15, 16}
