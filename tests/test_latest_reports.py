"""Choosing the latest report of each day, at rest and from a stream.  All responses are made up for the tests."""

import datetime as dt
import json

import pytest

from dailyseries import schemas
from dailyseries.operators.versions import value_versions
from dailyseries.plans import actuals, feed, ingest, streams
from dailyseries.sources import payloads
from dailyseries.store import Warehouse, new_workspace


def response(number, days, values, fetched=1, place="Made-up Town"):
    at = dt.datetime(2025, 6, fetched, 6)
    body = json.dumps({"daily": {"time": [f"2025-05-{d:02}" for d in days]} | {m: values for m in schemas.API_METRICS}})
    return number, place, "https://x.test/v1/forecast?latitude=1&longitude=2", at, at, 200, body


@pytest.fixture
def tables(spark):
    """A folder with a log in five part files and one stored row that no response covers."""
    folder = new_workspace(spark, "reports")
    log = [response(7, [1, 2], [1.0, 2.0]), response(-9, [1, 2], [3.0, 4.0]), response(3, [2, 3, 3], [5.0, 6.0, 7.5], 2),
           response(3, [2, 3, 3], [5.0, 6.0, 7.5], 2), response(99, [3], [None], 1)]
    for row in log:
        spark.createDataFrame([row], schemas.FETCH_LOG).coalesce(1).write.mode("append").parquet(f"{folder}/fetch_log.parquet")
    spark.createDataFrame([("Made-up Town", 1.0, 2.0, dt.date(2025, 4, 1), 9.0, 9.0, 9.0, 9.0, dt.datetime(2025, 4, 2))],
                          schemas.RAW_DAILY).write.parquet(f"{folder}/raw_daily.parquet")
    return folder


LATEST = {(4, 1): 9.0, (5, 1): 1.0, (5, 2): 5.0, (5, 3): 7.5}
by_day = lambda frame: {(r.date.month, r.date.day): r.temp_max for r in frame.collect()}


def sorted_aggregates(frame):
    return frame._jdf.queryExecution().executedPlan().toString().count("SortAggregate(")


def test_streamed_counts_take_all_waiting_files_at_once(spark, tables):
    wh = Warehouse(spark, new_workspace(spark, "health"), seed_dir=tables)
    assert sum(r.payloads for r in streams.stream_health(spark, tables, warehouse=wh).collect()) == 4
    assert wh.version("feed_health") == 1


def test_streamed_latest_readings_take_all_waiting_files_at_once(spark, tables):
    wh = Warehouse(spark, new_workspace(spark, "latest"), seed_dir=tables)
    assert [(r.last_date.day, r.temp_max) for r in streams.stream_latest(spark, tables, warehouse=wh).collect()] == [(3, 7.5)]
    assert wh.version("latest_report") == 1


def test_streamed_ingest_writes_only_changed_days(spark, tables):
    wh = Warehouse(spark, new_workspace(spark, "ingest"), seed_dir=tables)
    assert by_day(streams.stream_ingest(spark, tables, warehouse=wh)) == LATEST
    assert wh.newest_part("raw_daily_applied").count() == 3


def test_revisions_fold_reports_without_sorting_them(spark, tables):
    found = {r.date.day: tuple(r)[2:] for r in feed.revisions(spark, tables).collect()}
    assert found == {1: (2, 3.0, 1.0, 2, True), 2: (3, 4.0, 5.0, 3, True), 3: (2, None, 7.5, 2, True)}
    assert sorted_aggregates(feed.revisions(spark, tables)) <= 2  # only those that drop redelivered copies


def test_value_history_sorts_reports_once(spark, tables):
    log, stored = (spark.read.schema(schemas.TABLES[t]).parquet(f"{tables}/{t}.parquet") for t in ("fetch_log", "raw_daily"))
    versions = value_versions(stored, payloads.flatten(log, dedupe=False))
    assert sorted((r.date.day, r.temp_max, r.reports) for r in versions.where("month(date) = 5 AND date < '2025-05-03'").collect()) == [
        (1, 1.0, 1), (2, 2.0, 1), (2, 5.0, 1)]
    assert sorted_aggregates(versions) == 0


def test_estimated_locations_keep_one_sketch_per_day(spark, tables):
    found = feed.locations_per_fetch_day(spark, tables)
    assert sorted((r.fetch_day.day, r.locations, r.payloads) for r in found.collect()) == [(1, 1, 3), (2, 1, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "approx_count_distinct" in line and "payload_id" in line.split("functions=")[0]]


def test_replay_keeps_one_row_per_day_in_memory(spark, tables):
    assert by_day(ingest.replay_log(spark, tables)) == LATEST


@pytest.mark.parametrize("report", [
    ingest._replayed,
    ingest.replayed_quantiles,
    ingest.replayed_forecast_error,
    actuals.location_hot_spells,
    ingest.replayed_mart,
    ingest.replayed_monthly_report,
    ingest.replayed_rolling_backtest,
])
def test_reports_on_the_replayed_log_do_not_sort_all_responses(spark, tables, report):
    spark.createDataFrame([], schemas.FORECAST_DAILY).write.parquet(f"{tables}/forecast_daily.parquet")
    plan = report(spark, tables)._jdf.queryExecution().executedPlan().toString()
    # The latest report is kept in a hash table; before, a sort came first.
    assert any(" HashAggregate(" in line and "max_by(temp_max" in line for line in plan.splitlines())
