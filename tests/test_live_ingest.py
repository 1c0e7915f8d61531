"""The live ingest against stand-in services that are made up for the tests."""

import datetime as dt
import json

import pytest

from dailyseries import schemas
from dailyseries.plans import ingest
from dailyseries.sources import payloads
from dailyseries.store import Warehouse, new_workspace

RUN = dt.datetime(2025, 4, 1, 7)
OLD = dt.datetime(2025, 3, 1)


def service(broken=""):
    def answer(url, timeout):
        if "latitude=2.0" in url and broken:
            return (503, "busy") if broken == "status" else (200, '{"daily": {"time": ["2025/04/01"]}}')
        days = ["2025-03-31", "2025-04-01"] if broken != "key" else ["2025-04-01"] * 2
        metrics = {m: [1.5, None] for m in schemas.API_METRICS}
        return 200, json.dumps({"daily": {"time": days, **metrics}})
    return answer


@pytest.fixture
def warehouse(spark):
    wh = Warehouse(spark, new_workspace(spark, "test-live"))
    listed = [("A", "1.0", "5"), ("B", "2.0", "6"), ("A", "1.0", "5"), ("Nowhere", "n/a", "1")]
    wh.replace("site_registry", spark.createDataFrame([(*r, dt.date(2025, 1, 1)) for r in listed], schemas.SITE_REGISTRY))
    rows = [("A", dt.date(2025, 3, 31)), ("A", dt.date(2025, 3, 1)), ("Gone", dt.date(2025, 3, 31))]
    wh.replace("raw_daily", spark.createDataFrame([(n, 0.0, 0.0, d, 9.0, 9.0, 9.0, 9.0, OLD) for n, d in rows], schemas.RAW_DAILY))
    return wh


def raw(wh):
    return {(r.location_name, str(r.date)): (r.latitude, r.temp_max, r.ingested_at) for r in wh.read("raw_daily").collect()}


def test_every_listed_location_is_fetched_logged_and_loaded(warehouse):
    for run in range(2):  # a second run replaces what the first one loaded
        loaded, _ = ingest.live_ingest_job(warehouse, RUN, base_url="api.test/", history_days=1, transport=service())
        assert loaded
        assert raw(warehouse) == {
            ("A", "2025-03-31"): (1.0, 1.5, RUN), ("A", "2025-04-01"): (1.0, None, RUN), ("B", "2025-03-31"): (2.0, 1.5, RUN),
            ("B", "2025-04-01"): (2.0, None, RUN), ("A", "2025-03-01"): (0.0, 9.0, OLD), ("Gone", "2025-03-31"): (0.0, 9.0, OLD)}
        log = warehouse.read("fetch_log").collect()
        assert len(log) == len({r.payload_id for r in log}) == 2 * (run + 1)
        assert all("start_date=2025-03-31&end_date=2025-04-01" in r.request_url for r in log)


@pytest.mark.parametrize("broken", ["status", "body", "key"])
def test_one_bad_response_is_logged_and_leaves_the_raw_table_unchanged(warehouse, broken):
    before = raw(warehouse)
    loaded, _ = ingest.live_ingest_job(warehouse, RUN, base_url="api.test", history_days=1, transport=service(broken))
    assert not loaded and raw(warehouse) == before and warehouse.version("raw_daily") == 1
    assert warehouse.read("fetch_log").count() == 2


def test_an_empty_registry_changes_nothing(spark, warehouse):
    warehouse.replace("site_registry", spark.createDataFrame([], schemas.SITE_REGISTRY))
    loaded, current = ingest.live_ingest_job(warehouse, RUN, base_url="api.test", transport=service())
    assert not loaded and current.count() == 3 and warehouse.version("fetch_log") == 0


def test_steps_after_staging_do_not_read_response_bodies(warehouse):
    ingest.live_ingest_job(warehouse, RUN, base_url="api.test", history_days=1, transport=service())
    staged = ingest.stage_batch(warehouse, warehouse.newest_part("fetch_log"))
    assert "reason" in staged.columns and "body" not in staged._jdf.queryExecution().toString()


def test_latest_response_of_the_day_is_chosen_once(spark):
    at = lambda h: dt.datetime(2025, 4, 1, h)
    rows = [(1, "A", at(5), "x"), (2, "A", at(6), "y"), (2, "A", at(6), "y"), (3, "A", dt.datetime(2025, 4, 2), "z"), (4, "B", at(0), None)]
    log = spark.createDataFrame(rows, "payload_id long, location_name string, fetched_at timestamp_ntz, body string")
    assert sorted(r.payload_id for r in payloads.latest_of_day(log, dt.date(2025, 4, 1)).collect()) == [2, 4]
