"""Validation and flattening of API responses, on made-up response bodies."""

import datetime as dt
import json

from dailyseries import schemas
from dailyseries.sources import payloads as PL
from dailyseries.sources.registry import parse_registry

URL = ("https://h.test/v1/forecast?latitude=1.5&longitude=-2.25&start_date=2024-01-01&end_date=2024-01-02"
       "&daily=temperature_2m_max,temperature_2m_min,temperature_2m_mean,precipitation_sum&timezone=UTC")
AT = dt.datetime(2024, 1, 2, 6)


def body(time, **arrays):
    full = {m: arrays.get(m, [1.0] * len(time)) for m in schemas.API_METRICS}
    full = {k: v for k, v in full.items() if v is not None}
    return json.dumps({"latitude": 9.0, "daily": {"time": time, **full}})


def log(spark, bodies, status=200):
    # Response bodies made up for the test.
    rows = [(i, "x", URL, AT, AT, status if not isinstance(b, tuple) else b[0], b if not isinstance(b, tuple) else b[1])
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.FETCH_LOG)


def test_reasons(spark):
    bodies = [
        body(["2024-01-01", "2024-01-02"]),
        body(["2024-01-01", "2024-01-02"], temperature_2m_max=[1.0, None]),
        "{}",
        json.dumps({"daily": {"temperature_2m_max": [1.0]}}),
        body(["2024-01-01", "2024-01-02"], temperature_2m_max=[1.0, 2.0, 3.0]),
        body(["2024-01-01"], temperature_2m_min=None),
        body(["2024-01-01", "2024-01-02"], temperature_2m_min=None),
        body(["2024-01-01", "2024-01-02"], temperature_2m_min=[1.0]),
        body(["2024/01/01"]),
        body(["2024-01-32"]),
        body(["2024-01-01"])[:-5],
        (500, '{"error":true}'),
    ]
    got = [r.reason for r in PL.classify(log(spark, bodies)).orderBy("payload_id").collect()]
    assert got == [None, None, None, None, None, None, "missing_metric", "short_array", "bad_date", "bad_date",
                   "bad_json", "http_error"]


def test_flatten(spark):
    bodies = [body(["2024-01-01", "2024-01-02"], temperature_2m_max=[1.0, None, 7.0]), "{}",
              body(["2024-01-01"], temperature_2m_min=None)]
    rows = PL.flatten(log(spark, bodies + bodies)).orderBy("payload_id", "pos").collect()
    assert [(r.payload_id, r.pos, r.date, r.temp_max, r.temp_min) for r in rows] == [
        (0, 0, dt.date(2024, 1, 1), 1.0, 1.0), (0, 1, dt.date(2024, 1, 2), None, 1.0),
        (2, 0, dt.date(2024, 1, 1), 1.0, None), (3, 0, dt.date(2024, 1, 1), 1.0, 1.0),
        (3, 1, dt.date(2024, 1, 2), None, 1.0), (5, 0, dt.date(2024, 1, 1), 1.0, None)]
    assert {(r.latitude, r.longitude) for r in rows} == {(1.5, -2.25)}


def test_registry(spark):
    reg = spark.createDataFrame(
        [("a", " 1.5 ", "2e1", None), ("a", "1.5", "20", None), ("b", "n/a", "3", None),
         ("c", "91", "0", None), ("d", "", None, None)], schemas.SITE_REGISTRY)
    got = {r.location_name: (r.latitude, r.longitude, r.valid) for r in parse_registry(reg).collect()}
    assert got == {"a": (1.5, 20.0, True), "b": (None, 3.0, False), "c": (None, 0.0, False),
                   "d": (None, None, False)}
    bad = spark.createDataFrame([("a", "1", "2", None), ("a", "1", "3", None)], schemas.SITE_REGISTRY)
    import pytest
    with pytest.raises(Exception):
        parse_registry(bad).collect()
