"""Forecast rules on hand-made series: window, last seven values, cold starts, horizon."""

import datetime as dt

import pytest

from dailyseries import schemas
from dailyseries.operators import forecast as FC

D = dt.date


def raw_rows(spark, rows):
    full = [(loc, None, None, d, v, None, None, None, dt.datetime(2024, 1, 1)) for loc, d, v in rows]
    return spark.createDataFrame(full, schemas.RAW_DAILY)


@pytest.fixture
def series(spark):
    rows = [("full", D(2023, 12, 31), 100.0)] + [("full", D(2024, 1, i), float(i)) for i in range(1, 10)]
    rows += [("short", D(2024, 1, 2), 10.0), ("short", D(2024, 1, 5), 20.0)]
    rows += [("holes", D(2024, 1, i), float(i)) for i in range(1, 9)] + [("holes", D(2024, 1, 9), None)]
    rows += [("allnull", D(2024, 1, 3), None), ("allnull", D(2024, 1, 4), None)]
    rows += [("future", D(2024, 1, 12), 4.0), ("unlisted", D(2024, 1, 5), 1.0)]
    reg = spark.createDataFrame([(n,) for n in ["full", "short", "holes", "allnull", "empty", "future"]],
                                "location_name string")
    return raw_rows(spark, rows), reg


def test_rolling_mean_rules(series):
    raw, reg = series
    out = FC.rolling_mean_forecast(raw, reg, as_of=D(2024, 1, 10), history_days=9, horizon_days=2)
    got = {(r.location_name, r.forecast_date): (r.predicted_temp_max, r.train_start_date, r.train_end_date)
           for r in out.collect()}
    want = {
        "full": (6.0, D(2024, 1, 1), D(2024, 1, 9), D(2024, 1, 10)),
        "short": (15.0, D(2024, 1, 2), D(2024, 1, 5), D(2024, 1, 6)),
        "holes": (5.0, D(2024, 1, 1), D(2024, 1, 9), D(2024, 1, 10)),
        "allnull": (0.0, D(2024, 1, 3), D(2024, 1, 4), D(2024, 1, 5)),
        "empty": (0.0, None, None, D(2024, 1, 10)),
        "future": (4.0, D(2024, 1, 12), D(2024, 1, 12), D(2024, 1, 13)),
    }
    assert len(got) == 12
    for loc, (pred, lo, hi, first) in want.items():
        for k in range(2):
            assert got[(loc, first + dt.timedelta(days=k))] == (pred, lo, hi)
    assert not any(loc == "unlisted" for loc, _ in got)


@pytest.mark.parametrize("horizon", [0, -1])
def test_no_rows_without_horizon(series, horizon):
    raw, reg = series
    out = FC.rolling_mean_forecast(raw, reg, as_of=D(2024, 1, 10), history_days=9, horizon_days=horizon)
    assert out.count() == 0


def test_metric_name_is_checked(series):
    raw, _ = series
    assert FC.resolve_metric(raw, " Temp_Mean") == "temp_mean"
    with pytest.raises(ValueError):
        FC.resolve_metric(raw, "humidity")
    with pytest.raises(ValueError):
        FC.resolve_metric(raw, "location_name")
