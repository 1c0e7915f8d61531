"""Mart windows and checks on one hand-made location."""

import datetime as dt

from dailyseries import schemas
from dailyseries.operators import mart as M
from dailyseries.operators import quality as Q

D = dt.date


def test_mart_rules(spark):
    rows = [(D(2024, 1, 1), False, 10.0), (D(2024, 1, 2), False, 25.0), (D(2024, 1, 3), False, 0.0),
            (D(2024, 1, 4), False, -10.0), (D(2024, 1, 5), False, -5.0), (D(2024, 1, 6), False, None),
            (D(2024, 1, 9), False, 2.0), (D(2024, 1, 10), False, 8.0), (D(2024, 1, 10), True, 7.0),
            (D(2024, 1, 11), True, 7.0)]
    stg = spark.createDataFrame([("x", d, v, None, None, f, None) for d, f, v in rows], schemas.STAGING_FINAL)
    mart = M.daily_mart(stg)
    got = {(r.observation_date, r.is_forecast): (r.temp_max_7d_moving_avg, r.temp_max_pct_change_vs_prior_day)
           for r in mart.collect()}
    r6 = lambda v: None if v is None else round(v, 6)
    want = {
        (D(2024, 1, 1), False): (10.0, None), (D(2024, 1, 2), False): (17.5, 150.0),
        (D(2024, 1, 3), False): (11.666667, -100.0), (D(2024, 1, 4), False): (6.25, None),
        (D(2024, 1, 5), False): (4.0, -50.0), (D(2024, 1, 6), False): (4.0, None),
        (D(2024, 1, 9), False): (3.666667, None), (D(2024, 1, 10), False): (3.333333, 300.0),
        (D(2024, 1, 10), True): (7.0, None), (D(2024, 1, 11), True): (7.0, 0.0),
    }
    assert {k: (r6(a), r6(b)) for k, (a, b) in got.items()} == want
    gate = {r.check_name: r.failing_rows for r in Q.quality_gate(mart).collect()}
    assert gate == {"not_null_location_name": 0, "not_null_observation_date": 0, "not_null_is_forecast": 0,
                    "not_null_temp_max": 1, "pct_change_within_150": 1}
    assert Q.check_pct_bounds(mart).count() == 1
    assert [r.check_name for r in Q.check_not_null(mart).collect()] == ["not_null_temp_max"]


def test_single_window_node(spark):
    stg = spark.createDataFrame([], schemas.STAGING_FINAL)
    plan = M.daily_mart(stg)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window [") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
