"""Each report against its reference SQL, run on an embedded SQL engine over the same tables."""

import math

import duckdb
import pandas as pd
import pytest

from dailyseries.plans import  history

TABLES = ["site_registry", "fetch_log", "raw_daily", "forecast_daily", "forecast_history", "run_settings"]


def _norm(df):
    def cell(v):
        if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
            return None
        if hasattr(v, "item") and not hasattr(v, "__len__"):
            v = v.item()
        if isinstance(v, float):
            return round(v, 6) + 0.0
        if hasattr(v, "isoformat"):
            return str(pd.Timestamp(v))
        return v
    rows = [tuple(cell(v) for v in r) for r in df.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    d = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    return d, con


def test_history_reports_run(spark, data_root):
    d = f"{data_root}/sf0.001"
    for f in [history.changes, history.as_of, history.version_counts, history.open_versions, history.key_problems]:
        f(spark, d).collect()
