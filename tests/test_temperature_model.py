"""The trained temperature model: better than the rolling mean on days it has not seen, and blind to the future."""

import datetime as dt

from pyspark.sql import functions as F

from dailyseries.operators import temperature_model as M
from dailyseries.plans import temperature_model
from dailyseries.store import Warehouse, new_workspace

UNTIL = dt.date(2025, 7, 31)


def test_beats_the_rolling_mean_on_unseen_days(spark, data_root):
    wh = Warehouse(spark, new_workspace(spark, "test"), seed_dir=f"{data_root}/sf0.001")
    forecasts = temperature_model.trained_forecasts(spark, "", warehouse=wh)
    assert forecasts.where("predicted_temp_max IS NULL OR isnan(predicted_temp_max)").isEmpty()
    assert forecasts.agg(F.min("origin_date")).first()[0] > UNTIL
    errors = wh.read("model_errors").agg(F.sum(F.col("model_error") * F.col("n_pairs")),
                                         F.sum(F.col("rolling_mean_error") * F.col("n_pairs"))).first()
    assert errors[0] <= 0.95 * errors[1]


def test_later_values_change_no_forecast(spark):
    # Made-up series: a zigzag with gaps, a new location without any value, and one last day that differs.
    def forecasts(last):
        days = [("A", UNTIL + dt.timedelta(i), None if i % 9 == 0 else 20.0 + i % 4) for i in range(-40, 5)]
        rows = days + [("A", UNTIL + dt.timedelta(5), last), ("New", UNTIL + dt.timedelta(2), None)]
        origins = M.forecast_origins(spark.createDataFrame(rows, "location_name string, date date, temp_max double"))
        later = M.predict(M.train(origins, UNTIL), origins.where(F.col("origin_date") > F.lit(UNTIL)))
        return {(r.location_name, r.origin_date, r.days_ahead): r.predicted_temp_max for r in later.collect()
                if r.origin_date < UNTIL + dt.timedelta(5)}
    low, high = forecasts(-50.0), forecasts(90.0)
    assert len(low) == 5 * 7 and None not in low.values()
    assert all(abs(low[key] - high[key]) < 1e-9 for key in low)
