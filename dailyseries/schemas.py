"""Typed schemas of the tables and of the API payload.

Parquet does not enforce NOT NULL, so the operators check keys themselves
(see ``operators.quality.key_violations``).
"""

from pyspark.sql import types as T

SITE_REGISTRY = T.StructType([
    T.StructField("location_name", T.StringType()),
    T.StructField("lat", T.StringType()),
    T.StructField("lon", T.StringType()),
    T.StructField("added_on", T.DateType()),
])

FETCH_LOG = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

RAW_DAILY = T.StructType([
    T.StructField("location_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("date", T.DateType()),
    T.StructField("temp_max", T.DoubleType()),
    T.StructField("temp_min", T.DoubleType()),
    T.StructField("temp_mean", T.DoubleType()),
    T.StructField("precip_mm", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

FORECAST_DAILY = T.StructType([
    T.StructField("location_name", T.StringType()),
    T.StructField("forecast_date", T.DateType()),
    T.StructField("predicted_temp_max", T.DoubleType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("train_start_date", T.DateType()),
    T.StructField("train_end_date", T.DateType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

FORECAST_HISTORY = T.StructType(FORECAST_DAILY.fields + [
    T.StructField("scd_id", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()),
])

RUN_SETTINGS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("history_days", T.IntegerType()),
    T.StructField("horizon_days", T.IntegerType()),
    T.StructField("target_metric", T.StringType()),
    T.StructField("base_url", T.StringType()),
])

FINAL_DAILY = T.StructType([
    T.StructField("location_name", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("temp_max", T.DoubleType()),
    T.StructField("temp_min", T.DoubleType()),
    T.StructField("temp_mean", T.DoubleType()),
    T.StructField("is_forecast", T.BooleanType()),
    T.StructField("model_name", T.StringType()),
])

STAGING_FINAL = T.StructType([
    T.StructField("location_name", T.StringType()),
    T.StructField("observation_date", T.DateType()),
    T.StructField("temp_max", T.DoubleType()),
    T.StructField("temp_min", T.DoubleType()),
    T.StructField("temp_mean", T.DoubleType()),
    T.StructField("is_forecast", T.BooleanType()),
    T.StructField("model_name", T.StringType()),
])

MART_DAILY = T.StructType(STAGING_FINAL.fields + [
    T.StructField("temp_max_7d_moving_avg", T.DoubleType()),
    T.StructField("temp_max_pct_change_vs_prior_day", T.DoubleType()),
])

# Failing rows per check, one set of rows for every run of the checks.
QUALITY_RESULTS = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("failing_rows", T.LongType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("checked_at", T.TimestampType()),
])

# The four daily metrics requested from the API, in request order.
API_METRICS = ["temperature_2m_max", "temperature_2m_min", "temperature_2m_mean", "precipitation_sum"]

# Where each API metric lands in the raw table.
METRIC_COLUMNS = {
    "temperature_2m_max": "temp_max",
    "temperature_2m_min": "temp_min",
    "temperature_2m_mean": "temp_mean",
    "precipitation_sum": "precip_mm",
}

# The response body fields that are read; every other envelope key is ignored.
# Dates stay strings so that a malformed date can be reported, not silently dropped.
PAYLOAD = T.StructType([
    T.StructField("daily", T.StructType(
        [T.StructField("time", T.ArrayType(T.StringType()))]
        + [T.StructField(m, T.ArrayType(T.DoubleType())) for m in API_METRICS]
    )),
])

# Model label of the rolling-mean forecast; kept whatever the metric or the number of values.
MODEL_NAME = "rolling_mean_7"

TABLES = {
    "site_registry": SITE_REGISTRY,
    "fetch_log": FETCH_LOG,
    "raw_daily": RAW_DAILY,
    "forecast_daily": FORECAST_DAILY,
    "forecast_history": FORECAST_HISTORY,
    "final_daily": FINAL_DAILY,
    "mart_daily": MART_DAILY,
    "quality_results": QUALITY_RESULTS,
    "run_settings": RUN_SETTINGS,
}

# What an upsert replaces: all stored rows that agree with a written row in these columns.
KEYS = {
    "raw_daily": ["location_name", "date"],
    "forecast_daily": ["location_name", "forecast_date"],
    "forecast_history": ["location_name", "forecast_date"],
    "mart_daily": ["location_name", "is_forecast", "observation_date"],
    "raw_daily_applied": ["location_name", "date"],
    "latest_report": ["location_name", "date"],
    "feed_health": ["window_start", "status"],
}
