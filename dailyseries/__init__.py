"""Daily time-series analytics on Spark.

Turns weather-API responses into typed daily tables, loads them with
repeatable upserts, forecasts every series with a rolling mean, combines
actuals with forecasts, computes moving averages and day-over-day change,
checks data quality and keeps a type-2 history of forecasts.  Every step is a
DataFrame operator over all series at once.
"""

__all__ = ["schemas", "store"]
