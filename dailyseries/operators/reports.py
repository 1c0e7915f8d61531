"""Reports over clean daily actuals: one row per location and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def monthly_report(actuals: DataFrame) -> DataFrame:
    """Averages, extremes with their first day, rainfall and reported days per location and month."""
    first_day_of = lambda metric, sign: F.min(F.when(
        F.col(metric).isNotNull(), F.struct((sign * F.col(metric)).alias("value"), "date")))["date"]
    month = F.trunc("date", "month").alias("month")
    days = F.count(F.lit(1)).cast("int")
    return actuals.groupBy("location_name", month).agg(
        days.alias("days_reported"),
        F.avg("temp_mean").alias("mean_temp"),
        F.max("temp_max").alias("highest_temp_max"),
        first_day_of("temp_max", -1).alias("hottest_date"),
        F.min("temp_min").alias("lowest_temp_min"),
        first_day_of("temp_min", 1).alias("coldest_date"),
        F.sum("precip_mm").alias("total_precip_mm"),
    ).select(
        "location_name", "month", "days_reported",
        (F.day(F.last_day("month")) - F.col("days_reported")).alias("days_missing"),
        "mean_temp", "highest_temp_max", "hottest_date", "lowest_temp_min", "coldest_date", "total_precip_mm")


def rolling_backtest(actuals: DataFrame, *, history_days: int = 60, horizon_days: int = 7, n: int = 7) -> DataFrame:
    """Error of the rolling-mean forecast by days ahead, with every stored day of a location as origin.

    The values behind each prediction and the days it is scored on are frames
    over one sort of the series, so no join is needed.
    """
    series = Window.partitionBy("location_name").orderBy(F.unix_date("date"))
    value = F.col("temp_max")
    past = F.collect_list(value).over(series.rangeBetween(-history_days, 0))
    ahead = F.collect_list(F.when(value.isNotNull(), F.struct("date", "temp_max"))).over(series.rangeBetween(1, horizon_days))
    used = F.slice("past", F.greatest(F.size("past") - n + 1, F.lit(1)), F.lit(n))
    total = F.aggregate(used, F.lit(0.0), lambda a, x: a + x)
    error = F.col("prediction") - F.col("scored.temp_max")
    return (
        actuals.select("location_name", "date", past.alias("past"), ahead.alias("ahead"))
        .select("location_name", "date", F.explode("ahead").alias("scored"),
                F.when(F.size("past") > 0, total / F.size(used)).otherwise(0.0).alias("prediction"))
        .select("location_name", F.date_diff("scored.date", "date").alias("days_ahead"), error.alias("error"))
        .groupBy("location_name", "days_ahead")
        .agg(F.count(F.lit(1)).alias("n_pairs"), F.avg(F.abs("error")).alias("mae"), F.avg("error").alias("bias"),
             F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"))
    )


def hot_spells(actuals: DataFrame, *, share: int = 90, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` dates in a row that were unusually hot for their location.

    A day is hot when its ``temp_max`` lies above the location's threshold: the smallest of its values that at least
    ``share`` percent of them do not exceed.  Ranks are compared as whole numbers, so ties and small series are exact.
    A missing day or a NULL ends a spell.  All windows share the shuffle by location.
    """
    location = Window.partitionBy("location_name")
    not_above = F.count("temp_max").over(location.orderBy("temp_max").rangeBetween(Window.unboundedPreceding, 0))
    known = actuals.where("temp_max IS NOT NULL").select(
        "location_name", "date", "temp_max", (100 * not_above >= share * F.count("temp_max").over(location)).alias("high"))
    hot = known.withColumn("threshold", F.min(F.when(F.col("high"), F.col("temp_max"))).over(location)
                           ).where("temp_max > threshold")
    spell = F.date_sub("date", F.row_number().over(location.orderBy("date")))
    return hot.withColumn("spell", spell).groupBy("location_name", "spell").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).cast("int").alias("days"),
        F.first("threshold").alias("threshold"), F.max("temp_max").alias("peak_temp_max"),
        F.min(F.struct(-F.col("temp_max"), "date"))["date"].alias("peak_date"),
    ).where(F.col("days") >= min_days).drop("spell")
