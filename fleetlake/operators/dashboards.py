"""Dashboard aggregations over silver readings and gold metrics.

To restrict the date range, pass a :meth:`~fleetlake.sources.tables.Table.scan` of those dates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.registry import attach_profile


def device_summary(readings: DataFrame, *periods: Column) -> DataFrame:
    """Compute mean heart rate and total steps, grouped by device and any ``periods``."""
    return readings.groupBy("device_id", *periods).agg(
        F.avg("heart_rate").alias("hr_avg"), F.sum("steps").alias("steps")
    )


def device_week_summary(readings: DataFrame, end_date: date) -> DataFrame:
    """Compute :func:`device_summary` for seven-day periods aligned to end on ``end_date``."""
    days_left = F.pmod(F.datediff(F.lit(end_date), "event_date"), 7)
    return device_summary(
        readings, F.date_add("event_date", days_left - 6).alias("week_start")
    )


def device_month_summary(readings: DataFrame) -> DataFrame:
    """Aggregate heart rate, steps and reading count per device and calendar month."""
    return readings.groupBy(
        "device_id", F.trunc("event_date", "month").alias("month_start")
    ).agg(
        F.avg("heart_rate").alias("hr_avg"),
        F.max("heart_rate").alias("hr_max"),
        F.sum("steps").alias("steps"),
        F.count("*").alias("readings"),
    )


def device_daily_trend(readings: DataFrame, device_id: str) -> DataFrame:
    """Compute one device's daily mean heart rate. The filter is pushed down for file skipping."""
    return (
        readings.filter(F.col("device_id") == device_id)
        .groupBy(F.col("event_date").alias("metric_date"))
        .agg(F.avg("heart_rate").alias("hr_avg"))
    )


def monthly_row_counts(tiered_readings: DataFrame) -> DataFrame:
    """Count rows and days per ``tier`` and calendar month without reading any data columns."""
    daily_counts = tiered_readings.groupBy("tier", "event_date").count()
    return daily_counts.groupBy(
        "tier", F.trunc("event_date", "month").alias("month_start")
    ).agg(F.sum("count").alias("row_count"), F.count("*").alias("day_count"))


def _mean_activity() -> list[Column]:
    return [
        F.avg("steps").alias("steps_avg"),
        F.avg("sleep_minutes").alias("sleep_avg"),
    ]


def city_daily(user_days: DataFrame, users: DataFrame) -> DataFrame:
    """Compute mean steps and sleep per city and day, weighting users equally."""
    return (
        attach_profile(user_days, users)
        .groupBy("city", "metric_date")
        .agg(*_mean_activity())
    )


def daily_activity_trend(user_days: DataFrame) -> DataFrame:
    """Compute the user count and mean steps and sleep per day."""
    return user_days.groupBy("metric_date").agg(
        F.count("*").alias("user_count"), *_mean_activity()
    )


def heart_rate_by_age_band(user_days: DataFrame, users: DataFrame) -> DataFrame:
    """Compute mean daily heart rate per age band, weighting user-days equally."""
    return (
        attach_profile(user_days, users)
        .groupBy("age_band")
        .agg(F.count("*").alias("user_days"), F.avg("hr_avg").alias("hr_avg"))
    )


def health_by_model_firmware(device_health: DataFrame) -> DataFrame:
    """Compute mean completeness and battery level per model and firmware.

    Days with no readings are included.
    """
    return device_health.groupBy("model", "firmware").agg(
        F.count("*").alias("device_days"),
        F.avg("completeness").alias("completeness_avg"),
        F.avg("battery_avg").alias("battery_avg"),
    )
