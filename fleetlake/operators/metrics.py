"""Gold metrics: user activity and device health per UTC day.

Readings are aggregated to one row per device and day before any join, so high-volume devices do not
skew the shuffle. ``devices`` is the registry that maps devices to their owners.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.numbers import zero_if_null
from fleetlake.functions.records import null_safe_equal
from fleetlake.functions.times import date_sequence
from fleetlake.operators.registry import attach_owner

READINGS_PER_DAY = 288

USER_DAY_KEY = ("user_id", "metric_date")
USER_METRIC_COLUMNS = (
    "steps",
    "hr_avg",
    "hr_min",
    "hr_max",
    "sleep_minutes",
    "devices_reporting",
)

_DEVICE_DAY_KEY = ["device_id", "metric_date"]


def aggregate_daily_device_activity(readings: DataFrame) -> DataFrame:
    """Aggregate steps and heart rate per device and day."""
    return readings.groupBy("device_id", F.col("event_date").alias("metric_date")).agg(
        F.sum("steps").alias("steps"),
        F.sum("heart_rate").alias("hr_sum"),
        F.count("heart_rate").alias("hr_count"),
        F.min("heart_rate").alias("hr_min"),
        F.max("heart_rate").alias("hr_max"),
    )


def aggregate_daily_device_sleep(sessions: DataFrame) -> DataFrame:
    """Sum sleep minutes per device and day, attributing each session entirely to its start date."""
    return (
        sessions.filter("kind = 'sleep'")
        .groupBy("device_id", F.col("start_date").alias("metric_date"))
        .agg(F.sum("duration_min").alias("sleep_minutes"))
    )


def aggregate_daily_user_activity(
    readings: DataFrame, sessions: DataFrame, devices: DataFrame
) -> DataFrame:
    """Aggregate metrics for each user-day with readings; sleep is null if none was recorded.

    Devices worn by the same user record the same activity, so steps and sleep use the maximum
    per-device sum to avoid double counting. Heart rate is pooled over all readings.
    """
    activity = aggregate_daily_device_activity(readings)
    sleep = aggregate_daily_device_sleep(sessions)
    return (
        attach_owner(activity.join(sleep, _DEVICE_DAY_KEY, "left"), devices)
        .groupBy(*USER_DAY_KEY)
        .agg(
            F.max("steps").alias("steps"),
            F.round(F.try_divide(F.sum("hr_sum"), F.sum("hr_count")), 1).alias(
                "hr_avg"
            ),
            F.min("hr_min").alias("hr_min"),
            F.max("hr_max").alias("hr_max"),
            F.max("sleep_minutes").alias("sleep_minutes"),
            F.count("*").alias("devices_reporting"),
        )
    )


def user_daily_metrics(
    readings: DataFrame, sessions: DataFrame, devices: DataFrame
) -> DataFrame:
    """Return :func:`aggregate_daily_user_activity` for publishing, with missing sleep set to 0."""
    activity = aggregate_daily_user_activity(readings, sessions, devices)
    return activity.withColumn("sleep_minutes", zero_if_null("sleep_minutes"))


def find_restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return user-days inserted or updated from ``before`` to ``after``, with old and new values."""
    output_metrics = ("steps", "hr_avg", "sleep_minutes")
    joined = after.alias("new").join(
        before.alias("old"), null_safe_equal("new", "old", USER_DAY_KEY), "left"
    )
    change_type = F.when(F.isnull("old.metric_date"), "inserted").otherwise("updated")
    return joined.filter(~null_safe_equal("new", "old", USER_METRIC_COLUMNS)).select(
        *(f"new.{name}" for name in USER_DAY_KEY),
        change_type.alias("change"),
        *(F.col(f"old.{name}").alias(f"old_{name}") for name in output_metrics),
        *(f"new.{name}" for name in output_metrics),
    )


def aggregate_daily_device_stats(readings: DataFrame) -> DataFrame:
    """Aggregate reading count, battery level and last reading time per device and day."""
    return readings.groupBy("device_id", F.col("event_date").alias("metric_date")).agg(
        F.count("*").alias("readings_count"),
        F.round(F.avg("battery"), 1).alias("battery_avg"),
        F.min("battery").alias("battery_min"),
        F.max("ts").alias("last_reading_at"),
    )


def _get_monitored_devices(devices: DataFrame, reported: DataFrame) -> DataFrame:
    """Return activated devices with ``watched_from``, the later of activation and data start."""
    first_day = reported.agg(F.min("event_date")).scalar()
    activated = devices.withColumn("first_day", first_day).dropna(
        subset=["activated_on", "first_day"]
    )
    return activated.withColumn("watched_from", F.greatest("activated_on", "first_day"))


def build_device_day_spine(
    devices: DataFrame, reported: DataFrame, last_day: date
) -> DataFrame:
    """Build a date spine with one row per device and expected reporting day through ``last_day``.

    The spine starts at the earliest ``event_date`` in ``reported``. Each device's date range is
    exploded directly, which avoids a join with a calendar table.
    """
    days = date_sequence(F.col("watched_from"), F.lit(last_day))
    return _get_monitored_devices(devices, reported).select(
        "device_id",
        F.explode(days).alias("metric_date"),
        "user_id",
        "model",
        "firmware",
    )


def device_health(stats: DataFrame, devices: DataFrame, last_day: date) -> DataFrame:
    """Extend :func:`aggregate_daily_device_stats` to all expected days, even with no readings."""
    reported = stats.selectExpr("metric_date AS event_date")
    return compute_device_health(
        build_device_day_spine(devices, reported, last_day), stats
    )


def compute_device_health(spine: DataFrame, stats: DataFrame) -> DataFrame:
    """Add statistics, completeness and a ``has_signal`` flag to each device-day in ``spine``."""
    count = zero_if_null("readings_count")
    return spine.join(stats, _DEVICE_DAY_KEY, "left").select(
        *spine.columns,
        count.alias("readings_count"),
        F.round(count / READINGS_PER_DAY, 3).alias("completeness"),
        "battery_avg",
        "battery_min",
        "last_reading_at",
        (count > 0).alias("has_signal"),
    )


def find_missing_device_days(
    reported: DataFrame, devices: DataFrame, last_day: date
) -> DataFrame:
    """Return expected device-days missing from ``reported``, which has one row per device-day."""
    reported_keys = reported.select(
        "device_id", F.col("event_date").alias("metric_date")
    )
    return build_device_day_spine(devices, reported, last_day).join(
        reported_keys, _DEVICE_DAY_KEY, "left_anti"
    )


def find_outage_spans(
    reported: DataFrame, devices: DataFrame, last_day: date
) -> DataFrame:
    """Return each device's spans of consecutive days missing from ``reported``.

    Spans are the gaps between reporting days, so missing days are never enumerated. A sentinel
    row on the day after ``last_day`` closes any ongoing outage.
    """
    end_date = F.lit(last_day)
    sentinels = devices.select("device_id", F.date_add(end_date, 1).alias("event_date"))
    reported_days = reported.select("device_id", "event_date").filter(
        F.col("event_date") <= end_date
    )
    monitored = _get_monitored_devices(devices, reported).select(
        "device_id", "watched_from"
    )
    previous_date = F.lag("event_date").over(
        Window.partitionBy("device_id").orderBy("event_date")
    )
    gaps = (
        reported_days.unionByName(sentinels)
        .join(monitored, "device_id")
        .select(
            "device_id",
            F.greatest(F.date_add(previous_date, 1), "watched_from").alias("first_day"),
            F.date_sub("event_date", 1).alias("last_day"),
        )
    )
    return gaps.filter("first_day <= last_day").withColumns(
        {
            "day_count": _day_count("first_day", "last_day"),
            "ongoing": F.col("last_day") == end_date,
        }
    )


def _day_count(start_column: str, end_column: str) -> Column:
    return F.datediff(end_column, start_column) + 1
