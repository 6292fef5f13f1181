"""Dashboard views of the fleet's readings and metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetlake.days import ALL_DAYS, DayRange
from fleetlake.operators import dashboards
from fleetlake.operators.metrics import aggregate_daily_user_activity
from fleetlake.operators.sketches import compute_heart_rate_percentiles
from fleetlake.plans.archive import read_history
from fleetlake.queries.history import History

SAMPLE_DEVICE = "D00000001"
START_OF_HISTORY = date(2000, 1, 1)


def device_week_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean heart rate and steps per device and 7-day window, back from the latest batch."""
    history = History(spark, data_dir)
    return dashboards.device_week_summary(history.measures(), history.run_date)


def device_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample device's daily mean heart rate from the stored hot and cold tables."""
    history = History(spark, data_dir)
    days = DayRange(START_OF_HISTORY, max(START_OF_HISTORY, history.run_date))
    return dashboards.device_daily_trend(
        read_history(history.store_tiers(), days), SAMPLE_DEVICE
    )


def device_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize heart rate, steps and readings per device and month across both storage tiers."""
    lake = History(spark, data_dir).store_tiers()
    return dashboards.device_month_summary(read_history(lake, ALL_DAYS))


def city_daily_from_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean steps and sleep per city and day from user metrics; missing sleep counts as 0."""
    history = History(spark, data_dir)
    return dashboards.city_daily(history.user_metrics(), history.current("users"))


def city_daily_from_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean steps and sleep per city and day from silver; missing sleep stays null."""
    history = History(spark, data_dir)
    activity_df = aggregate_daily_user_activity(
        history.measures(), history.sessions(), history.current("devices")
    )
    return dashboards.city_daily(activity_df, history.current("users"))


def daily_activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean steps and sleep per day across all users."""
    return dashboards.daily_activity_trend(History(spark, data_dir).user_metrics())


def heart_rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean daily heart rate of users in each age band."""
    history = History(spark, data_dir)
    return dashboards.heart_rate_by_age_band(
        history.user_metrics(), history.current("users")
    )


def health_by_model_firmware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean completeness and battery level per device model and firmware."""
    return dashboards.health_by_model_firmware(History(spark, data_dir).device_health())


def approx_heart_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p05, p50 and p95 heart rates per age band and hour of day."""
    history = History(spark, data_dir)
    percentiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return compute_heart_rate_percentiles(
        history.measures(),
        history.current("devices"),
        history.current("users"),
        percentiles,
    )
