"""Daily user and device metrics, and per-session metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.times import hour_number
from fleetlake.operators import metrics, sessions
from fleetlake.queries.history import History
from fleetlake.sources.lake import DEVICE_HEALTH, USER_METRICS
from fleetlake.sources.tables import TableSpec


def _publish(history: History, spec: TableSpec, df: DataFrame) -> DataFrame:
    table = history.store(spec, df.withColumn("published_on", F.lit(history.run_date)))
    return table.read().select(*df.columns)


def user_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily steps, heart rate and sleep per user, as stored in the gold table."""
    history = History(spark, data_dir)
    return _publish(history, USER_METRICS, history.user_metrics())


def device_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily completeness, battery and signal per device, as stored in the gold table."""
    history = History(spark, data_dir)
    return _publish(history, DEVICE_HEALTH, history.device_health())


def no_signal_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a currently registered device has no on-time or late readings."""
    history = History(spark, data_dir)
    devices = history.current("devices")
    return metrics.find_missing_device_days(
        history.reporting_days(), devices, history.run_date
    )


def device_outage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and length of each device outage (consecutive days with no readings)."""
    history = History(spark, data_dir)
    return metrics.find_outage_spans(
        history.reporting_days(), history.current("devices"), history.run_date
    )


def session_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heart rate, SpO2 and steps measured during each session."""
    history = History(spark, data_dir)
    return sessions.session_vitals(
        history.sessions(), history.measures(period=hour_number)
    )
