"""Queries that build silver tables from earlier batches and then update them incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.days import DayRange, add_days
from fleetlake.plans import load, silver
from fleetlake.queries.history import READING_COLUMNS, History
from fleetlake.session import run_concurrently
from fleetlake.sources.dataset import Dataset, get_day_range
from fleetlake.sources.lake import DEVICES, QUARANTINE, READINGS, SESSIONS, ScratchLake


def silver_readings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver readings from earlier batches, upsert the latest, and return the table."""
    dataset = Dataset(spark, data_dir)
    lake = ScratchLake(spark)
    earlier_batches = dataset.deliveries(DayRange.before(dataset.run_date))
    latest_batch = dataset.deliveries([dataset.run_date])
    silver.rebuild_readings(lake, earlier_batches.readings, earlier_batches.devices)
    silver.load_readings(
        lake, latest_batch.readings, latest_batch.devices, [dataset.run_date]
    )
    return lake[READINGS].read().select(*READING_COLUMNS)


def quarantine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table after processing all batches and reprocessing the latest."""
    dataset = Dataset(spark, data_dir)
    lake = ScratchLake(spark)
    for days in (dataset.delivery_span, [dataset.run_date]):
        batch = dataset.deliveries(days)
        silver.replace_quarantine(lake, batch.readings, batch.devices, days)
    return lake[QUARANTINE].read().select(*READING_COLUMNS, "quarantine_reason")


def silver_sessions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver sessions from earlier batches, upsert the latest, and return the table."""
    dataset = Dataset(spark, data_dir)
    lake = ScratchLake(spark)
    latest_date = get_day_range(dataset.delivered("sessions"), "dt").last
    silver.rebuild_sessions(
        lake, dataset.delivered("sessions", DayRange.before(latest_date))
    )
    silver.load_sessions(
        lake, dataset.delivered("sessions", [latest_date]), [latest_date]
    )
    return lake[SESSIONS].read().drop("loaded_at", "start_date")


def schema_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``skin_temp`` to silver through schema evolution and return its daily statistics."""
    history = History(spark, data_dir)
    lake = ScratchLake(spark)
    new_days = DayRange(history.first_skin_temp or history.run_date, history.run_date)
    old_batch = history.deliveries_before(new_days.first)
    new_batch = history.deliveries(new_days)
    silver.rebuild_readings_and_quarantine(lake, old_batch.readings, old_batch.devices)
    silver.load_readings(lake, new_batch.readings, new_batch.devices, new_days)
    return (
        lake[READINGS]
        .read()
        .groupBy("event_date")
        .agg(
            F.count("*").alias("readings"),
            F.count("skin_temp").alias("with_skin_temp"),
            F.min("skin_temp").alias("skin_temp_min"),
            F.max("skin_temp").alias("skin_temp_max"),
        )
    )


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined readings released to silver because their device is now registered."""
    dataset = Dataset(spark, data_dir)
    lake = ScratchLake(spark)
    raw = dataset.deliveries()
    run_concurrently(
        spark,
        lambda: silver.rebuild_readings_and_quarantine(lake, raw.readings, raw.devices),
        lambda: lake[DEVICES].overwrite(dataset.current("devices")),
    )
    return load.run_release(lake).select(*READING_COLUMNS)


def range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan selected silver columns for the week before last, ignoring missing columns."""
    history = History(spark, data_dir)
    week = DayRange(add_days(history.run_date, -13), add_days(history.run_date, -7))
    columns = ["device_id", "ts", "heart_rate", "stress_level", "steps", "batch_date"]
    return history.store_hot(ScratchLake(spark)).scan(week, columns)
