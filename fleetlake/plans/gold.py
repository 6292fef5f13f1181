"""Write the gold tables: the quality report, the cost ledger and the quality-gated metrics."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.days import DayRange, Days, timestamp_in_days, date_in_days
from fleetlake.operators import metrics, quality, spend
from fleetlake.operators.frames import create_literal_df, union_by_name, add_timestamp
from fleetlake.plans.archive import read_history
from fleetlake.session import run_concurrently
from fleetlake.settings import DEFAULT_RULES, LIST_PRICES, LoadRules, Prices
from fleetlake.sources.dataset import Batch, Dataset
from fleetlake.sources.lake import (
    COST_DAILY,
    DEVICE_HEALTH,
    QUALITY_REPORT,
    READINGS,
    SESSIONS,
    USER_METRICS,
    Lake,
)


class Metering(NamedTuple):
    """Inputs to the cost ledger: the warehouse's job log, partition metadata and prices."""

    jobs: DataFrame
    partitions: DataFrame
    prices: Prices = LIST_PRICES

    @classmethod
    def of(cls, dataset: Dataset, prices: Prices = LIST_PRICES) -> Metering:
        """Load the job log and partition metadata from a dataset."""
        return cls(
            dataset.table("query_jobs"), dataset.table("table_partitions"), prices
        )


def record_cost(lake: Lake, inputs: Metering, days: Days) -> None:
    """Recompute and overwrite the cost ledger for ``days``."""
    ledger = spend.build_cost_ledger(
        inputs.jobs.filter(
            timestamp_in_days("creation_time", DayRange(min(days), max(days)))
        ),
        inputs.partitions.filter(date_in_days("captured_on", days)),
        inputs.prices,
        create_literal_df(lake.spark, [{"cost_date": day} for day in days]),
    )
    lake[COST_DAILY].replace(ledger.filter(date_in_days("cost_date", days)), days)


def compute_quality_counts(
    batch: Batch, batch_dates: Days, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the quality check counts, one row per batch date, including empty batches."""
    track_counts = quality.compute_track_counts(batch.readings, rules.lookback_days)
    # A registry row with a null device affects no count, but gives an empty batch a row of zeros.
    placeholders = create_literal_df(
        track_counts.sparkSession, [{"dt": day} for day in batch_dates]
    )
    return quality.compute_delivery_counts(
        track_counts, union_by_name([batch.devices, placeholders], fill_missing=True)
    )


def record_quality(
    lake: Lake,
    batch_counts: DataFrame,
    schema_events: DataFrame,
    batch_dates: Days,
    rules: LoadRules = DEFAULT_RULES,
) -> dict[date, list[str]]:
    """Overwrite the quality report for ``batch_dates``; return failed checks per blocked batch."""
    table = lake[QUALITY_REPORT]
    report = quality.quality_report(batch_counts, schema_events, rules.blocking_rate)
    table.replace(add_timestamp(report, "checked_at"), batch_dates)
    failures = quality.get_blocking_failures(table.scan(batch_dates)).select(
        "batch_date", "check_name"
    )
    blocked: dict[date, list[str]] = {}
    for day, check in sorted(failures.collect()):
        blocked.setdefault(day, []).append(check)
    return blocked


def _build_user_metrics(
    readings: DataFrame, sessions: DataFrame, devices: DataFrame, run_date: date
) -> DataFrame:
    df = metrics.user_daily_metrics(readings, sessions, devices)
    return df.withColumn("published_on", F.lit(run_date))


def _build_device_health(
    readings: DataFrame, devices: DataFrame, run_date: date
) -> DataFrame:
    df = metrics.device_health(
        metrics.aggregate_daily_device_stats(readings), devices, run_date
    )
    return df.withColumn("published_on", F.lit(run_date))


def publish_user_metrics(
    lake: Lake, devices: DataFrame, days: Days, run_date: date
) -> None:
    """Recompute and upsert user metrics for ``days`` from both tiers, including late rows."""
    df = _build_user_metrics(
        read_history(lake, days), lake[SESSIONS].scan(days), devices, run_date
    )
    lake[USER_METRICS].upsert(df, days)


def publish_metrics(lake: Lake, devices: DataFrame, days: Days, run_date: date) -> None:
    """Recompute and upsert both metrics tables for ``days``, using the owners in ``devices``."""

    def publish_health() -> None:
        df = _build_device_health(read_history(lake, days), devices, run_date)
        lake[DEVICE_HEALTH].upsert(df.filter(date_in_days("metric_date", days)), days)

    run_concurrently(
        lake.spark,
        lambda: publish_user_metrics(lake, devices, days, run_date),
        publish_health,
    )


def rebuild_user_metrics(lake: Lake, devices: DataFrame, run_date: date) -> None:
    """Fully refresh the user metrics from the hot silver tables."""
    readings = lake[READINGS].read()
    sessions = lake[SESSIONS].read()
    lake[USER_METRICS].replace(
        _build_user_metrics(readings, sessions, devices, run_date)
    )


def rebuild_metrics(lake: Lake, devices: DataFrame, run_date: date) -> None:
    """Fully refresh both metrics tables from the hot silver tables."""
    health = _build_device_health(lake[READINGS].read(), devices, run_date)
    run_concurrently(
        lake.spark,
        lambda: rebuild_user_metrics(lake, devices, run_date),
        lambda: lake[DEVICE_HEALTH].replace(health),
    )


def get_latest_publish_dates(lake: Lake, days: Days) -> dict[date, date]:
    """Map each of ``days`` that has metrics to the latest batch date that published any of them."""
    df = union_by_name(
        lake[spec].scan(days, ["metric_date", "published_on"])
        for spec in (USER_METRICS, DEVICE_HEALTH)
    )
    return dict(df.groupBy("metric_date").agg(F.max("published_on")).collect())


def republish_metrics(
    lake: Lake,
    publish_dates: Mapping[date, date],
    readings: DataFrame,
    sessions: DataFrame,
    devices: DataFrame,
) -> None:
    """Overwrite days in both metrics tables, each as of its batch date in ``publish_dates``.

    ``readings`` and ``sessions`` are the silver rows to include, and ``devices`` holds each
    publishing batch's registry snapshot, keyed by ``dt``. One query plan covers all days.
    """
    if not publish_dates:
        return
    # Safe to broadcast: one row per day, regardless of fleet size.
    entries = [
        {"metric_date": day, "published_on": dt} for day, dt in publish_dates.items()
    ]
    date_lookup = F.broadcast(create_literal_df(lake.spark, entries))
    owners = devices.withColumnRenamed("dt", "published_on").join(
        date_lookup, "published_on"
    )
    user_metrics = metrics.user_daily_metrics(readings, sessions, owners).join(
        date_lookup, "metric_date"
    )
    expected_devices = owners.filter("activated_on <= metric_date")
    health = metrics.compute_device_health(
        expected_devices, metrics.aggregate_daily_device_stats(readings)
    )
    run_concurrently(
        lake.spark,
        lambda: lake[USER_METRICS].replace(user_metrics, publish_dates),
        lambda: lake[DEVICE_HEALTH].replace(health, publish_dates),
    )
