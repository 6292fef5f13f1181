"""Measure the effect of partitioning and clustering on common queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.days import DayRange, date_in_days, add_days
from fleetlake.operators.dashboards import device_summary
from fleetlake.operators.frames import union_by_name, add_timestamp
from fleetlake.operators.pricing import compare_billing_models
from fleetlake.plans.capture import capture_partitions
from fleetlake.plans.layouts import ScanQuery, measure_scan_savings, trial_copies
from fleetlake.queries.fleet.dashboards import SAMPLE_DEVICE
from fleetlake.queries.history import History
from fleetlake.sources.lake import COLD_READINGS, ScratchLake
from fleetlake.sources.scratch import materialize


def layout_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each device's last seven days from flat, partitioned and clustered table copies."""
    history = History(spark, data_dir)
    in_last_week = date_in_days("event_date", DayRange.lookback(history.run_date, 6))
    with trial_copies(history.store_hot(ScratchLake(spark))) as tables:
        summaries = (
            device_summary(table.read().filter(in_last_week)).select(
                F.lit(layout).alias("layout"), "*"
            )
            for layout, table in tables.items()
        )
        return materialize(union_by_name(summaries))


def layout_scan_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure files, bytes and rows scanned per layout by a weekly summary and a device lookup."""
    history = History(spark, data_dir)
    lake = ScratchLake(spark)
    week, month = (
        {"event_date": (add_days(history.run_date, -n), history.run_date)}
        for n in (6, 29)
    )
    queries = {
        "week": ScanQuery(["device_id", "heart_rate", "steps"], week),
        "one_device": ScanQuery(
            ["heart_rate"], month | {"device_id": (SAMPLE_DEVICE,) * 2}
        ),
    }
    hot_table = history.store_hot(lake)
    cold_table = lake[COLD_READINGS]
    cold_table.overwrite(
        add_timestamp(hot_table.read(), "archived_at"), distributed=True
    )
    with trial_copies(hot_table) as tables:
        return measure_scan_savings(tables | {"cold": cold_table}, queries)


def tier_storage_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the actual size, compression and monthly cost of readings in hot and cold storage."""
    history = History(spark, data_dir)
    return compare_billing_models(
        capture_partitions(history.store_tiers(), history.run_date)
    )
