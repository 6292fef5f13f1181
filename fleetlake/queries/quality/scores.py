"""Data quality metrics for each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import quality, readings
from fleetlake.operators.frames import move_columns_first, add_timestamp
from fleetlake.plans.audit import reconcile_deliveries
from fleetlake.plans.silver import rebuild_readings_and_quarantine
from fleetlake.queries.history import History
from fleetlake.sources.dataset import Dataset
from fleetlake.sources.lake import QUALITY_REPORT, ScratchLake


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight quality checks on every batch and return the stored report."""
    history = History(spark, data_dir)
    report_df = history.store(
        QUALITY_REPORT, add_timestamp(history.quality_report(), "checked_at")
    ).read()
    return move_columns_first(report_df.drop("checked_at"), "batch_date")


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether duplicates or null keys block each batch from being published."""
    track_counts_df = quality.compute_track_counts(
        Dataset(spark, data_dir).delivered("readings")
    )
    return quality.gate_verdicts(
        quality.compute_key_counts(track_counts_df)
    ).selectExpr(
        "batch_date",
        "total_rows",
        "null_key AS null_key_rows",
        "duplicate_rows",
        "duplicates_fail",
        "null_keys_fail",
        "blocked",
    )


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each check's status and failure rate over time, compared with the 5% threshold."""
    return quality.compute_quality_trend(History(spark, data_dir).quality_report())


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's row count with its silver, quarantined and duplicate rows.

    Rows superseded by a later batch still count as silver rows of their original batch.
    """
    history = History(spark, data_dir)
    lake = ScratchLake(spark)
    raw = history.deliveries()
    rebuild_readings_and_quarantine(lake, raw.readings, raw.devices)
    return reconcile_deliveries(
        lake, raw, history.tallies(), history.delivery_span
    ).selectExpr(
        "batch_date",
        "total_rows",
        "silver_rows + superseded_rows AS silver_rows",
        "quarantined_rows",
        "duplicates_removed",
        "raw_duplicates",
        "balanced",
        "raw_balanced",
    )


def quarantine_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected readings by batch and reason."""
    dataset = Dataset(spark, data_dir)
    return readings.count_rejections_by_reason(
        dataset.delivered("readings"), dataset.delivered("devices")
    )


def quarantine_by_firmware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reading rejection rate by device model and firmware."""
    dataset = Dataset(spark, data_dir)
    return quality.compute_rejection_rates_by_firmware(
        dataset.delivered("readings"), dataset.delivered("devices")
    )


def silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active devices with no valid reading on a batch date, and whether one arrived late."""
    dataset = Dataset(spark, data_dir)
    return quality.silent_devices(
        dataset.delivered("readings"), dataset.delivered("devices")
    )
