"""Data quality checks for deliveries, the gold quality gate, and row count reconciliation.

All eight checks are computed in one pass over the readings. Readings are aggregated per device and
track (see :mod:`fleetlake.functions.tracks`), which counts distinct keys exactly without shuffling
them, and are reduced to one row per device and delivery before the registry join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.numbers import exceeds_rate, zero_if_null, total
from fleetlake.functions.records import explode_records
from fleetlake.functions.times import utc_day
from fleetlake.functions.tracks import count_slots, slot_bit, track_of
from fleetlake.operators.frames import union_by_name
from fleetlake.operators.readings import (
    count_row_level_faults,
    has_key,
    filter_by_registered_devices,
    row_level_fault,
    reporting_days,
)
from fleetlake.operators.registry import active_devices
from fleetlake.settings import BLOCKING_RATE, LOOKBACK_DAYS


@dataclass(frozen=True)
class QualityCheck:
    """A quality check defined as the ratio of two columns of :func:`compute_delivery_counts`."""

    name: str
    failed: str
    evaluated: str | None
    severity: str = "warning"


CHECKS = (
    QualityCheck(
        "duplicate_readings", "duplicate_rows", "keyed_rows", severity="blocking"
    ),
    QualityCheck("null_key", "null_key", "total_rows", severity="blocking"),
    QualityCheck("schema_change", "schema_changes", None),
    QualityCheck("out_of_range", "out_of_range", "total_rows"),
    QualityCheck("orphan_device", "orphan_device", "total_rows"),
    QualityCheck("out_of_window", "out_of_window", "total_rows"),
    QualityCheck("late_arrival", "late_keys", "valid_keys"),
    QualityCheck("silent_devices", "silent_devices", "active_devices"),
)

_TRACK_KEY = ("batch_date", "device_id", "track")
_ROW_LEVEL_FAULTS = ("null_key", "out_of_window", "out_of_range")
_ROW_COUNT_COLUMNS = ("total_rows", *_ROW_LEVEL_FAULTS)
_SLOT_BITMAP_COLUMNS = ("keyed_slots", "sound_slots")


def _sums(*names: str) -> list[Column]:
    return [total(name).alias(name) for name in names]


def compute_track_counts(
    readings: DataFrame, lookback_days: int = LOOKBACK_DAYS, counted: Sequence[str] = ()
) -> DataFrame:
    """Compute row counts by row-level fault and time slot bitmaps per delivery, device and track.

    Each column in ``counted`` is aggregated to its non-null count.
    """
    flagged = readings.select(
        F.col("dt").alias("batch_date"),
        "device_id",
        track_of("ts").alias("track"),
        F.when(has_key(), slot_bit("ts")).alias("slot"),
        row_level_fault(lookback_days).alias("fault"),
        *counted,
    )
    return flagged.groupBy(*_TRACK_KEY).agg(
        F.count("*").alias("total_rows"),
        *(
            F.count_if(F.col("fault") == fault).alias(fault)
            for fault in _ROW_LEVEL_FAULTS
        ),
        F.bit_or("slot").alias("keyed_slots"),
        F.bit_or(F.when(F.isnull("fault"), F.col("slot"))).alias("sound_slots"),
        *(F.count(name).alias(name) for name in counted),
    )


def merge_track_counts(partial_counts: DataFrame) -> DataFrame:
    """Merge partial :func:`compute_track_counts` results into counts for the whole delivery."""
    return partial_counts.groupBy(*_TRACK_KEY).agg(
        *_sums(*_ROW_COUNT_COLUMNS),
        *(F.bit_or(name).alias(name) for name in _SLOT_BITMAP_COLUMNS),
    )


def _add_duplicate_counts(counts: DataFrame) -> DataFrame:
    keyed_rows = F.col("total_rows") - F.col("null_key")
    return counts.withColumns(
        {"keyed_rows": keyed_rows, "duplicate_rows": keyed_rows - F.col("keys")}
    )


def compute_key_counts(track_counts: DataFrame) -> DataFrame:
    """Compute the per-delivery counts for the quality gate. They do not depend on the registry."""
    per_delivery = track_counts.groupBy("batch_date").agg(
        *_sums("total_rows", "null_key"), count_slots("keyed_slots").alias("keys")
    )
    return _add_duplicate_counts(per_delivery)


def compute_delivery_counts(
    track_counts: DataFrame, devices: DataFrame, counted: Sequence[str] = ()
) -> DataFrame:
    """Compute the counts used by the quality checks for each day with readings or a registry."""
    is_late = utc_day("track") < F.col("batch_date")
    per_device = track_counts.groupBy("batch_date", "device_id").agg(
        *_sums(*_ROW_COUNT_COLUMNS, *counted),
        count_slots("keyed_slots").alias("keys"),
        count_slots("sound_slots").alias("sound_keys"),
        count_slots("sound_slots", is_late).alias("late_keys"),
    )
    registry = devices.selectExpr(
        "dt AS batch_date",
        "device_id",
        "true AS listed",
        "activated_on <= dt AS active",
    )
    is_registered = F.col("listed").isNotNull()
    is_active = F.col("active")
    in_window_rows = F.expr("total_rows - null_key - out_of_window")
    on_time_keys = zero_if_null(F.expr("sound_keys - late_keys"))
    per_delivery = (
        per_device.join(registry, ["batch_date", "device_id"], "full")
        .groupBy("batch_date")
        .agg(
            *_sums("total_rows", "null_key", "out_of_window", "keys", *counted),
            total(in_window_rows, ~is_registered).alias("orphan_device"),
            total("out_of_range", is_registered).alias("out_of_range"),
            total(in_window_rows - F.col("out_of_range"), is_registered).alias(
                "valid_rows"
            ),
            total("sound_keys", is_registered).alias("valid_keys"),
            total("late_keys", is_registered).alias("late_keys"),
            F.count_if(is_active).alias("active_devices"),
            F.count_if(is_active & (on_time_keys == 0)).alias("silent_devices"),
        )
    )
    return _add_duplicate_counts(per_delivery)


def quality_report(
    delivery_counts: DataFrame,
    schema_events: DataFrame,
    blocking_rate: float = BLOCKING_RATE,
) -> DataFrame:
    """Return one row per delivery and check, with its failure rate and status.

    A blocking check fails when its unrounded rate exceeds ``blocking_rate``. A warning check warns
    on any failure. ``schema_events`` has one row per new column, dated by ``batch_date``.
    """
    schema_changes = schema_events.groupBy("batch_date").agg(
        F.count("*").alias("schema_changes")
    )
    counts = delivery_counts.join(schema_changes, "batch_date", "left").fillna(
        {"schema_changes": 0}
    )
    checks = explode_records(
        {
            "check_name": check.name,
            "severity": check.severity,
            "rows_evaluated": check.evaluated and F.col(check.evaluated),
            "rows_failed": F.col(check.failed),
        }
        for check in CHECKS
    )
    is_blocking = F.col("severity") == "blocking"
    status = (
        F.when(
            is_blocking & exceeds_rate("rows_failed", "rows_evaluated", blocking_rate),
            "fail",
        )
        .when(~is_blocking & (F.col("rows_failed") > 0), "warn")
        .otherwise("pass")
    )
    return counts.select("batch_date", checks).withColumns(
        {
            "failure_rate": F.round(F.try_divide("rows_failed", "rows_evaluated"), 4),
            "threshold": F.when(is_blocking, float(blocking_rate)).otherwise(0.0),
            "status": status,
        }
    )


def get_blocking_failures(report: DataFrame) -> DataFrame:
    """Return the quality report rows that block their delivery from being published."""
    return report.filter("status = 'fail'")


def gate_verdicts(
    delivery_counts: DataFrame, blocking_rate: float = BLOCKING_RATE
) -> DataFrame:
    """Flag a delivery as ``blocked`` if its duplicate or null key rate exceeds the threshold."""
    duplicates_fail = exceeds_rate("duplicate_rows", "keyed_rows", blocking_rate)
    null_keys_fail = exceeds_rate("null_key", "total_rows", blocking_rate)
    return delivery_counts.withColumns(
        {
            "duplicates_fail": duplicates_fail,
            "null_keys_fail": null_keys_fail,
            "blocked": duplicates_fail | null_keys_fail,
        }
    )


def compute_quality_trend(
    report: DataFrame, threshold: float = BLOCKING_RATE
) -> DataFrame:
    """Return each check's history, flagging reported failure rates above ``threshold``."""
    return report.select(
        "check_name",
        "batch_date",
        "severity",
        "rows_failed",
        "failure_rate",
        "status",
        (F.col("failure_rate") > threshold).alias("above_line"),
    ).orderBy("check_name", "batch_date")


def rows_per_delivery(rows: DataFrame) -> DataFrame:
    """Return the ``row_count`` for each ``batch_date``."""
    return rows.groupBy("batch_date").agg(F.count("*").alias("row_count"))


def count_superseded_keys(
    track_counts: DataFrame, devices: DataFrame, silver: DataFrame
) -> DataFrame:
    """Return each delivery's ``row_count`` of valid keys superseded in silver by a later one."""
    resent = (
        silver.filter("batch_date > event_date")
        .groupBy(
            "device_id",
            track_of("ts").alias("track"),
            F.col("batch_date").alias("resent_on"),
        )
        .agg(F.bit_or(slot_bit("ts")).alias("resent_slots"))
    )
    candidates = track_counts.join(resent, ["device_id", "track"]).filter(
        "resent_on > batch_date"
    )
    return (
        filter_by_registered_devices(
            candidates.withColumn("dt", F.col("batch_date")), devices
        )
        .groupBy("batch_date")
        .agg(count_slots(F.expr("sound_slots & resent_slots")).alias("row_count"))
    )


def reconcile_row_counts(
    delivery_counts: DataFrame,
    silver: DataFrame,
    quarantine: DataFrame,
    superseded: DataFrame | None = None,
) -> DataFrame:
    """Check that silver, superseded, quarantined and duplicate rows sum to each delivery's total.

    ``delivery_counts`` comes from the raw rows; the other inputs hold stored row counts by
    ``batch_date``. ``unaccounted`` is the difference. ``raw_balanced`` also counts duplicates among
    rejected rows, so it is false when quarantine contains duplicates.
    """
    delivered = delivery_counts.selectExpr(
        "batch_date",
        "total_rows",
        "valid_rows - valid_keys AS duplicates_removed",
        "duplicate_rows AS raw_duplicates",
    )
    stored = {
        "silver_rows": silver,
        "quarantined_rows": quarantine,
        "superseded_rows": superseded,
    }
    stored_counts = (
        (silver.limit(0) if df is None else df).selectExpr(
            "batch_date", f"row_count AS {name}"
        )
        for name, df in stored.items()
    )
    remaining_rows = F.expr(" - ".join(["total_rows", *stored]))
    return (
        union_by_name([delivered, *stored_counts], fill_missing=True)
        .groupBy("batch_date")
        .agg(*_sums("total_rows", *stored, "duplicates_removed", "raw_duplicates"))
        .withColumn("unaccounted", remaining_rows - F.col("duplicates_removed"))
        .withColumn("balanced", F.col("unaccounted") == 0)
        .withColumn("raw_balanced", remaining_rows == F.col("raw_duplicates"))
    )


def silent_devices(
    readings: DataFrame, devices: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return, for each day, the active devices with no valid on-time reading.

    ``filled_later`` distinguishes devices whose data arrived late from those that never reported
    for that day.
    """
    reported = reporting_days(readings, devices, lookback_days)
    return (
        active_devices(devices)
        .join(
            reported.withColumnRenamed("event_date", "dt"), ["device_id", "dt"], "left"
        )
        .filter("first_delivered IS NULL OR first_delivered > dt")
        .withColumn("filled_later", F.col("first_delivered").isNotNull())
        .selectExpr("dt AS batch_date", "device_id", "user_id", "filled_later")
    )


def compute_rejection_rates_by_firmware(
    readings: DataFrame, devices: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute the rejection rate per model and firmware, as registered on the delivery day."""
    fault = F.col("fault")
    return (
        count_row_level_faults(readings, lookback_days)
        .join(devices, ["device_id", "dt"])
        .groupBy("model", "firmware")
        .agg(
            total("row_count").alias("readings"),
            total("row_count", fault.isin("null_key", "out_of_window")).alias(
                "bad_time"
            ),
            total("row_count", fault == "out_of_range").alias("bad_measure"),
        )
        .withColumn("reject_rate", F.expr("(bad_time + bad_measure) / readings"))
    )


def compute_arrival_delays(
    readings: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count distinct readings by days from event to first arrival, ignoring resends."""
    delivered = (
        readings.filter(has_key())
        .groupBy("device_id", track_of("ts").alias("track"), "dt")
        .agg(F.bit_or(slot_bit("ts")).alias("slots"))
    )
    track_window = Window.partitionBy("device_id", "track").orderBy("dt")
    seen_slots = zero_if_null(
        F.bit_or("slots").over(track_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    arrivals = delivered.select(
        "device_id",
        F.datediff("dt", utc_day("track")).alias("delay_days"),
        F.col("slots").bitwiseAND(F.bitwise_not(seen_slots)).alias("new_slots"),
    )
    per_delay = (
        arrivals.filter("new_slots != 0")
        .groupBy("delay_days")
        .agg(
            count_slots("new_slots").alias("readings"),
            F.count_distinct("device_id").alias("devices"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per distinct delay in days.
    delay_window = Window.orderBy("delay_days")
    full_window = delay_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reading_count = F.sum("readings")
    return per_delay.withColumns(
        {
            "cumulative_share": reading_count.over(delay_window)
            / reading_count.over(full_window),
            "in_lookback": F.col("delay_days").between(0, lookback_days),
        }
    )
