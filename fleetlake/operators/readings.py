"""From raw readings to silver and quarantine rows.

Raw readings and the device registry both carry their delivery day ``dt``. A reading is judged by
the window and the registry of its own delivery, so the same plan serves one day or a whole history.
The registry holds one row per device and day. A large one is folded into bitmaps of days, which are
broadcast up to a fixed number and shuffled beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.records import all_of
from fleetlake.functions.times import in_lookback, utc_day
from fleetlake.functions.tracks import track_of
from fleetlake.operators.dedup import Period, Transform, deduplicate_readings
from fleetlake.operators.frames import (
    broadcast_if_small,
    move_columns_first,
    is_auto_broadcastable,
    splittable_join,
)
from fleetlake.schemas import READING_KEY, VITAL_RANGES, get_value_columns
from fleetlake.settings import LOOKBACK_DAYS

# Why a reading is rejected. Of several reasons, the first in this order is recorded.
QUARANTINE_REASONS = ("null_key", "out_of_window", "orphan_device", "out_of_range")

_DAYS_PER_BITMAP = 64


def has_key() -> Column:
    """Whether a reading names both its device and its time."""
    return F.expr("device_id IS NOT NULL AND ts IS NOT NULL")


def is_in_range() -> Column:
    """True if all measures are within their bounds; false or null otherwise."""
    vitals = all_of(
        F.col(name).between(*bounds) for name, bounds in VITAL_RANGES.items()
    )
    return vitals & F.expr("steps IS NULL OR steps >= 0")


def row_level_fault(lookback_days: int = LOOKBACK_DAYS) -> Column:
    """The first reason for rejection that shows in the row itself, without the registry."""
    return (
        F.when(~has_key(), "null_key")
        .when(~in_lookback("ts", "dt", lookback_days), "out_of_window")
        .when(is_in_range(), None)
        .otherwise("out_of_range")
    )


def filter_fault_free_readings(
    readings: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Readings without a fault of their own, selected by filters that reach the scan."""
    return readings.filter(
        has_key() & is_in_range() & in_lookback("ts", "dt", lookback_days)
    )


def _join_registry(rows: DataFrame, devices: DataFrame, how: str) -> DataFrame:
    """Join each row with a true ``registered`` if its device is listed on its ``dt``."""
    key = ["device_id", "dt"]
    registered = F.lit(True).alias("registered")
    if is_auto_broadcastable(listed := devices.select(*key, registered)):
        return splittable_join(rows, listed, key, how)
    place = F.pmod(F.unix_date("dt"), _DAYS_PER_BITMAP)
    since = F.unix_date("dt") - place
    bit = F.call_function("shiftleft", F.expr("1L"), place)
    stretches = listed.groupBy(
        F.col("device_id").alias("_device_id"), since.alias("_since")
    )
    bitmaps = broadcast_if_small(
        stretches.agg(F.bit_or(bit).alias("_days"), registered)
    )
    is_listed = [
        # The hash keeps a hot device splittable, as in splittable_join.
        F.hash("device_id", since) == F.hash("_device_id", "_since"),
        F.col("device_id") == F.col("_device_id"),
        since == F.col("_since"),
        F.col("_days").bitwiseAND(bit) != 0,
    ]
    return move_columns_first(
        rows.join(bitmaps, is_listed, how).drop("_device_id", "_since", "_days"), *key
    )


def filter_by_registered_devices(rows: DataFrame, devices: DataFrame) -> DataFrame:
    """Rows, raw or already aggregated, whose device is in the registry of their delivery."""
    return _join_registry(rows, devices, "left_semi")


def flag_registered(rows: DataFrame, devices: DataFrame) -> DataFrame:
    """Add ``registered``: whether the row's device is in the registry of its delivery."""
    return _join_registry(rows, devices, "left").fillna({"registered": False})


def _resolve_quarantine_reason(faulted: DataFrame, devices: DataFrame) -> DataFrame:
    """Turn the column ``fault`` into ``quarantine_reason`` by consulting the registry."""
    fault = F.col("fault")
    stands = F.col("registered") | fault.isin("null_key", "out_of_window")
    reason = F.when(stands, fault).otherwise("orphan_device")
    settled = flag_registered(faulted, devices).withColumn("quarantine_reason", reason)
    return settled.drop("fault", "registered").withColumnRenamed("dt", "batch_date")


def classify_readings(
    readings: DataFrame, devices: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Every reading with its ``batch_date`` and its ``quarantine_reason``, null if it is valid."""
    return _resolve_quarantine_reason(
        readings.withColumn("fault", row_level_fault(lookback_days)), devices
    )


def filter_accepted(classified: DataFrame) -> DataFrame:
    """The valid readings of a classified batch, copies included."""
    return classified.filter("quarantine_reason IS NULL").drop("quarantine_reason")


def filter_rejected(classified: DataFrame) -> DataFrame:
    """The readings of a classified batch that go to quarantine, copies included."""
    return classified.filter("quarantine_reason IS NOT NULL")


def filter_valid_readings(
    readings: DataFrame, devices: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """The rows that :func:`accepted` gives, for callers that have no use for the rejected ones."""
    valid = filter_by_registered_devices(
        filter_fault_free_readings(readings, lookback_days), devices
    )
    return valid.withColumnRenamed("dt", "batch_date")


def silver_readings(
    readings: DataFrame,
    devices: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    layout: Transform | None = None,
    flooded: bool = True,
    period: Period = track_of,
) -> DataFrame:
    """What an empty silver table holds after loading all deliveries of ``readings`` in order.

    ``layout``, ``flooded`` and ``period`` choose the plan of :func:`dedup_readings`.
    """
    return deduplicate_readings(
        filter_valid_readings(readings, devices, lookback_days), layout, flooded, period
    )


def reporting_days(
    readings: DataFrame, devices: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Each device and ``event_date`` with a valid reading, and the day it was ``first_delivered``.

    Presence needs no winner among copies, so readings collapse to device-days before any shuffle.
    """
    sound = filter_fault_free_readings(readings, lookback_days)
    delivered = sound.select(
        "device_id", "dt", utc_day("ts").alias("event_date")
    ).distinct()
    return (
        filter_by_registered_devices(delivered, devices)
        .groupBy("device_id", "event_date")
        .agg(F.min("dt").alias("first_delivered"))
    )


def count_row_level_faults(
    readings: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """The ``row_count`` per delivery, device and own ``fault``: a small stand-in for the rows."""
    fault = row_level_fault(lookback_days).alias("fault")
    return readings.groupBy("dt", "device_id", fault).agg(
        F.count("*").alias("row_count")
    )


def count_rejections_by_reason(
    readings: DataFrame, devices: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """The number of rejected readings per delivery and reason."""
    counts = filter_rejected(
        _resolve_quarantine_reason(
            count_row_level_faults(readings, lookback_days), devices
        )
    )
    return counts.groupBy("batch_date", "quarantine_reason").agg(
        F.sum("row_count").alias("row_count")
    )


def find_releasable_readings(quarantine: DataFrame, devices: DataFrame) -> DataFrame:
    """Quarantined readings, one per key, whose only fault was a device now in ``devices``."""
    orphans = quarantine.filter(
        (F.col("quarantine_reason") == "orphan_device") & is_in_range()
    )
    return deduplicate_readings(
        splittable_join(orphans, devices, ["device_id"], "left_semi")
    )


def compare_readings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per event day, how many silver keys ``new`` has gained, lost, changed and left unchanged."""

    def keyed(readings: DataFrame, side: str) -> DataFrame:
        return readings.select(
            *READING_KEY, F.struct(*get_value_columns(readings.columns)).alias(side)
        )

    both = keyed(old, "old").join(keyed(new, "new"), list(READING_KEY), "full")
    return both.groupBy(utc_day("ts").alias("event_date")).agg(
        F.count_if(F.isnull("old")).alias("gained"),
        F.count_if(F.isnull("new")).alias("lost"),
        F.count_if(F.col("old") != F.col("new")).alias("changed"),
        F.count_if(F.col("old") == F.col("new")).alias("unchanged"),
    )
