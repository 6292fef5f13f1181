"""Streaming daily statistics per device, tolerant of duplicate and late-arriving readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.days import collect_distinct_days, date_in_days
from fleetlake.functions.times import utc_day
from fleetlake.functions.tracks import count_slots, slot_bit, track_of
from fleetlake.operators.readings import filter_fault_free_readings
from fleetlake.settings import LOOKBACK_DAYS
from fleetlake.sources.lake import Lake
from fleetlake.sources.tables import TableSpec
from fleetlake.streaming.sinks import (
    append_piece,
    fold_quiet_pieces,
    start_stream,
    validated,
)

_MIN_MAX_DDL = (
    "hr_min bigint, hr_max bigint, battery_min bigint, last_reading_at timestamp"
)

DEVICE_TRACKS = TableSpec(
    "device_tracks",
    f"device_id string, track timestamp, slots bigint, {_MIN_MAX_DDL}",
    day_column="event_date",
)
TRACK_PARTIALS = TableSpec("track_pieces", DEVICE_TRACKS.ddl, day_column="dt")
DEVICE_STATS = TableSpec(
    "device_stats",
    f"device_id string, readings_count bigint, {_MIN_MAX_DDL}",
    day_column="metric_date",
    order=("device_id",),
    unique=True,
)


def _min_max_aggregates() -> list[Column]:
    return [
        F.min("hr_min").alias("hr_min"),
        F.max("hr_max").alias("hr_max"),
        F.min("battery_min").alias("battery_min"),
        F.max("last_reading_at").alias("last_reading_at"),
    ]


def _merge_tracks(df: DataFrame, day_col: str) -> DataFrame:
    """Merge tracks with idempotent aggregates (bitwise OR, min, max), unaffected by duplicates."""
    slot_bitmap = F.bit_or("slots").alias("slots")
    return df.groupBy("device_id", "track", day_col).agg(
        slot_bitmap, *_min_max_aggregates()
    )


def update_device_stats(
    lake: Lake,
    readings: DataFrame,
    devices: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
) -> None:
    """Apply a micro-batch of raw readings to the statistics of the affected event dates."""
    valid_df = filter_fault_free_readings(readings, lookback_days).select(
        "device_id",
        "dt",
        track_of("ts").alias("track"),
        slot_bit("ts").alias("slots"),
        F.col("heart_rate").alias("hr_min"),
        F.col("heart_rate").alias("hr_max"),
        F.col("battery").alias("battery_min"),
        F.col("ts").alias("last_reading_at"),
    )

    def merge_partials(pending_df: DataFrame) -> None:
        tracks = lake[DEVICE_TRACKS]
        days = collect_distinct_days(pending_df, "event_date")
        tracks.overwrite(
            _merge_tracks(tracks.scan(days).unionByName(pending_df), "event_date")
        )
        lake[DEVICE_STATS].overwrite(_aggregate_daily_stats(tracks.scan(days)))

    partial_df = _merge_tracks(valid_df, "dt").withColumn(
        "event_date", utc_day("track")
    )
    fold_quiet_pieces(
        lake[TRACK_PARTIALS],
        append_piece(lake[TRACK_PARTIALS], partial_df),
        devices,
        merge_partials,
    )


def get_live_device_stats(lake: Lake, devices: DataFrame) -> DataFrame:
    """Return the daily statistics for each device as of the latest micro-batch."""
    pending_df = validated(lake[TRACK_PARTIALS], lake[TRACK_PARTIALS].days(), devices)
    days = collect_distinct_days(pending_df, "event_date")
    tracks = _merge_tracks(
        lake[DEVICE_TRACKS].scan(days).unionByName(pending_df), "event_date"
    )
    unchanged_df = lake[DEVICE_STATS].read().filter(~date_in_days("metric_date", days))
    return unchanged_df.unionByName(_aggregate_daily_stats(tracks))


def _aggregate_daily_stats(tracks: DataFrame) -> DataFrame:
    grouped = tracks.groupBy("device_id", F.col("event_date").alias("metric_date"))
    return grouped.agg(
        count_slots("slots").alias("readings_count"), *_min_max_aggregates()
    )


def start_device_stats(
    lake: Lake,
    readings: DataFrame,
    devices: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start the streaming query over raw readings that feeds :func:`get_live_device_stats`."""
    return start_stream(
        readings,
        lambda batch_df, _batch_id: update_device_stats(
            lake, batch_df, devices, lookback_days
        ),
        lake.checkpoint("device_stats"),
        trigger_interval,
    )
