"""Streaming fault counts and quality gate verdicts for each delivery of readings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.days import Days, date_in_days
from fleetlake.operators import quality
from fleetlake.settings import DEFAULT_RULES, LoadRules
from fleetlake.sources.lake import Lake
from fleetlake.sources.tables import TableSpec
from fleetlake.streaming.sinks import append_piece, start_stream

DELIVERY_PARTIALS = TableSpec(
    "delivery_pieces",
    "device_id string, track timestamp, batch_id bigint, total_rows bigint, null_key bigint,"
    " out_of_window bigint, out_of_range bigint, keyed_slots bigint, sound_slots bigint",
    day_column="batch_date",
)
GATE_VERDICTS = TableSpec(
    "gate_verdicts",
    "total_rows bigint, null_key bigint, out_of_window bigint, orphan_device bigint,"
    " out_of_range bigint, duplicate_rows bigint, blocked boolean",
    day_column="batch_date",
    small_days=True,
)


def update_gate(
    lake: Lake,
    readings: DataFrame,
    batch_id: int,
    devices: DataFrame,
    rules: LoadRules = DEFAULT_RULES,
) -> None:
    """Apply a micro-batch of raw readings to the verdicts of the affected deliveries.

    Partial counts are tagged with ``batch_id``, so a replayed batch only appends exact duplicates.
    Pending deliveries with no rows in this batch are compacted and their verdicts are stored.
    """
    partials = lake[DELIVERY_PARTIALS]
    verdicts = lake[GATE_VERDICTS]
    counts_df = quality.compute_track_counts(readings, rules.lookback_days)
    affected_days = append_piece(
        partials, counts_df.withColumn("batch_id", F.lit(batch_id))
    )
    verdicts.clear(affected_days)
    if idle_days := [
        day for day in _get_pending_delivery_dates(lake) if day not in affected_days
    ]:
        partials.overwrite(_read_merged_partials(lake, idle_days))
        verdicts.overwrite(
            _compute_verdicts(partials.scan(idle_days), devices, idle_days, rules)
        )


def get_live_gate_verdicts(
    lake: Lake, devices: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return the fault counts and verdict for each delivery as of the latest micro-batch."""
    stored_df = lake[GATE_VERDICTS].read()
    days = _get_pending_delivery_dates(lake)
    return stored_df.union(
        _compute_verdicts(
            _read_merged_partials(lake, days), devices, days, rules
        ).select(stored_df.columns)
    )


def _get_pending_delivery_dates(lake: Lake) -> list[date]:
    return sorted(set(lake[DELIVERY_PARTIALS].days()) - set(lake[GATE_VERDICTS].days()))


def _read_merged_partials(lake: Lake, days: Days) -> DataFrame:
    return quality.merge_track_counts(lake[DELIVERY_PARTIALS].scan(days).distinct())


def _compute_verdicts(
    tracks: DataFrame, devices: DataFrame, days: Days, rules: LoadRules
) -> DataFrame:
    counts_df = quality.compute_delivery_counts(
        tracks, devices.filter(date_in_days("dt", days))
    )
    return quality.gate_verdicts(counts_df, rules.blocking_rate)


def start_gate(
    lake: Lake,
    readings: DataFrame,
    devices: DataFrame,
    rules: LoadRules = DEFAULT_RULES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start the query that feeds :func:`get_live_gate_verdicts` from raw readings in any order."""
    return start_stream(
        readings,
        lambda batch_df, batch_id: update_gate(
            lake, batch_df, batch_id, devices, rules
        ),
        lake.checkpoint("gate"),
        trigger_interval,
    )
