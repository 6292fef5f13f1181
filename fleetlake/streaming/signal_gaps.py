"""Per-device signal gaps longer than 24 hours, corrected as late readings arrive.

Such a gap always runs from the last reading of one day to the first reading of a later day, so
the only state needed is the first and last timestamp per device and day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.days import DayRange, collect_distinct_days, date_in_days, add_days
from fleetlake.functions.times import (
    MICROS_PER_HOUR,
    elapsed_micros,
    utc_day,
    elapsed_minutes,
)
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

GAP_MICROS = 24 * MICROS_PER_HOUR

# Sentinel partition for open gaps: one per device, starting at its latest reading.
OPEN_GAP_DATE = date.max

SIGNAL_SPANS = TableSpec(
    "signal_spans",
    "device_id string, first_at timestamp, last_at timestamp",
    day_column="event_date",
)
SPAN_PARTIALS = TableSpec("span_pieces", SIGNAL_SPANS.ddl, day_column="dt")
SILENCES = TableSpec(
    "silences",
    "device_id string, silent_from timestamp, resumed_at timestamp, gap_minutes bigint",
    day_column="resumed_on",
    order=("device_id",),
    unique=True,
)


def _merge_spans(spans: DataFrame, *extra_keys: str) -> DataFrame:
    return spans.groupBy("device_id", "event_date", *extra_keys).agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )


def find_gaps_between_spans(spans: DataFrame) -> DataFrame:
    """Return gaps over 24 hours between each device's daily spans, plus its trailing open gap."""
    next_start = F.lead("first_at").over(
        Window.partitionBy("device_id").orderBy("first_at")
    )
    gaps = spans.select(
        "device_id",
        F.col("last_at").alias("silent_from"),
        next_start.alias("resumed_at"),
    )
    is_open_or_long = F.isnull("resumed_at") | (
        elapsed_micros("silent_from", "resumed_at") > GAP_MICROS
    )
    return gaps.filter(is_open_or_long).withColumns(
        {
            "gap_minutes": elapsed_minutes("silent_from", "resumed_at"),
            "resumed_on": F.coalesce(utc_day("resumed_at"), F.lit(OPEN_GAP_DATE)),
        }
    )


def _recompute_gaps(
    lake: Lake, pending_df: DataFrame, affected_days: DayRange
) -> DataFrame:
    """Recompute the gaps ending within ``affected_days``, including the spans in ``pending_df``.

    Older history is not scanned: a device's last reading before the range is either on the
    preceding day or old enough to be the start of a stored gap.
    """
    previous_day = add_days(affected_days.first, -1)
    last_seen_df = (
        lake[SILENCES]
        .scan(affected_days)
        .filter(utc_day("silent_from") < previous_day)
        .selectExpr("device_id", "silent_from AS first_at", "silent_from AS last_at")
    )
    spans = _merge_spans(
        lake[SIGNAL_SPANS].scan(DayRange.since(previous_day)).unionByName(pending_df)
    )
    gaps = find_gaps_between_spans(
        spans.select(last_seen_df.columns).unionByName(last_seen_df)
    )
    return gaps.filter(date_in_days("resumed_on", affected_days))


def update_signal_gaps(
    lake: Lake,
    readings: DataFrame,
    devices: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
) -> None:
    """Apply a micro-batch of raw readings, which may open, shorten, split or remove gaps."""
    valid_df = filter_fault_free_readings(readings, lookback_days).withColumns(
        {"event_date": utc_day("ts"), "first_at": F.col("ts"), "last_at": F.col("ts")}
    )

    def merge_partials(pending_df: DataFrame) -> None:
        if days := collect_distinct_days(pending_df, "event_date"):
            spans = lake[SIGNAL_SPANS]
            affected_days = DayRange.since(min(days))
            lake[SILENCES].replace(
                _recompute_gaps(lake, pending_df, affected_days), affected_days
            )
            spans.overwrite(_merge_spans(spans.scan(days).unionByName(pending_df)))

    delivery_days = append_piece(lake[SPAN_PARTIALS], _merge_spans(valid_df, "dt"))
    fold_quiet_pieces(lake[SPAN_PARTIALS], delivery_days, devices, merge_partials)


def signal_gaps(lake: Lake, devices: DataFrame) -> DataFrame:
    """Return the closed signal gaps as of the latest micro-batch."""
    gaps = lake[SILENCES].read()
    pending_df = validated(lake[SPAN_PARTIALS], lake[SPAN_PARTIALS].days(), devices)
    if days := collect_distinct_days(pending_df, "event_date"):
        affected_days = DayRange.since(min(days))
        unchanged_df = gaps.filter(~date_in_days("resumed_on", affected_days))
        gaps = unchanged_df.unionByName(
            _recompute_gaps(lake, pending_df, affected_days)
        )
    return gaps.filter("resumed_at IS NOT NULL").drop("resumed_on")


def start_signal_gaps(
    lake: Lake,
    readings: DataFrame,
    devices: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start the streaming query over raw readings that feeds :func:`signal_gaps`."""
    return start_stream(
        readings,
        lambda batch_df, _batch_id: update_signal_gaps(
            lake, batch_df, devices, lookback_days
        ),
        lake.checkpoint("signal_gaps"),
        trigger_interval,
    )
