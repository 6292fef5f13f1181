"""Deduplicate valid readings by device and timestamp."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.times import utc_day
from fleetlake.functions.tracks import track_of
from fleetlake.operators.frames import first_per_key
from fleetlake.schemas import MEASURES, READING_KEY, get_value_columns

Transform = Callable[[DataFrame], DataFrame]
Period = Callable[[str], Column]

# A key with more duplicates than this would turn the task that processes it into a straggler.
_HOT_KEY_THRESHOLD = 200_000
_SAMPLE_FRACTION = 0.001


def deduplicate_readings(
    readings: DataFrame,
    layout: Transform | None = None,
    skewed: bool = True,
    period: Period = track_of,
) -> DataFrame:
    """Return one silver row per device and timestamp, with its ``event_date``.

    Keeps the row with the latest ``batch_date``. Ties are broken by the value columns, ascending
    with nulls last, so the result does not depend on input order. The optional arguments do not
    affect which rows are returned.

    Args:
        readings: The valid readings, with their ``batch_date``.
        layout: Partitions the result by date, device and timestamp for the target table.
        skewed: Whether the input may contain hot keys. If so, rows are deduplicated map-side before
            a shuffle by key, which loses locality. Otherwise deduplication uses the layout's
            shuffle, or a shuffle by period, which co-locates adjacent readings so that they
            compress well.
        period: Builds the time bucket used to partition a device's readings when there is no
            layout. Downstream steps keyed by device and the same period need no extra shuffle.
    """
    values = {name: F.col(f"`{name}`") for name in get_value_columns(readings.columns)}
    sort_order = [
        F.desc("batch_date"),
        *(value.asc_nulls_last() for value in values.values()),
    ]
    df = readings.withColumn("event_date", utc_day("ts"))
    key = READING_KEY
    if not skewed and layout:
        df, key = layout(df), ("event_date", *READING_KEY)
    elif not skewed:
        derived_columns = {"_period": period("ts"), "event_date": utc_day("ts")}
        df = readings.repartition(period("ts"), "device_id").withColumns(
            derived_columns
        )
        key = ("_period", *READING_KEY)
    deduplicated = first_per_key(df, key, sort_order).select(
        *READING_KEY,
        *(
            value.cast("bigint") if name in MEASURES else value
            for name, value in values.items()
        ),
        "batch_date",
        "event_date",
    )
    return layout(deduplicated) if skewed and layout else deduplicated


def has_key_skew(readings: DataFrame) -> bool:
    """Estimate from a sample whether there are hot keys. Used only to choose an execution plan."""
    sampled_keys = (
        readings.select(*READING_KEY).sample(_SAMPLE_FRACTION, seed=0).dropna()
    )
    (max_count,) = (
        sampled_keys.groupBy(*READING_KEY).count().agg(F.max("count")).first()
    )
    return (max_count or 0) > _HOT_KEY_THRESHOLD * _SAMPLE_FRACTION
