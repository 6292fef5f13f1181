"""Clean sleep, day and workout sessions and match them to readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.numbers import zero_if_null, total
from fleetlake.functions.records import explode_records
from fleetlake.functions.times import (
    MICROS_PER_HOUR,
    hour_number,
    in_lookback,
    utc_day,
    elapsed_minutes,
)
from fleetlake.operators.frames import first_per_key, union_by_name
from fleetlake.operators.running import compute_range_totals, add_running_totals
from fleetlake.settings import LOOKBACK_DAYS

SESSION_KINDS = ("sleep", "day", "workout")

# Workouts and naps fall inside the day session, so the more specific kind takes precedence.
LABEL_PRIORITY = ("workout", "sleep", "day")

_DEVICE_HOUR_KEY = ["_hour", "device_id"]


def clean_sessions(
    sessions: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Deduplicate by session id and batch, keeping the earliest start, and add the duration.

    Rows with a null id, or with a start outside their batch's lookback window, are dropped.
    """
    valid = sessions.filter(
        F.col("session_id").isNotNull() & in_lookback("started_at", "dt", lookback_days)
    )
    order_by = [
        F.asc_nulls_last(name)
        for name in ("started_at", "ended_at", "device_id", "kind")
    ]
    return first_per_key(valid, ["session_id", "dt"], order_by).select(
        "session_id",
        "device_id",
        "kind",
        "started_at",
        "ended_at",
        elapsed_minutes("started_at", "ended_at").alias("duration_min"),
        F.col("dt").alias("batch_date"),
        utc_day("started_at").alias("start_date"),
    )


def _drop_superseded(
    versions: DataFrame, order_by: list[str], lookback_days: int
) -> DataFrame:
    """Drop versions that start within the lookback window of the next batch with the same id.

    A start outside that window is also outside every later one, so the id is treated as reused.
    Cleaned sessions have one version per batch, which bounds the number of rows per id.
    """
    next_batch_date = F.lead("batch_date").over(
        Window.partitionBy("session_id").orderBy(*order_by)
    )
    age = F.col("_age_when_resent")
    return (
        versions.withColumn(
            "_age_when_resent", F.datediff(next_batch_date, "start_date")
        )
        .filter(age.isNull() | (age > lookback_days))
        .drop("_age_when_resent")
    )


def build_silver_sessions(
    sessions: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Build silver sessions as if all batches were loaded in order into an empty table."""
    return _drop_superseded(
        clean_sessions(sessions, lookback_days), ["batch_date"], lookback_days
    )


def merge_sessions(
    existing: DataFrame, incoming: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Upsert the cleaned ``incoming`` batches into ``existing`` silver sessions by session id."""
    versions = existing.withColumn("_incoming", F.lit(False)).unionByName(
        incoming.withColumn("_incoming", F.lit(True))
    )
    return _drop_superseded(versions, ["batch_date", "_incoming"], lookback_days).drop(
        "_incoming"
    )


def _preaggregate_readings(
    readings: DataFrame, sessions: DataFrame, sum_cols: list[str]
) -> DataFrame:
    """Sum the readings before each hour's first session boundary, and those from its last onward.

    No boundary splits either bucket, so each becomes one point ``at`` its earliest reading.
    """
    bounds = sessions.select(
        "device_id", F.explode(F.array("started_at", "ended_at")).alias("ts")
    )
    hour_bounds = (
        _with_hour(bounds.dropna()).groupBy(*_DEVICE_HOUR_KEY).agg(*_min_max_ts_aggs())
    )
    joined = _with_hour(readings).join(
        hour_bounds.hint("shuffle_hash"), _DEVICE_HOUR_KEY, "left"
    )
    bucket = F.when(F.col("ts") >= F.col("_first"), F.least("ts", "_last"))
    bucket_totals = joined.groupBy(*_DEVICE_HOUR_KEY, bucket).agg(
        F.unix_micros(F.min("ts")).alias("at"),
        *(F.sum(name).alias(name) for name in sum_cols),
    )
    return bucket_totals.select("device_id", "at", *sum_cols)


def _with_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("_hour", hour_number("ts"))


def _min_max_ts_aggs() -> list[Column]:
    return [F.min("ts").alias("_first"), F.max("ts").alias("_last")]


def session_vitals(sessions: DataFrame, readings: DataFrame) -> DataFrame:
    """Aggregate the device's heart rate, SpO2 and steps over each silver session."""
    intervals = sessions.select(
        "session_id",
        "batch_date",
        "kind",
        "device_id",
        F.unix_micros("started_at").alias("start"),
        F.unix_micros("ended_at").alias("stop"),
    )
    counts = {
        "readings": F.lit(1),
        "with_steps": F.col("steps").isNotNull().cast("int"),
    }
    sum_cols = ["readings", "heart_rate", "spo2", "steps", "with_steps"]
    points = _preaggregate_readings(readings.withColumns(counts), sessions, sum_cols)
    return compute_range_totals(
        intervals, points, ["device_id"], sum_cols, MICROS_PER_HOUR
    ).select(
        "session_id",
        "batch_date",
        "kind",
        "readings",
        F.try_divide("heart_rate", "readings").alias("hr_avg"),
        F.try_divide("spo2", "readings").alias("spo2_avg"),
        F.when(F.col("with_steps") > 0, F.col("steps")).alias("steps"),
    )


def label_readings(readings: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return readings that fall within a session of their device, with its kind as ``label``.

    Uses a sweep line instead of a range join: each session emits +1 for its kind at its start and
    -1 at its end, and the running totals show which kinds are open at each reading. Only readings
    between an hour's first and last change are sorted together with the changes. The rest are
    labeled from the totals at the start or end of the hour.
    """
    valid = sessions.filter(
        F.col("kind").isin(*SESSION_KINDS)
        & F.expr("device_id IS NOT NULL AND started_at < ended_at")
    )
    deltas = explode_records(
        [{"ts": F.col("started_at"), "turn": 1}, {"ts": F.col("ended_at"), "turn": -1}]
    )
    changes = (
        valid.select("device_id", "kind", deltas)
        .groupBy("device_id", "ts")
        .agg(
            *(
                total("turn", F.col("kind") == kind).alias(f"open_{kind}")
                for kind in SESSION_KINDS
            )
        )
    )
    changes = _with_hour(changes)
    hourly = _with_hour(readings)
    count_cols = [f"open_{kind}" for kind in SESSION_KINDS]
    joined = hourly.join(
        _compute_hourly_totals(hourly, changes, count_cols).hint("shuffle_hash"),
        _DEVICE_HOUR_KEY,
    )
    is_between = F.expr("ts >= _first AND ts < _last")
    is_after = F.expr("ts >= _last")
    outside = joined.filter(~is_between.eqNullSafe(True)).withColumns(
        {name: F.when(is_after, F.col(name)) for name in count_cols}
    )
    between = (
        joined.filter(is_between)
        .drop(*count_cols)
        .withColumn("_is_reading", F.lit(True))
    )
    timeline = union_by_name(
        [between, changes.withColumn("_is_reading", F.lit(False))], fill_missing=True
    )
    hour_window = Window.partitionBy(*_DEVICE_HOUR_KEY).orderBy("ts", "_is_reading")
    running_window = hour_window.rowsBetween(Window.unboundedPreceding, 0)
    running = timeline.withColumns(
        {name: F.sum(name).over(running_window) for name in count_cols}
    )
    with_counts = union_by_name(
        [outside, running.filter("_is_reading").drop("_is_reading")]
    )
    n_open = {
        kind: F.col(f"open_{kind}_before") + zero_if_null(f"open_{kind}")
        for kind in SESSION_KINDS
    }
    label = F.coalesce(*(F.when(n_open[kind] > 0, kind) for kind in LABEL_PRIORITY))
    return with_counts.select(*readings.columns, label.alias("label")).filter(
        "label IS NOT NULL"
    )


def _compute_hourly_totals(
    readings: DataFrame, changes: DataFrame, count_cols: list[str]
) -> DataFrame:
    """Return each device-hour's first and last change time, net changes and opening totals."""
    reading_hours = readings.select(*_DEVICE_HOUR_KEY).distinct()
    hourly_totals = (
        union_by_name([changes, reading_hours], fill_missing=True)
        .groupBy(*_DEVICE_HOUR_KEY)
        .agg(*_min_max_ts_aggs(), *(F.sum(name).alias(name) for name in count_cols))
    )
    device_window = Window.partitionBy("device_id").orderBy("_hour")
    preceding = device_window.rowsBetween(Window.unboundedPreceding, -1)
    opening_totals = {
        f"{name}_before": zero_if_null(F.sum(name).over(preceding))
        for name in count_cols
    }
    return hourly_totals.withColumns(opening_totals)
