"""Fault injection drills that corrupt clean readings to test the daily quality checks."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators import faults, quality
from fleetlake.operators.drift import conform_to_schema
from fleetlake.operators.frames import union_by_name
from fleetlake.schemas import MEASURES, READING_KEY
from fleetlake.session import map_concurrently
from fleetlake.settings import DEFAULT_RULES, LoadRules
from fleetlake.sources.landing import LandingZone
from fleetlake.sources.scratch import materialize, materialize_each, materialized

log = logging.getLogger(__name__)


def land_with_row_faults(
    zone: LandingZone, readings: DataFrame, devices: DataFrame, rate: float, seed: int
) -> DataFrame:
    """Land silver readings as daily batches with injected row faults, and log the fault counts.

    Returns the injection outcome for each reading, as ground truth for checks on those batches.
    """
    with materialized(readings) as clean:
        injected = materialize(faults.inject_row_faults(clean, devices, rate, seed))
    zone.land("readings", faults.to_raw_deliveries(injected))
    for fault, count in (
        injected.dropna(subset="fault").groupBy("fault").count().collect()
    ):
        log.info("injected %d faults of the kind %s", count, fault)
    return injected


def land_with_outages(
    zone: LandingZone, readings: DataFrame, sessions: DataFrame, rate: float, seed: int
) -> DataFrame:
    """Land silver readings and sessions in an empty zone, dropping rows in simulated outages.

    Returns each reporting device-day with the outage that starts on it, if any, and its reading
    and session counts in the input and in the landed files.
    """
    spark = zone.spark
    raw = {
        "readings": readings.drop("batch_date").withColumnRenamed("event_date", "dt"),
        "sessions": conform_to_schema(
            sessions.withColumnRenamed("start_date", "dt"), "sessions"
        ),
    }
    before = materialize_each(spark, raw)
    outages = materialize(faults.sample_outages(before["readings"], rate, seed))

    def land_remaining_rows(entity: str) -> DataFrame:
        zone.land(entity, faults.drop_outage_rows(before[entity], outages))
        return zone.read(entity)

    after = dict(zip(before, map_concurrently(spark, land_remaining_rows, before)))
    return faults.summarize_outage_impact(before, after, outages).withColumnRenamed(
        "dt", "event_date"
    )


def inject_all_faults(
    readings: DataFrame,
    devices: DataFrame,
    rate: float,
    seed: int,
    new_column_since: date,
) -> DataFrame:
    """Convert silver readings to raw batches with every fault type injected.

    Outages are applied first, then some remaining rows are delayed, and only on-time rows get row
    faults. No row is affected twice, so each fault shows up in its own check.
    """
    clean = materialize(readings.select(*READING_KEY, *MEASURES, "event_date"))
    with_dt = clean.withColumn("dt", F.col("event_date"))
    remaining = faults.drop_outage_rows(
        with_dt, materialize(faults.sample_outages(with_dt, rate, seed))
    )
    with_delays = materialize(faults.delay_rows(remaining.drop("dt"), rate, seed))
    is_late = F.col("delivery_date") > F.col("event_date")
    on_time = with_delays.filter(~is_late).select(clean.columns)
    corrupted = faults.to_raw_deliveries(
        faults.inject_row_faults(on_time, devices, rate, seed)
    )
    delayed = with_delays.filter(is_late).selectExpr(
        *READING_KEY, *MEASURES, "delivery_date AS dt"
    )
    return faults.inject_skin_temp(
        corrupted.unionByName(delayed), new_column_since, seed
    )


def run_fault_detection_drill(
    clean_readings: DataFrame,
    devices: DataFrame,
    rates_percent: Sequence[int],
    seed: int,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Report injected and detected faults by type, and the quality gate result, per rate and day.

    The checks receive the corrupted rows as a raw batch, without any fault labels.
    """
    clean_readings = materialize(clean_readings)

    def run_at_rate(percent: int) -> DataFrame:
        shuffled = faults.shuffle_readings(clean_readings, seed, percent / 100)
        assigned = faults.assign_faults(shuffled, percent / 100)
        injected = faults.count_faults(assigned).selectExpr(
            "event_date AS batch_date", "clean_rows", "duplicate AS injected"
        )
        corrupted = faults.to_raw_deliveries(
            faults.apply_faults(assigned, devices, seed)
        )
        track_counts = quality.compute_track_counts(corrupted, rules.lookback_days)
        batch_counts = quality.compute_delivery_counts(track_counts, devices)
        detected = quality.gate_verdicts(batch_counts, rules.blocking_rate)
        return injected.join(detected, "batch_date").select(
            F.lit(percent).alias("rate_percent"),
            *injected.columns,
            F.col("total_rows").alias("batch_rows"),
            F.col("duplicate_rows").alias("found_duplicates"),
            F.col("null_key").alias("found_null_keys"),
            F.col("orphan_device").alias("found_orphans"),
            F.col("out_of_range").alias("found_out_of_range"),
            "blocked",
        )

    return union_by_name(map(run_at_rate, rates_percent))
