"""Inject faults into a dataset's silver rows using a fixed seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.days import collect_distinct_days
from fleetlake.operators import drift, faults, quality
from fleetlake.operators.frames import union_by_name
from fleetlake.plans import drills
from fleetlake.queries.history import History
from fleetlake.schemas import MEASURES, READING_KEY
from fleetlake.settings import OPTIONAL_COLUMNS
from fleetlake.sources.lake import READINGS
from fleetlake.sources.landing import LandingZone
from fleetlake.sources.scratch import materialize

SEED = 42


def inject_row_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land batches with each row fault injected at 2% and return the outcome per clean reading."""
    history = History(spark, data_dir)
    injected_df = drills.land_with_row_faults(
        LandingZone.scratch(spark),
        history.readings(),
        history.delivered("devices"),
        0.02,
        SEED,
    )
    return injected_df.select(
        "source_device_id", "source_ts", "fault", "copies", *READING_KEY, *MEASURES
    )


def delay_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay about 8% of readings by three days and return every reading with its delivery date."""
    delayed_df = faults.delay_rows(
        materialize(History(spark, data_dir).measures()), 0.08, SEED
    )
    return delayed_df.select(
        *READING_KEY, "heart_rate", "device_drawn", "delivery_date"
    )


def drop_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land batches in which 2% of devices start an outage each day, and report the data loss."""
    history = History(spark, data_dir)
    partitioned_df = history.readings(layout=READINGS.distribute)
    return drills.land_with_outages(
        LandingZone.scratch(spark), partitioned_df, history.sessions(), 0.08, SEED
    )


def fault_detection_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject faults into each day's on-time readings at 2% and 8%, and return the check results."""
    history = History(spark, data_dir)
    on_time_df = history.measures().filter("batch_date = event_date")
    return drills.run_fault_detection_drill(
        on_time_df, history.delivered("devices"), (2, 8), SEED
    )


def all_faults_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quality report for batches with outages, late rows, row faults and a new column.

    On-time readings are the clean baseline. Every delayed row is evaluated: rows delayed past the
    run date form extra batches, which are validated against the latest device registry.
    """
    history = History(spark, data_dir)
    devices = history.delivered("devices", history.delivery_span)
    on_time_df = history.measures().filter("batch_date = event_date")
    injected_df = drills.inject_all_faults(
        on_time_df, devices, 0.02, SEED, history.run_date
    )
    track_counts_df = materialize(
        quality.compute_track_counts(injected_df, counted=OPTIONAL_COLUMNS)
    )
    extra_days = [
        day
        for day in collect_distinct_days(track_counts_df, "batch_date")
        if day > history.run_date
    ]
    forward_filled_dfs = (
        history.current("devices").withColumn("dt", F.lit(day)) for day in extra_days
    )
    counts_df = quality.compute_delivery_counts(
        track_counts_df, union_by_name([devices, *forward_filled_dfs])
    )
    presence_columns = (F.nullifzero(name).alias(name) for name in OPTIONAL_COLUMNS)
    presence_df = track_counts_df.select(
        F.col("batch_date").alias("dt"), *presence_columns
    )
    return quality.quality_report(
        counts_df, drift.infer_column_additions(presence_df, OPTIONAL_COLUMNS)
    )
