"""Profiling queries for raw readings: arrival delay, cardinality and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import quality, sketches
from fleetlake.sources.dataset import Dataset


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile first-arrival delays in days, to check that the lookback window is long enough."""
    return quality.compute_arrival_delays(
        Dataset(spark, data_dir).delivered("readings")
    )


def approx_batch_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct device and reading counts per batch, per month and overall."""
    return sketches.estimate_batch_cardinality(
        Dataset(spark, data_dir).delivered("readings")
    )


def approx_flooding_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find device IDs with at least 5% of a batch's rows, such as a shared factory ID."""
    return sketches.find_heavy_hitter_devices(
        Dataset(spark, data_dir).delivered("readings")
    )
