"""Single-pass profiling of readings using fixed-size, mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.records import explode_records
from fleetlake.functions.times import utc_hour
from fleetlake.operators.readings import has_key
from fleetlake.operators.registry import attach_owner, attach_profile
from fleetlake.schemas import READING_KEY

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# A frequent-items sketch that tracks n items has an error below 3.5 / n of its row count.
_FREQUENT_ITEMS_ERROR = 3.5


def estimate_batch_cardinality(readings: DataFrame) -> DataFrame:
    """Estimate distinct devices and keys per batch, per month and over the full history.

    Readings are sketched once per batch; the monthly and overall estimates union those sketches.
    """
    sketch_cols = {"devices_est": ["device_id"], "keys_est": READING_KEY}
    daily = (
        readings.filter(has_key())
        .groupBy("dt")
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.hll_sketch_agg(F.xxhash64(*columns), _REGISTER_BITS).alias(name)
                for name, columns in sketch_cols.items()
            ),
        )
    )
    starts = {"day": F.col("dt"), "month": F.trunc("dt", "month"), "all": None}
    periods = explode_records(
        {"grain": grain, "start": start} for grain, start in starts.items()
    )
    return (
        daily.select("*", periods)
        .groupBy("grain", "start")
        .agg(
            F.coalesce("start", F.min("dt")).alias("period_start"),
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_cols
            ),
        )
        .drop("start")
    )


def find_heavy_hitter_devices(
    readings: DataFrame, share: float = 0.05, slack: float = 0.01
) -> DataFrame:
    """Return all devices with at least ``share`` of a batch's rows, and none below ``share - slack``.

    A frequent-items sketch per batch avoids shuffling all device ids. Its guaranteed error bound
    is set to ``slack / 4``, so a threshold of ``share - slack / 2`` satisfies both conditions.
    """
    if not 0 < slack < share:
        raise ValueError("the slack must lie between 0 and the share")
    max_candidates = math.ceil(1 / (share - slack))
    max_items_tracked = max(
        max_candidates, math.ceil(_FREQUENT_ITEMS_ERROR / (slack / 4))
    )
    top_devices = F.expr(
        f"approx_top_k(device_id, {max_candidates}, {max_items_tracked})"
    )
    return (
        readings.filter("device_id IS NOT NULL")
        .groupBy(F.col("dt").alias("batch_date"))
        .agg(F.count("*").alias("batch_rows"), top_devices.alias("heaviest"))
        .select("*", F.inline("heaviest").alias("device_id", "rows_est"))
        .filter(F.col("rows_est") >= F.col("batch_rows") * (share - slack / 2))
        .select("batch_date", "device_id", "batch_rows", "rows_est")
    )


def compute_heart_rate_percentiles(
    readings: DataFrame,
    devices: DataFrame,
    users: DataFrame,
    percentiles: Mapping[str, float],
) -> DataFrame:
    """Compute the named percentiles of silver heart rates per age band and UTC hour of day.

    Silver allows only 221 heart rate values, so a histogram is exact and smaller than a quantile
    sketch. It also bounds the rows per device in the joins and the size of each window partition.
    """
    window = Window.partitionBy("age_band", "hour_of_day")
    hour = utc_hour("ts").alias("hour_of_day")
    per_device = readings.groupBy("device_id", hour, "heart_rate").count()
    histogram = (
        attach_profile(attach_owner(per_device, devices), users)
        .groupBy("age_band", "hour_of_day", "heart_rate")
        .agg(F.sum("count").alias("count"))
    )
    cdf = F.sum("count").over(window.orderBy("heart_rate")) / F.sum("count").over(
        window
    )
    return (
        histogram.withColumn("reached", cdf)
        .groupBy("age_band", "hour_of_day")
        .agg(
            F.sum("count").alias("readings"),
            *(
                F.min(F.when(F.col("reached") >= quantile, F.col("heart_rate"))).alias(
                    name
                )
                for name, quantile in percentiles.items()
            ),
        )
    )
