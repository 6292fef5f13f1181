"""Inject known faults into clean silver rows to verify that the data quality rules catch them.

The number of faults per day is exact. Row selection is deterministic for a given seed, regardless
of row order, partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.draws import random_int_between, normal
from fleetlake.functions.numbers import integer_divide, scale_count
from fleetlake.functions.times import utc_hour
from fleetlake.operators.frames import (
    broadcast_if_small,
    splittable_join,
    union_by_name,
)
from fleetlake.operators.metrics import READINGS_PER_DAY
from fleetlake.operators.running import shuffle_days_coarsely, shuffle_within_groups
from fleetlake.schemas import READING_KEY
from fleetlake.sources.scratch import materialize

ROW_FAULTS = ("duplicate", "out_of_range", "null_key", "orphan_device")

# Inclusive ranges of the invalid values injected by the out-of-range fault.
NEGATIVE_HEART_RATE_RANGE = (-49, -1)
HIGH_HEART_RATE_RANGE = (251, 299)
INVALID_SPO2_RANGE = (101, 110)

OUTAGE_DAYS_RANGE = (2, 5)
LATE_DAYS = 3
LATE_FROM_HOUR = 12

# Mean and standard deviation of the injected skin temperature, in Celsius.
SKIN_TEMP_MEAN_STDDEV = (33.5, 0.6)

_DEVICE_DAY_KEY = ["device_id", "event_date"]
_DEVICE_DELIVERY_KEY = ["device_id", "dt"]


def _to_fraction(rate: float) -> Fraction:
    """Convert ``rate`` to a fraction, removing floating-point representation error."""
    if rate < 0:
        raise ValueError("a fault rate cannot be negative")
    return Fraction(rate).limit_denominator(10**6)


def shuffle_readings(
    readings: DataFrame, seed: int, rate: float | None = None
) -> DataFrame:
    """Randomly rank each day's readings so that faults can be assigned at any rate.

    Passing ``rate`` yields the same faults while computing exact ranks for far fewer rows: those
    near a fault or variant boundary, and orphan rows, whose device IDs are derived from the rank.
    """
    if rate is None:
        return shuffle_within_groups(
            readings, ["event_date"], READING_KEY, seed, "row faults"
        )
    fraction = _to_fraction(rate)

    def needs_exact_rank(first: Column, last: Column, group_size: Column) -> Column:
        quota = scale_count(group_size, fraction)
        orphan_index = ROW_FAULTS.index("orphan_device")
        needed = (last > quota * orphan_index) & (first <= quota * (orphan_index + 1))
        for index in range(len(ROW_FAULTS)):
            for boundary in (
                quota * index + integer_divide(quota, 2),
                quota * (index + 1),
            ):
                needed |= (first <= boundary) & (boundary < last)
        return needed

    return shuffle_days_coarsely(
        readings, "event_date", READING_KEY, seed, "row faults", needs_exact_rank
    )


def assign_faults(shuffled: DataFrame, rate: float) -> DataFrame:
    """Assign each of the four row faults to a disjoint ``rate`` fraction of each day's readings.

    Adds ``fault`` (null for clean rows) and ``variant`` (0 for the first half of a fault's rows,
    1 for the rest) to the shuffled readings.
    """
    fraction = _to_fraction(rate)
    error_msg = f"at a rate of {rate} the {len(ROW_FAULTS)} kinds of fault do not fit into a day"
    if fraction * len(ROW_FAULTS) > 1:
        raise ValueError(error_msg)
    rows_per_fault = scale_count(F.col("group_size"), fraction)
    fits = rows_per_fault * len(ROW_FAULTS) <= F.col("group_size")
    with_quota = shuffled.withColumn(
        "quota", F.when(fits, rows_per_fault).otherwise(F.raise_error(error_msg))
    )
    rank, quota = F.col("draw"), F.col("quota")
    fault = F.coalesce(
        *(F.when(rank <= quota * n, name) for n, name in enumerate(ROW_FAULTS, 1))
    )
    is_second_half = F.try_mod(rank - 1, quota) >= integer_divide(quota, 2)
    assigned = with_quota.withColumns(
        {"fault": fault, "variant": is_second_half.cast("int")}
    )
    return assigned.drop("quota")


def _unknown_device_id(devices: DataFrame) -> Column:
    """Build an ID unique within a day. It sorts after all registered IDs, so it cannot collide."""
    max_id = devices.agg(F.max("device_id")).scalar()
    return F.concat_ws("-", max_id, F.lit("unknown"), "draw")


def apply_faults(assigned: DataFrame, devices: DataFrame, seed: int) -> DataFrame:
    """Apply each row's fault, keeping its original key in ``source_device_id``, ``source_ts``."""

    def has_fault(fault: str, variant: int) -> Column:
        return (F.col("fault") == fault) & (F.col("variant") == variant)

    def random_int(bounds: tuple[int, int]) -> Column:
        return random_int_between(seed, f"value in {bounds}", READING_KEY, *bounds)

    invalid_heart_rate = F.when(
        random_int((0, 1)) == 0, random_int(NEGATIVE_HEART_RATE_RANGE)
    ).otherwise(random_int(HIGH_HEART_RATE_RANGE))
    overrides = {
        "device_id": F.when(has_fault("null_key", 0), None).when(
            F.col("fault") == "orphan_device", _unknown_device_id(devices)
        ),
        "ts": F.when(has_fault("null_key", 1), None),
        "heart_rate": F.when(has_fault("out_of_range", 0), invalid_heart_rate),
        "spo2": F.when(has_fault("out_of_range", 1), random_int(INVALID_SPO2_RANGE)),
    }
    return assigned.withColumns(
        {
            **{f"source_{name}": F.col(name) for name in READING_KEY},
            **{name: expr.otherwise(F.col(name)) for name, expr in overrides.items()},
            "copies": F.when(F.col("fault") == "duplicate", 2).otherwise(1),
        }
    ).drop("draw", "group_size", "variant")


def inject_row_faults(
    readings: DataFrame, devices: DataFrame, rate: float, seed: int
) -> DataFrame:
    """Return one row per clean reading with its ``fault``, post-injection values and ``copies``."""
    shuffled = shuffle_readings(readings, seed, rate)
    return apply_faults(assign_faults(shuffled, rate), devices, seed)


def count_faults(injected: DataFrame) -> DataFrame:
    """Count each day's input rows (``clean_rows``) and how many received each fault."""
    return injected.groupBy("event_date").agg(
        F.count("*").alias("clean_rows"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ROW_FAULTS),
    )


def to_raw_deliveries(injected: DataFrame) -> DataFrame:
    """Convert to raw batches by event date, exploding duplicates and dropping metadata columns."""
    exploded = injected.withColumn(
        "copies", F.explode(F.array_repeat("copies", "copies"))
    )
    metadata_columns = (
        "copies",
        "fault",
        "batch_date",
        *(f"source_{name}" for name in READING_KEY),
    )
    return exploded.drop(*metadata_columns).withColumnRenamed("event_date", "dt")


def delay_rows(
    readings: DataFrame, rate: float, seed: int, days: int = LATE_DAYS
) -> DataFrame:
    """Delay the afternoon readings of enough devices per day to make about ``rate`` of rows late.

    Adds ``device_drawn`` and ``delivery_date``. ``readings`` is scanned twice: the sampled devices
    are materialized first so that Spark sees their small size and can avoid shuffling the readings.
    """
    counts = readings.groupBy(*_DEVICE_DAY_KEY).agg(F.count("*").alias("readings"))
    shuffled = shuffle_within_groups(
        counts, ["event_date"], ["device_id"], seed, "delay", "readings"
    )
    sample_size = scale_count(
        F.col("readings_overall"), _to_fraction(rate) / (READINGS_PER_DAY // 2)
    )
    sampled = shuffled.filter(F.col("draw") <= sample_size).select(
        *_DEVICE_DAY_KEY, F.lit(True).alias("device_drawn")
    )
    is_late = F.col("device_drawn") & (utc_hour("ts") >= LATE_FROM_HOUR)
    return (
        splittable_join(readings, materialize(sampled), _DEVICE_DAY_KEY, "left")
        .fillna({"device_drawn": False})
        .withColumn(
            "delivery_date",
            F.date_add("event_date", F.when(is_late, days).otherwise(0)),
        )
    )


def sample_outages(readings: DataFrame, rate: float, seed: int) -> DataFrame:
    """Sample ``rate / 4`` of the devices on each ``dt`` to start an outage of random duration."""
    device_days = readings.select(*_DEVICE_DELIVERY_KEY).distinct()
    shuffled = shuffle_within_groups(device_days, ["dt"], ["device_id"], seed, "outage")
    duration = random_int_between(
        seed, "outage length", _DEVICE_DELIVERY_KEY, *OUTAGE_DAYS_RANGE
    )
    sampled = shuffled.filter(
        F.col("draw") <= scale_count(F.col("group_size"), _to_fraction(rate) / 4)
    )
    return sampled.select(*_DEVICE_DELIVERY_KEY, duration.alias("outage_days"))


def drop_outage_rows(df: DataFrame, outages: DataFrame) -> DataFrame:
    """Drop rows whose ``dt`` falls within an outage of their device, leaving the rest unchanged."""
    outage_dates = F.sequence("dt", F.date_add("dt", F.col("outage_days") - 1))
    outage_keys = broadcast_if_small(
        outages.select("device_id", F.explode(outage_dates).alias("dt"))
    )
    return splittable_join(df, outage_keys, _DEVICE_DELIVERY_KEY, "left_anti").select(
        *df.columns
    )


def summarize_outage_impact(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], outages: DataFrame
) -> DataFrame:
    """Count each entity's rows before and after outage injection, per device-day with readings.

    ``outage_days`` is the duration of the outage starting on that day, if any.
    """
    stages = {f"{entity}_before": df for entity, df in before.items()}
    stages |= {f"{entity}_after": df for entity, df in after.items()}
    tagged = union_by_name(
        df.select(*_DEVICE_DELIVERY_KEY, F.lit(name).alias("stage"))
        for name, df in stages.items()
    )
    return (
        tagged.groupBy(*_DEVICE_DELIVERY_KEY)
        .agg(*(F.count_if(F.col("stage") == name).alias(name) for name in stages))
        .filter("readings_before > 0")
        .join(outages, _DEVICE_DELIVERY_KEY, "left")
        .select(*_DEVICE_DELIVERY_KEY, "outage_days", *stages)
    )


def inject_skin_temp(readings: DataFrame, start_date: date, seed: int) -> DataFrame:
    """Append a ``skin_temp`` column to raw readings, populated from ``start_date`` onward.

    It is null in earlier batches, and the landing zone omits it on days where it is entirely null.
    """
    tenths = F.rint(
        normal(seed, "skin_temp", readings.columns, *SKIN_TEMP_MEAN_STDDEV) * 10
    )
    return readings.withColumn(
        "skin_temp", F.when(F.col("dt") >= start_date, tenths / 10)
    )
