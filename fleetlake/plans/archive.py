"""Archive job that moves old readings from the hot silver table to the cold table."""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.days import DayRange, Days, collect_distinct_days, date_in_days, add_days
from fleetlake.functions.records import null_safe_equal
from fleetlake.operators.frames import (
    align_schema,
    first_per_key,
    union_by_name,
    add_timestamp,
)
from fleetlake.schemas import READING_KEY, get_value_columns
from fleetlake.session import run_concurrently
from fleetlake.settings import HOT_DAYS
from fleetlake.sources.lake import COLD_READINGS, READINGS, Lake
from fleetlake.sources.scratch import materialize
from fleetlake.sources.tables import Table

WRITE_MODES = ("merge", "replace")


class ArchiveMismatchError(RuntimeError):
    """Raised when the cold copy does not match its source, so the source must not be purged."""


class ArchiveResult(NamedTuple):
    """The days archived by a run and their total row count."""

    days: list[date]
    row_count: int


def get_days_to_archive(
    lake: Lake, run_date: date, hot_days: int = HOT_DAYS
) -> list[date]:
    """Return the days in the hot table that are more than ``hot_days`` before ``run_date``."""
    return lake[READINGS].days(DayRange.before(add_days(run_date, -hot_days)))


def copy_to_cold(
    cold: Table, readings: DataFrame, days: Days, mode: str = "merge"
) -> None:
    """Write the silver readings of ``days`` to the cold table and verify the copy.

    An archived day may reappear with only its late-arriving rows. ``merge`` preserves that day's
    other keys and any version from a later batch, and skips unchanged partitions. ``replace``
    overwrites the partition with the new rows. Partitions outside ``days`` are not modified.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    cold.add_columns(readings.select(*get_value_columns(readings.columns)).schema)
    now = datetime.now(timezone.utc)
    df = align_schema(add_timestamp(readings, "archived_at", now), cold.schema)
    if mode == "merge":
        df, days = _find_unarchived_rows(cold, df, days)
        cold.upsert(df, days)
    else:
        cold.replace(df, days)
    verify_copy(df, cold.scan(days).filter(F.col("archived_at") == now))


def _find_unarchived_rows(
    cold: Table, df: DataFrame, days: Days
) -> tuple[DataFrame, Days]:
    """Return the rows with no identical or newer version in the cold table, and their days."""
    shared_days = cold.days(days)
    if not shared_days:
        return df, days
    compare_cols = [name for name in df.columns if name != "archived_at"]
    is_archived = null_safe_equal("new", "old", READING_KEY) & (
        null_safe_equal("new", "old", compare_cols)
        | F.expr("old.batch_date > new.batch_date")
    )
    sides = df.filter(date_in_days("event_date", shared_days)), cold.scan(shared_days)
    mismatched_days = list(
        _find_mismatched_days(*(side.select(compare_cols) for side in sides))
    )
    incoming = df.filter(date_in_days("event_date", mismatched_days)).alias("new")
    changes = materialize(
        incoming.join(cold.scan(mismatched_days).alias("old"), is_archived, "left_anti")
    )
    changed_days = (
        set(days)
        .difference(shared_days)
        .union(collect_distinct_days(changes, "event_date"))
    )
    return (
        df.filter(~date_in_days("event_date", shared_days)).unionByName(changes),
        changed_days,
    )


def verify_copy(source: DataFrame, target: DataFrame) -> None:
    """Check that two sets of readings have the same row count and checksum for each day.

    The checksum covers keys and values, and neither side has to be shuffled to compute it.

    Raises:
        ArchiveMismatchError: If any day differs.
    """
    if mismatches := _find_mismatched_days(source, target):
        details = (
            f"{day} ({missing} rows missing)"
            for day, missing in sorted(mismatches.items())
        )
        raise ArchiveMismatchError(f"the cold copy differs on {', '.join(details)}")


def _find_mismatched_days(source: DataFrame, target: DataFrame) -> dict[date, int]:
    """Map each day whose row count or checksum differs to its source minus target row count."""

    def hash_rows(df: DataFrame, sign: int) -> DataFrame:
        digest = F.xxhash64(*source.columns, *map(F.isnull, source.columns))
        return df.select(
            "event_date", F.lit(sign).alias("sign"), digest.alias("digest")
        )

    mismatches = (
        union_by_name([hash_rows(source, 1), hash_rows(target, -1)])
        .groupBy("event_date")
        .agg(F.sum("sign").alias("missing_rows"), F.bit_xor("digest").alias("residue"))
        .filter("missing_rows != 0 OR residue != 0")
        .collect()
    )
    return {day: missing for day, missing, _ in mismatches}


def run_archive(
    lake: Lake, run_date: date, hot_days: int = HOT_DAYS, chunk_days: int | None = None
) -> ArchiveResult:
    """Move days past the hot retention period to the cold table and return what was moved.

    A day is deleted from the hot table only after its copy is verified and readable through the
    cold table's name. If a run is interrupted in between, the day stays in both tiers and the next
    run verifies it without copying it again. All days are written at once, unless ``chunk_days``
    splits them into chunks so that a rerun can resume partway.
    """
    hot = lake[READINGS]
    due_days = get_days_to_archive(lake, run_date, hot_days)
    chunk_size = chunk_days or len(due_days) or 1
    row_count = 0
    for start in range(0, len(due_days), chunk_size):
        chunk = due_days[start : start + chunk_size]
        df = hot.scan(chunk)
        copy_chunk = partial(
            copy_to_cold, lake[COLD_READINGS].taking_distributed_rows(), df, chunk
        )
        row_count += run_concurrently(lake.spark, df.count, copy_chunk)[0]
        hot.clear(chunk)
    return ArchiveResult(due_days, row_count)


def read_tiers(lake: Lake, days: Days) -> DataFrame:
    """Union the hot and cold readings for ``days``, tagging each row with its ``tier``."""
    hot = lake[READINGS].scan(days).drop("loaded_at").withColumn("tier", F.lit("hot"))
    cold = (
        lake[COLD_READINGS]
        .scan(days)
        .drop("archived_at")
        .withColumn("tier", F.lit("cold"))
    )
    return union_by_name([hot, cold], fill_missing=True)


def read_history(lake: Lake, days: Days) -> DataFrame:
    """Read ``days`` deduplicated across tiers, preferring the later batch, then the hot tier."""
    df = read_tiers(lake, days)
    shared_days = lake[COLD_READINGS].days(lake[READINGS].days(days))
    if not shared_days:
        return df
    is_shared_day = date_in_days("event_date", shared_days)
    order_by = [F.desc("batch_date"), F.col("tier") == "cold"]
    deduplicated = first_per_key(df.filter(is_shared_day), READING_KEY, order_by)
    return df.filter(~is_shared_day).unionByName(deduplicated)
