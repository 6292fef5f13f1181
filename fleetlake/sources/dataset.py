"""Readers for the input tables: raw batches, and warehouse and cold store logs."""

from __future__ import annotations

from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.days import DayRange, Days, date_in_days
from fleetlake.schemas import ENTITIES, INPUT_TABLES
from fleetlake.session import tune_partition_sizes

# Fallback date for an empty table, so that filters based on its latest date match no rows.
_SENTINEL_DATE = date(1970, 1, 1)

# A reading takes about 4 bytes on disk but 130 in a sort, so default-sized splits would spill.
_READING_BYTES_PER_TASK = 10 << 20


class Batch(NamedTuple):
    """DataFrames for the four entities over one or more batch dates, identified by ``dt``."""

    readings: DataFrame
    sessions: DataFrame
    devices: DataFrame
    users: DataFrame

    def on(self, days: Days) -> Batch:
        """Filter every entity to the batch dates in ``days``."""
        date_filter = date_in_days("dt", days)
        return Batch(*(df.filter(date_filter) for df in self))

    def as_one_delivery(self, day: date) -> Batch:
        """Set the batch date of all facts to ``day`` and keep only that day's registry snapshots."""
        return self.on([day])._replace(
            readings=self.readings.withColumn("dt", F.lit(day)),
            sessions=self.sessions.withColumn("dt", F.lit(day)),
        )


class Dataset:
    """Reader for ``<folder>/<name>.parquet`` files or directories, using explicit schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        """Read one of the tables in :data:`fleetlake.schemas.INPUT_TABLES`."""
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def delivered(self, entity: str, days: Days | None = None) -> DataFrame:
        """Read an entity's bronze table, optionally filtered to the batch dates in ``days``."""
        df = self.table(f"bronze_{entity}")
        if entity == "readings":
            size_bytes = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
            tune_partition_sizes(
                self.spark, int(str(size_bytes)), _READING_BYTES_PER_TASK
            )
        return df if days is None else df.filter(date_in_days("dt", days))

    def deliveries(self, days: Days | None = None) -> Batch:
        """Read all four bronze tables, optionally filtered to the batch dates in ``days``."""
        return Batch(*(self.delivered(entity, days) for entity in ENTITIES))

    @cached_property
    def delivery_span(self) -> DayRange:
        """The inclusive date range from the first to the latest batch of readings."""
        return get_day_range(self.delivered("readings"), "dt")

    @property
    def run_date(self) -> date:
        """The date of the latest batch of readings."""
        return self.delivery_span.last

    def current(self, registry: str) -> DataFrame:
        """Return the ``devices`` or ``users`` snapshot for the run date."""
        return self.delivered(registry, [self.run_date])

    def latest_capture(self) -> DataFrame:
        """Return the latest snapshot of the warehouse's partition metadata."""
        partitions_df = self.table("table_partitions")
        return partitions_df.filter(
            date_in_days(
                "captured_on", [get_day_range(partitions_df, "captured_on").last]
            )
        )


def get_day_range(df: DataFrame, column: str) -> DayRange:
    """Collect the minimum and maximum dates in ``column``, so they can prune later scans."""
    min_date, max_date = df.agg(F.min(column), F.max(column)).first()
    return DayRange(min_date or _SENTINEL_DATE, max_date or _SENTINEL_DATE)
