"""Derive the tables that loading all of a dataset's batches would produce."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.days import DayRange, timestamp_in_days, add_days
from fleetlake.functions.tracks import track_of
from fleetlake.operators import drift, metrics, quality
from fleetlake.operators.dedup import Period, Transform, has_key_skew
from fleetlake.operators.frames import add_timestamp
from fleetlake.operators.readings import reporting_days, silver_readings
from fleetlake.operators.sessions import build_silver_sessions
from fleetlake.session import run_concurrently
from fleetlake.settings import HOT_DAYS, LOOKBACK_DAYS, OPTIONAL_COLUMNS
from fleetlake.sources.dataset import Batch, Dataset
from fleetlake.sources.lake import COLD_READINGS, READINGS, Lake, ScratchLake
from fleetlake.sources.scratch import materialize
from fleetlake.sources.tables import Table, TableSpec

READING_COLUMNS = (
    "device_id",
    "ts",
    "heart_rate",
    "steps",
    "spo2",
    "battery",
    "skin_temp",
    "batch_date",
)


class History(Dataset):
    """Silver and gold data derived from all batches at once, using the default load rules."""

    def readings(
        self, event_days: DayRange | None = None, layout: Transform | None = None
    ) -> DataFrame:
        """Return silver readings, with an optional ``event_days`` filter and ``layout``."""
        readings, devices = self._raw_for(event_days)
        return silver_readings(
            readings, devices, layout=layout, flooded=has_key_skew(readings)
        )

    def measures(
        self, event_days: DayRange | None = None, period: Period = track_of
    ) -> DataFrame:
        """Return silver readings without the optional columns, so the scan can prune them."""
        readings, devices = self._raw_for(event_days)
        measures_df = readings.drop(*OPTIONAL_COLUMNS)
        return silver_readings(
            measures_df, devices, flooded=has_key_skew(readings), period=period
        )

    def _raw_for(self, event_days: DayRange | None) -> tuple[DataFrame, DataFrame]:
        if event_days is None:
            return self.delivered("readings"), self.delivered("devices")
        last_batch_day = add_days(
            min(event_days.last, add_days(date.max, -LOOKBACK_DAYS)), LOOKBACK_DAYS
        )
        batch_days = DayRange(event_days.first, last_batch_day)
        readings = self.delivered("readings", batch_days).filter(
            timestamp_in_days("ts", event_days)
        )
        return readings, self.delivered("devices", batch_days)

    def sessions(self) -> DataFrame:
        """Return the silver sessions."""
        return build_silver_sessions(self.delivered("sessions"))

    def reporting_days(self) -> DataFrame:
        """Return the device-days with at least one silver reading."""
        return materialize(
            reporting_days(self.delivered("readings"), self.delivered("devices"))
        )

    def user_metrics(self) -> DataFrame:
        """Return user metrics for all days, attributed to each device's current owner."""
        return metrics.user_daily_metrics(
            self.measures(), self.sessions(), self.current("devices")
        )

    def device_health(self) -> DataFrame:
        """Return health metrics for currently registered devices across all days."""
        stats_df = materialize(metrics.aggregate_daily_device_stats(self.measures()))
        return metrics.device_health(stats_df, self.current("devices"), self.run_date)

    def tallies(self, count_columns: Sequence[str] = ()) -> DataFrame:
        """Return data quality counts per batch, including non-null counts for ``count_columns``."""
        track_counts_df = quality.compute_track_counts(
            self.delivered("readings"), counted=count_columns
        )
        counts_df = quality.compute_delivery_counts(
            track_counts_df, self.delivered("devices"), count_columns
        )
        return counts_df.filter("total_rows > 0")

    def quality_report(self) -> DataFrame:
        """Build the quality report for each batch from a single scan of the readings."""
        counts_df = materialize(self.tallies(OPTIONAL_COLUMNS))
        presence_columns = (F.nullifzero(name).alias(name) for name in OPTIONAL_COLUMNS)
        presence_df = counts_df.select(
            F.col("batch_date").alias("dt"), *presence_columns
        )
        return quality.quality_report(
            counts_df, drift.infer_column_additions(presence_df, OPTIONAL_COLUMNS)
        )

    @cached_property
    def first_skin_temp(self) -> date | None:
        """The date of the first batch with a non-null ``skin_temp``."""
        non_null_df = self.delivered("readings").filter("skin_temp IS NOT NULL")
        return non_null_df.agg(F.min("dt")).first()[0]

    def deliveries_before(self, day: date) -> Batch:
        """Return the batches before ``day``, dropping ``skin_temp`` if none of them populate it."""
        batch = self.deliveries(DayRange.before(day))
        if self.first_skin_temp is not None and self.first_skin_temp < day:
            return batch
        return batch._replace(readings=batch.readings.drop("skin_temp"))

    def store(self, spec: TableSpec, df: DataFrame) -> Table:
        """Write ``df`` to a table in a new scratch lake."""
        table = ScratchLake(self.spark)[spec]
        table.overwrite(df)
        return table

    def store_hot(self, lake: Lake, event_days: DayRange | None = None) -> Table:
        """Overwrite the hot table with silver readings, optionally filtered to ``event_days``."""
        silver_df = self.readings(event_days, READINGS.distribute)
        table = lake[READINGS]
        table.add_columns(silver_df.schema)
        table.overwrite(add_timestamp(silver_df, "loaded_at"), distributed=True)
        return table

    @property
    def first_hot_day(self) -> date:
        """The earliest date retained in the hot table after archiving on the run date."""
        return add_days(self.run_date, -HOT_DAYS)

    def store_tiers(self) -> Lake:
        """Create a scratch lake with all silver readings split into hot and cold tiers by age."""
        lake = ScratchLake(self.spark)
        cold_df = self.readings(
            DayRange.before(self.first_hot_day), COLD_READINGS.distribute
        )
        run_concurrently(
            self.spark,
            lambda: self.store_hot(lake, DayRange.since(self.first_hot_day)),
            lambda: lake[COLD_READINGS].overwrite(
                add_timestamp(cold_df, "archived_at"), distributed=True
            ),
        )
        return lake
