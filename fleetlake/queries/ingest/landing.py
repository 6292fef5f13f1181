"""Landing zone queries: write and read raw batches, and load the device and user registries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.days import DayRange, add_days
from fleetlake.functions.times import utc_day
from fleetlake.operators import registry
from fleetlake.operators.frames import union_by_name
from fleetlake.plans.silver import load_registries
from fleetlake.queries.history import History
from fleetlake.schemas import ENTITIES, INPUT_TABLES
from fleetlake.session import map_concurrently
from fleetlake.sources.dataset import Dataset, get_day_range
from fleetlake.sources.lake import DEVICES, USERS, ScratchLake
from fleetlake.sources.landing import LandingZone, batch_days
from fleetlake.sources.tables import TableSpec

STAGED_READINGS = TableSpec(
    "staged_readings", INPUT_TABLES["bronze_readings"], "event_date"
)


def land_daily_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all batches, rerun the latest, and return row and column counts per entity and day."""
    dataset = Dataset(spark, data_dir)
    zone = LandingZone.scratch(spark)

    def land_entity(entity: str) -> DataFrame:
        raw_df = dataset.delivered(entity)
        zone.land(entity, raw_df)
        zone.land(entity, raw_df, [get_day_range(raw_df, "dt").last])
        stats_df = zone.describe(entity)
        return stats_df.select(
            F.lit(entity).alias("entity"), "dt", "row_count", "column_count"
        )

    return union_by_name(map_concurrently(spark, land_entity, ENTITIES))


def landing_scan_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 30 landed days before the run date as one batch and return counts per entity."""
    dataset = Dataset(spark, data_dir)
    zone = LandingZone.scratch(spark)
    zone.land_batch(dataset.deliveries())
    month = DayRange(add_days(dataset.run_date, -30), add_days(dataset.run_date, -1))

    def count_rows(entity: str, df: DataFrame) -> DataFrame:
        default_count = F.lit(0 if entity == "readings" else None).cast("bigint")
        skin_temp_count = (
            F.count("skin_temp") if "skin_temp" in df.columns else default_count
        )
        return df.agg(
            F.lit(entity).alias("entity"),
            F.count("*").alias("row_count"),
            F.count_distinct("dt").alias("day_count"),
            skin_temp_count.alias("with_skin_temp"),
        )

    return union_by_name(
        count_rows(*item) for item in zone.read_entities(batch_days(month)).items()
    )


def partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw readings by event date and report rows, files, size and age per partition."""
    history = History(spark, data_dir)
    staged_df = history.delivered("readings").withColumn("event_date", utc_day("ts"))
    return history.store(STAGED_READINGS, staged_df).inventory()


def dimension_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the last two registry snapshots in order and return devices joined with their users."""
    dataset = Dataset(spark, data_dir)
    lake = ScratchLake(spark)
    for day in DayRange.lookback(
        get_day_range(dataset.delivered("devices"), "dt").last, 1
    ):
        load_registries(
            lake, dataset.delivered("devices", [day]), dataset.delivered("users", [day])
        )
    return registry.join_devices_and_users(lake[DEVICES].read(), lake[USERS].read())


def registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices added, removed or changed in each registry snapshot."""
    return registry.detect_registry_changes(
        Dataset(spark, data_dir).delivered("devices")
    )
