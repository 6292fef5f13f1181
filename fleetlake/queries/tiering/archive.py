"""Queries that archive readings to the cold tier, each run end to end on a scratch lake."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.days import ALL_DAYS, DayRange, collect_distinct_days, add_days
from fleetlake.operators.dashboards import monthly_row_counts
from fleetlake.operators.dedup import has_key_skew
from fleetlake.operators.frames import union_by_name, add_timestamp
from fleetlake.operators.readings import silver_readings
from fleetlake.plans import archive
from fleetlake.queries.history import READING_COLUMNS, History
from fleetlake.session import run_concurrently, map_concurrently
from fleetlake.sources.lake import COLD_READINGS, ScratchLake
from fleetlake.sources.scratch import materialize


def archive_to_cold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both tiers after two archive runs 60 days apart, the second interrupted and resumed."""
    history = History(spark, data_dir)
    lake = ScratchLake(spark)
    hot_table = history.store_hot(lake)
    archive.run_archive(lake, history.run_date)
    second_run_date = add_days(history.run_date, 60)
    # Simulate a run that is interrupted after the copy but before the purge.
    due_days = archive.get_days_to_archive(lake, second_run_date)
    archive.copy_to_cold(
        lake[COLD_READINGS].taking_distributed_rows(),
        hot_table.scan(due_days),
        due_days,
    )
    archive.run_archive(lake, second_run_date)
    return archive.read_tiers(lake, ALL_DAYS).select("tier", *READING_COLUMNS)


def archive_replayed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the latest batch's late rows in merge and replace modes; summarize cold partitions."""
    history = History(spark, data_dir)
    lake = ScratchLake(spark)
    run_date = history.run_date
    earlier = history.deliveries(DayRange.before(run_date))
    latest = history.deliveries([run_date])
    cold_tables = {
        mode: lake[replace(COLD_READINGS, name=f"cold_{mode}")]
        for mode in archive.WRITE_MODES
    }
    layout = COLD_READINGS.distribute
    is_skewed = has_key_skew(earlier.readings)
    archived_df = silver_readings(
        earlier.readings, earlier.devices, layout=layout, flooded=is_skewed
    )
    cold_tables["merge"].overwrite(
        add_timestamp(archived_df, "archived_at"), distributed=True
    )
    cold_tables["replace"].overwrite(cold_tables["merge"].read(), distributed=True)
    latest_silver_df = silver_readings(latest.readings, latest.devices)
    late_df = materialize(latest_silver_df.filter(F.col("event_date") < run_date))
    late_days = collect_distinct_days(late_df, "event_date")

    def archive_and_summarize(mode: str) -> DataFrame:
        archive.copy_to_cold(cold_tables[mode], late_df, late_days, mode)
        per_day = (
            cold_tables[mode]
            .read()
            .groupBy(F.lit(mode).alias("write_mode"), "event_date")
        )
        return per_day.agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("batch_date") == run_date).alias("replayed_rows"),
            F.sum("heart_rate").alias("hr_sum"),
        )

    return union_by_name(map_concurrently(spark, archive_and_summarize, cold_tables))


def tier_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by tier and month, refreshing the cold table as new files are written."""
    history = History(spark, data_dir)
    lake = ScratchLake(spark)
    last_cold_week = DayRange.lookback(add_days(history.first_hot_day, -1), 6)

    def populate_cold_table() -> None:
        for days in (DayRange.before(last_cold_week.first), last_cold_week):
            archived_df = add_timestamp(history.readings(days), "archived_at")
            COLD_READINGS.write_files(archived_df, lake.folder(COLD_READINGS))
            lake[COLD_READINGS].refresh()

    run_concurrently(
        spark,
        populate_cold_table,
        lambda: history.store_hot(lake, DayRange.since(history.first_hot_day)),
    )
    return monthly_row_counts(archive.read_tiers(lake, ALL_DAYS))
