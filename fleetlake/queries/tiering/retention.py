"""Retention queries: find warehouse and cold store data to archive, expire or delete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.days import add_days
from fleetlake.operators import retention
from fleetlake.operators.frames import add_timestamp
from fleetlake.operators.spend import build_cost_ledger
from fleetlake.plans import archive, gold, purge, silver
from fleetlake.plans.cleanup import ColdStoreMetadata, run_cleanup
from fleetlake.queries.clock import AS_OF
from fleetlake.queries.history import History
from fleetlake.session import run_concurrently
from fleetlake.sources.dataset import Dataset
from fleetlake.sources.lake import COST_DAILY, QUALITY_REPORT, ScratchLake


def archive_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each silver table's daily partitions older than 90 days, in chunks of seven."""
    return retention.build_archive_plan(Dataset(spark, data_dir).latest_capture())


def archive_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each old silver partition has a same-size cold copy and is safe to purge."""
    dataset = Dataset(spark, data_dir)
    metadata = ColdStoreMetadata.of(dataset)
    return retention.compute_archive_status(
        dataset.latest_capture(), metadata.snapshots, metadata.manifests
    )


def expire_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily partitions older than 400 days."""
    return retention.find_expired_partitions(Dataset(spark, data_dir).latest_capture())


def snapshot_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the current and expired snapshots of each cold table."""
    flagged_df = retention.flag_expired_snapshots(
        Dataset(spark, data_dir).table("cold_snapshots"), AS_OF
    )
    return flagged_df.select(
        "snapshot_id", "table_name", "committed_at", "is_current", "expired"
    )


def orphan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cold store files that no retained snapshot references and that are safe to delete."""
    return retention.orphan_files(
        *ColdStoreMetadata.of(Dataset(spark, data_dir)), AS_OF
    )


def missing_cold_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files currently referenced by a cold table but missing from the object listing."""
    return retention.find_missing_files(*ColdStoreMetadata.of(Dataset(spark, data_dir)))


def cold_commit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days each cold commit added or rewrote, and whether rewrites can be rolled back."""
    return retention.summarize_commit_changes(
        *ColdStoreMetadata.of(Dataset(spark, data_dir)), AS_OF
    )


def retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and archive all tables, purge as of 370 days later, and report deletions per day."""
    history = History(spark, data_dir)
    lake = ScratchLake(spark)
    ledger_df = build_cost_ledger(
        history.table("query_jobs"), history.table("table_partitions")
    )
    run_concurrently(
        spark,
        lambda: silver.rebuild_facts(lake, history.deliveries()),
        lambda: lake[QUALITY_REPORT].overwrite(
            add_timestamp(history.quality_report(), "checked_at")
        ),
        lambda: lake[COST_DAILY].overwrite(ledger_df),
    )
    gold.rebuild_metrics(lake, history.current("devices"), history.run_date)
    archive.run_archive(lake, history.run_date)
    return purge.run_purge(lake, add_days(history.run_date, 370))


def cold_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run cold store maintenance and summarize expirations and reclaimable storage per table."""
    return run_cleanup(
        ScratchLake(spark), ColdStoreMetadata.of(Dataset(spark, data_dir)), AS_OF
    )
