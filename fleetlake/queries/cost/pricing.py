"""Cost optimization estimates based on warehouse logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import pricing
from fleetlake.operators.retention import compute_live_table_sizes, orphan_files
from fleetlake.plans.cleanup import ColdStoreMetadata
from fleetlake.queries.clock import AS_OF
from fleetlake.sources.dataset import Dataset


def minimum_billing_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overhead that the per-table billing minimum adds to bytes processed."""
    return pricing.compute_minimum_billing_overhead(
        Dataset(spark, data_dir).table("query_jobs")
    )


def scan_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bytes scanned for each requested date range and flag requests over the limit."""
    dataset = Dataset(spark, data_dir)
    return pricing.scan_estimate(
        dataset.table("scan_requests"), dataset.latest_capture()
    )


def storage_class_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly cost per cold table and storage class, at 40x size with 1/9 of it read."""
    dataset = Dataset(spark, data_dir)
    sizes_df = compute_live_table_sizes(
        dataset.table("cold_snapshots"), dataset.table("cold_manifests")
    )
    return pricing.compare_storage_classes(sizes_df, scale=40, read_share=1 / 9)


def archive_cutoff_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five archive cutoffs by the storage cost and reads that would shift to cold storage."""
    dataset = Dataset(spark, data_dir)
    partitions_df = dataset.latest_capture()
    requests_df = dataset.table("scan_requests")
    return pricing.compare_archive_cutoffs(
        partitions_df, requests_df, (30, 60, 90, 180, 365)
    )


def early_deletion_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the early deletion fees that cold storage cleanup would incur per storage class."""
    orphan_files_df = orphan_files(
        *ColdStoreMetadata.of(Dataset(spark, data_dir)), AS_OF
    )
    return pricing.estimate_early_deletion_fees(orphan_files_df, AS_OF)


def billing_model_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table's monthly storage cost under logical, physical and cold billing."""
    return pricing.compare_billing_models(Dataset(spark, data_dir).latest_capture())


def materialization_break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly query count at which materializing each dashboard becomes cheaper."""
    return pricing.compute_materialization_break_even(
        Dataset(spark, data_dir).table("query_jobs")
    )


def workload_run_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median elapsed time and slot time per dashboard and execution mode."""
    return pricing.workload_run_medians(Dataset(spark, data_dir).table("query_jobs"))
