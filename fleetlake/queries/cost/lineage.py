"""Upstream and downstream table lineage queries based on the job log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import lineage
from fleetlake.sources.dataset import Dataset


def failed_build_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables to block each day because they are downstream of a failed build."""
    return lineage.compute_failed_build_impact(
        Dataset(spark, data_dir).table("query_jobs")
    )


def upstream_build_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bytes billed to build each table and all of its upstream dependencies."""
    return lineage.compute_upstream_build_cost(
        Dataset(spark, data_dir).table("query_jobs")
    )
