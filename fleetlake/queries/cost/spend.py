"""Cost ledger, trend, budget and forecast queries, using list prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import spend
from fleetlake.plans.gold import Metering, record_cost
from fleetlake.queries.clock import AS_OF
from fleetlake.sources.dataset import Dataset
from fleetlake.sources.lake import COST_DAILY, ScratchLake

MONTHLY_BUDGET_USD = 1.0


def cost_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the query and storage cost ledger, reprocess its latest day and return the result."""
    cost_inputs = Metering.of(Dataset(spark, data_dir))
    lake = ScratchLake(spark)
    ledger = lake[COST_DAILY]
    ledger.overwrite(spend.build_cost_ledger(*cost_inputs))
    if days := ledger.days():
        record_cost(lake, cost_inputs, days[-1:])
    return ledger.read().select(*spend.LEDGER_KEY, "value", "unit")


def cost_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected rows missing from each day's ledger."""
    return spend.find_missing_ledger_rows(
        spend.build_cost_ledger(*Metering.of(Dataset(spark, data_dir)))
    )


def month_cost_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return query count, billed GiB and cost per day and origin for the as-of month."""
    return spend.compute_month_cost_by_origin(
        Dataset(spark, data_dir).table("query_jobs"), AS_OF.date()
    )


def billed_bytes_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily billed bytes for scheduled and manual queries."""
    return spend.compute_billed_bytes_trend(
        Dataset(spark, data_dir).table("query_jobs")
    )


def month_to_date_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative query cost within each month against the 1 TiB free tier."""
    return spend.compute_month_to_date_cost(
        Dataset(spark, data_dir).table("query_jobs")
    )


def storage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active storage bytes per layer and day."""
    return spend.storage_trend(Dataset(spark, data_dir).table("table_partitions"))


def budget_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each month's query cost first reaches 50% or 100% of budget, or is forecast to."""
    return spend.find_budget_breaches(
        Dataset(spark, data_dir).table("query_jobs"), MONTHLY_BUDGET_USD
    )


def query_cost_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily query cost per origin for the next 30 days using a linear trend."""
    return spend.forecast_query_cost(Dataset(spark, data_dir).table("query_jobs"))
