"""Warehouse cost reporting: the daily ledger, trends, budgets and forecasts.

The first aggregation reduces the job log and the partition captures to a few rows per day.
All later steps work on those rows, so their input size is bounded by the number of days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.numbers import zero_if_null, total
from fleetlake.functions.records import explode_records
from fleetlake.functions.times import utc_day
from fleetlake.settings import GIB, LAYERS, LIST_PRICES, TIB, Prices

# Scheduled jobs run under email addresses with this prefix; all other jobs are manual.
SCHEDULED_ACCOUNT_PREFIX = "pipeline-runner"
SCHEDULED, MANUAL = "pipeline", "manual"

# The ledger's metrics and their units.
QUERY_METRICS = {
    "queries": "count",
    "bytes_processed": "bytes",
    "bytes_billed": "bytes",
    "estimated_cost": "usd",
}
STORAGE_METRICS = {
    "active_logical_bytes": "bytes",
    "long_term_logical_bytes": "bytes",
    "estimated_monthly_cost": "usd",
}

LEDGER_KEY = ("cost_date", "category", "component", "metric")

# The (category, component, metric) entries required for every day in the ledger.
REQUIRED_ENTRIES = (
    *(("query", SCHEDULED, metric) for metric in QUERY_METRICS),
    *(("storage", layer, metric) for layer in LAYERS for metric in STORAGE_METRICS),
)


def filter_finished_queries(jobs: DataFrame) -> DataFrame:
    """Return finished queries, including failed ones, with ``cost_date`` and ``origin`` added."""
    is_scheduled = F.col("user_email").startswith(SCHEDULED_ACCOUNT_PREFIX)
    return jobs.filter("job_type = 'QUERY' AND state = 'DONE'").withColumns(
        {
            "cost_date": utc_day("creation_time"),
            "origin": F.when(is_scheduled, SCHEDULED).otherwise(MANUAL),
        }
    )


def query_cost_usd(billed_bytes: Column, prices: Prices = LIST_PRICES) -> Column:
    """Convert ``billed_bytes`` to a query cost in USD."""
    return billed_bytes / TIB * prices.query_per_tib


def aggregate_query_usage(jobs: DataFrame) -> DataFrame:
    """Count queries and sum bytes per day and origin; a sum is null if no job was metered."""
    return (
        filter_finished_queries(jobs)
        .groupBy("cost_date", "origin")
        .agg(
            F.count("*").alias("queries"),
            F.sum("total_bytes_processed").alias("bytes_processed"),
            F.sum("total_bytes_billed").alias("bytes_billed"),
        )
    )


def compute_query_cost_by_origin(
    jobs: DataFrame, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Add cost to :func:`aggregate_query_usage`, filling null bytes with 0. Supports streaming."""
    usage = aggregate_query_usage(jobs).fillna(0, ["bytes_processed", "bytes_billed"])
    return usage.withColumn(
        "estimated_cost", query_cost_usd(F.col("bytes_billed"), prices)
    )


def _stored_bytes(layer: str, tier: str) -> Column:
    in_layer_and_tier = (F.col("dataset") == layer) & (F.col("storage_tier") == tier)
    return total("total_logical_bytes", in_layer_and_tier)


def compute_storage_cost_by_layer(
    partitions: DataFrame, cost_dates: DataFrame, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Compute bytes and monthly cost per layer for each capture date and each of ``cost_dates``."""
    layers = explode_records(
        {
            "layer": layer,
            "active_logical_bytes": _stored_bytes(layer, "ACTIVE"),
            "long_term_logical_bytes": _stored_bytes(layer, "LONG_TERM"),
        }
        for layer in LAYERS
    )
    captures = partitions.withColumnRenamed("captured_on", "cost_date")
    with_all_dates = captures.unionByName(cost_dates, allowMissingColumns=True)
    active = F.col("active_logical_bytes") * prices.logical_active
    long_term = F.col("long_term_logical_bytes") * prices.logical_long_term
    sizes = with_all_dates.groupBy("cost_date").agg(layers)
    return sizes.withColumn("estimated_monthly_cost", (active + long_term) / GIB)


def _unpivot_to_ledger(
    wide_df: DataFrame, category: str, component_col: str, units: dict[str, str]
) -> DataFrame:
    entries = explode_records(
        {
            "category": category,
            "component": F.col(component_col),
            "metric": metric,
            "value": F.col(metric).cast("double"),
            "unit": unit,
        }
        for metric, unit in units.items()
    )
    return wide_df.select("cost_date", entries)


def build_cost_ledger(
    jobs: DataFrame,
    partitions: DataFrame,
    prices: Prices = LIST_PRICES,
    cost_dates: DataFrame | None = None,
) -> DataFrame:
    """Return query cost by origin and storage cost by layer, one row per day, component and metric.

    Storage rows cover every capture date and every date in ``cost_dates``, which defaults to the
    days with at least one job.
    """
    if cost_dates is None:
        cost_dates = jobs.select(utc_day("creation_time").alias("cost_date"))
    queries = compute_query_cost_by_origin(jobs, prices)
    storage = compute_storage_cost_by_layer(partitions, cost_dates, prices)
    return _unpivot_to_ledger(queries, "query", "origin", QUERY_METRICS).unionByName(
        _unpivot_to_ledger(storage, "storage", "layer", STORAGE_METRICS)
    )


def find_missing_ledger_rows(ledger: DataFrame) -> DataFrame:
    """Return the required scheduled-query and storage rows missing from each day in the ledger."""
    required = explode_records(
        dict(zip(LEDGER_KEY[1:], entry)) for entry in REQUIRED_ENTRIES
    )
    present = ledger.groupBy("cost_date").agg(
        F.collect_set(F.struct(*LEDGER_KEY[1:])).alias("present")
    )
    return (
        present.select("*", required)
        .filter(~F.array_contains("present", F.struct(*LEDGER_KEY[1:])))
        .drop("present")
    )


def compute_month_cost_by_origin(
    jobs: DataFrame, today: date, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Compute query count, billed GiB and USD per day and origin since the start of this month."""
    this_month = jobs.filter(
        f"creation_time >= TIMESTAMP'{today.replace(day=1)} 00:00:00Z'"
    )
    billed = F.col("bytes_billed")
    return (
        aggregate_query_usage(this_month)
        .select(
            "cost_date",
            "origin",
            "queries",
            F.round(billed / GIB, 2).alias("gib_billed"),
            F.round(query_cost_usd(billed, prices), 4).alias("usd"),
        )
        .orderBy("cost_date", "origin")
    )


def compute_billed_bytes_trend(jobs: DataFrame) -> DataFrame:
    """Sum billed bytes per day, pivoted into scheduled and manual columns."""
    return (
        filter_finished_queries(jobs)
        .groupBy("cost_date")
        .agg(
            total("total_bytes_billed", F.col("origin") == SCHEDULED).alias(
                "scheduled_bytes"
            ),
            total("total_bytes_billed", F.col("origin") == MANUAL).alias(
                "manual_bytes"
            ),
        )
    )


def storage_trend(partitions: DataFrame) -> DataFrame:
    """Sum active bytes per capture date, pivoted into one column per layer."""
    return partitions.groupBy(F.col("captured_on").alias("cost_date")).agg(
        *(_stored_bytes(layer, "ACTIVE").alias(f"{layer}_bytes") for layer in LAYERS)
    )


def _compute_month_to_date_bytes(jobs: DataFrame) -> DataFrame:
    """Sum daily (``billed``) and month-to-date (``billed_so_far``) bytes per day with queries."""
    daily = (
        aggregate_query_usage(jobs)
        .groupBy("cost_date")
        .agg(total("bytes_billed").alias("billed"))
    )
    month_window = Window.partitionBy("month_start").orderBy("cost_date")
    return daily.withColumn("month_start", F.trunc("cost_date", "month")).withColumn(
        "billed_so_far", F.sum("billed").over(month_window)
    )


def compute_month_to_date_cost(
    jobs: DataFrame, free_bytes: int = TIB, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Compute daily and month-to-date query cost, flagging usage over the free monthly allowance."""
    return _compute_month_to_date_bytes(jobs).select(
        "cost_date",
        query_cost_usd(F.col("billed"), prices).alias("daily_usd"),
        query_cost_usd(F.col("billed_so_far"), prices).alias("month_to_date_usd"),
        (F.col("billed_so_far") > free_bytes).alias("over_allowance"),
    )


def find_budget_breaches(
    jobs: DataFrame, budget: float, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Return the first breach date, if any, and the spend to that date per month and alert rule.

    The forecast extrapolates the month-to-date mean daily spend to the end of the month.
    """
    spend = query_cost_usd(F.col("billed_so_far"), prices)
    forecast = spend / F.dayofmonth("cost_date") * F.dayofmonth(F.last_day("cost_date"))
    rules = {
        "actual_50": spend >= budget / 2,
        "actual_100": spend >= budget,
        "forecast_100": forecast >= budget,
    }
    results = explode_records(
        {"rule": name, "tripped": breached} for name, breached in rules.items()
    )
    breach = F.struct(F.col("cost_date").alias("breach_date"), spend.alias("spend_usd"))
    return (
        _compute_month_to_date_bytes(jobs)
        .select("*", results)
        .groupBy("month_start", "rule")
        .agg(F.min(F.when(F.col("tripped"), breach)).alias("breach"))
        .select("month_start", "rule", "breach.*")
    )


def forecast_query_cost(
    jobs: DataFrame, horizon_days: int = 30, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Forecast daily cost per origin beyond the end of the log using a linear least-squares fit.

    Days without jobs count as 0. They add nothing to the sums over cost, and the sums over evenly
    spaced days have a closed form, so no rows are generated for them.
    """
    global_window = Window.partitionBy()
    history = compute_query_cost_by_origin(jobs, prices).withColumns(
        {
            "last_day": F.max("cost_date").over(global_window),
            "first_day": F.min("cost_date").over(global_window),
        }
    )
    n_days = F.datediff("last_day", "first_day") + 1.0

    def centered_day(date_col: str) -> Column:
        return F.datediff(date_col, "first_day") - (n_days - 1) / 2

    sums = history.groupBy("origin", "first_day", "last_day").agg(
        F.sum("estimated_cost").alias("cost"),
        F.sum(F.col("estimated_cost") * centered_day("cost_date")).alias("moment"),
    )
    slope = zero_if_null(F.try_divide("moment", n_days * (n_days * n_days - 1) / 12))
    forecast_dates = F.sequence(
        F.date_add("last_day", 1), F.date_add("last_day", horizon_days)
    )
    return sums.withColumn("forecast_date", F.explode(forecast_dates)).select(
        "origin",
        "forecast_date",
        (F.col("cost") / n_days + slope * centered_day("forecast_date")).alias(
            "forecast_usd"
        ),
        slope.alias("slope_usd"),
    )
