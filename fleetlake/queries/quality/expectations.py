"""Queries that report constraint violations in bronze, silver and gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.days import DayRange, date_in_days, add_days
from fleetlake.operators import constraints, metrics, table_rules
from fleetlake.operators.frames import union_by_name
from fleetlake.operators.readings import classify_readings, filter_rejected
from fleetlake.operators.sessions import build_silver_sessions
from fleetlake.operators.spend import build_cost_ledger
from fleetlake.queries.history import History
from fleetlake.schemas import MEASURES, READING_KEY
from fleetlake.settings import LOOKBACK_DAYS
from fleetlake.sources.dataset import Dataset
from fleetlake.sources.scratch import materialize, materialize_each


def expect_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw readings with a null ``device_id`` or ``ts``, one row per null key column."""
    readings_df = Dataset(spark, data_dir).delivered("readings")
    violations_df = constraints.expect_not_null(readings_df, READING_KEY)
    return violations_df.select("column_name", *READING_KEY, *MEASURES, "dt")


def expect_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate raw session IDs with their first and last batch dates."""
    sessions_df = Dataset(spark, data_dir).delivered("sessions")
    return constraints.expect_unique(
        sessions_df,
        ["session_id"],
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )


def expect_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate raw reading keys with their distinct batch and version counts."""
    readings_df = Dataset(spark, data_dir).delivered("readings")
    distinct_count_columns = {"deliveries": ["dt"], "versions": MEASURES}
    return constraints.expect_unique_combination(
        readings_df, READING_KEY, distinct_count_columns
    )


def expect_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session kinds and age bands that are not among the accepted values."""
    dataset = Dataset(spark, data_dir)
    rules = {
        "bronze_sessions": table_rules.SESSION_KIND_RULE,
        "bronze_users": table_rules.AGE_BAND_RULE,
    }
    return union_by_name(
        constraints.expect_accepted_values(dataset.table(name), rule).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, rule in rules.items()
    )


def expect_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each out-of-range raw measure and which bound it violates."""
    readings_df = Dataset(spark, data_dir).delivered("readings")
    return constraints.expect_range(readings_df, table_rules.MEASURE_RULES).select(
        *READING_KEY, "dt", "column_name", F.col("bad_value").cast("bigint"), "side"
    )


def expect_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return device and user foreign keys missing from the same day's registry snapshot."""
    dataset = Dataset(spark, data_dir)

    def find_orphan_keys(child: str, key: str, parent: str) -> DataFrame:
        orphans_df = constraints.expect_relationship(
            dataset.table(child), dataset.table(parent), [key, "dt"]
        )
        return orphans_df.select(
            F.lit(child).alias("child_table"),
            "dt",
            F.col(key).alias("missing_id"),
            "row_count",
        )

    return union_by_name(
        [
            find_orphan_keys("bronze_readings", "device_id", "bronze_devices"),
            find_orphan_keys("bronze_sessions", "device_id", "bronze_devices"),
            find_orphan_keys("bronze_devices", "user_id", "bronze_users"),
        ]
    )


def _get_lookback_window(dataset: Dataset) -> DayRange:
    return DayRange.since(add_days(dataset.run_date, -LOOKBACK_DAYS))


def _get_sessions_since(dataset: Dataset, days: DayRange) -> DataFrame:
    return build_silver_sessions(dataset.delivered("sessions", days)).filter(
        date_in_days("start_date", days)
    )


def silver_constraint_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of each of the 23 silver constraints within the lookback window."""
    history = History(spark, data_dir)
    lookback = _get_lookback_window(history)
    raw = history.deliveries(lookback)
    facts = {
        "readings": history.measures(lookback),
        "quarantine": filter_rejected(classify_readings(raw.readings, raw.devices)),
        "sessions": _get_sessions_since(history, lookback),
    }
    registries = {
        "users": history.current("users"),
        "devices": history.current("devices"),
    }
    tables = materialize_each(spark, facts) | registries
    return constraints.run_constraint_suite(tables, table_rules.SILVER_RULES)


def gold_constraint_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of each of the 18 gold constraints within the lookback window."""
    history = History(spark, data_dir)
    lookback = _get_lookback_window(history)
    devices_df = history.current("devices")
    readings_df = materialize(history.measures(lookback))
    sessions_df = _get_sessions_since(history, lookback)
    ledger_df = build_cost_ledger(
        history.table("query_jobs"), history.table("table_partitions")
    )
    stats_df = metrics.aggregate_daily_device_stats(readings_df)
    gold_tables = {
        "cost_daily": ledger_df.filter(date_in_days("cost_date", lookback)),
        "quality_report": history.quality_report().filter(
            date_in_days("batch_date", lookback)
        ),
        "user_daily_metrics": metrics.user_daily_metrics(
            readings_df, sessions_df, devices_df
        ),
        "device_health": metrics.device_health(stats_df, devices_df, history.run_date),
    }
    tables = materialize_each(spark, gold_tables) | {"users": history.current("users")}
    return constraints.run_constraint_suite(tables, table_rules.GOLD_RULES)
