"""What-if cost analysis for minimum charges, scans, billing models, storage classes and views."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.numbers import zero_if_null, integer_divide, total
from fleetlake.functions.records import explode_records
from fleetlake.functions.times import (
    MICROS_PER_HOUR,
    elapsed_micros,
    parse_partition_date,
)
from fleetlake.operators.frames import splittable_join, union_by_name
from fleetlake.operators.running import compute_exact_medians, compute_range_totals
from fleetlake.operators.spend import filter_finished_queries
from fleetlake.settings import (
    GIB,
    LIST_PRICES,
    MIB,
    STORAGE_CLASSES,
    Prices,
    StorageClass,
)

_TABLE_KEY = ["dataset", "table_name"]
_DAYS_PER_BLOCK = 1024
_DAYS_PER_MONTH = 30

# Sentinel epoch day beyond any valid date, used for open-ended ranges.
_UNBOUNDED = 2**32


def compute_minimum_billing_overhead(
    jobs: DataFrame, min_bytes_per_table: int = 10 * MIB
) -> DataFrame:
    """Compute the extra bytes billed due to rounding up and minimum charges, per day and origin.

    ``billed_otherwise`` counts the jobs whose actual billed bytes differ from the modelled value.
    """
    processed = F.col("total_bytes_processed")
    modelled = F.col("modelled")
    table_count = zero_if_null(
        F.array_size(F.array_distinct(F.array_compact("referenced_tables")))
    )
    charges = {
        "minimum": table_count.cast("bigint") * min_bytes_per_table,
        "metered": (integer_divide(processed - 1, MIB) + 1) * MIB,
    }
    return (
        filter_finished_queries(jobs)
        .filter(processed > 0)
        .withColumns(charges)
        .withColumn("modelled", F.greatest(*charges))
        .groupBy("cost_date", "origin")
        .agg(
            F.count("*").alias("queries"),
            F.count_if(F.col("minimum") > F.col("metered")).alias("at_minimum"),
            F.sum(processed).alias("processed_bytes"),
            F.sum(modelled).alias("modelled_bytes"),
            F.sum(modelled - processed).alias("overhead_bytes"),
            F.count_if(~modelled.eqNullSafe(F.col("total_bytes_billed"))).alias(
                "billed_otherwise"
            ),
        )
    )


def scan_estimate(
    requests: DataFrame, partitions: DataFrame, byte_cap: int = 1_000_000_000
) -> DataFrame:
    """Estimate the bytes scanned for each requested date range from one partition snapshot.

    Non-date partitions cannot be pruned and are always scanned. Range sizes come from cumulative
    sums, which avoids a many-to-many join between a popular table's requests and its partitions.
    """
    partition_sizes = partitions.select(
        *_TABLE_KEY,
        F.unix_date(parse_partition_date("partition_id")).cast("bigint").alias("at"),
        F.col("total_logical_bytes").alias("bytes"),
        F.lit(1).alias("days_scanned"),
    )
    ranges = requests.select(
        "request_id",
        *_TABLE_KEY,
        F.coalesce(F.unix_date("first_day"), F.lit(-_UNBOUNDED)).alias("start"),
        (F.coalesce(F.unix_date("last_day"), F.lit(_UNBOUNDED)) + 1).alias("stop"),
    )
    date_partitions = partition_sizes.filter("at IS NOT NULL")
    range_totals = compute_range_totals(
        ranges, date_partitions, _TABLE_KEY, ["days_scanned", "bytes"], _DAYS_PER_BLOCK
    )
    table_totals = partition_sizes.groupBy(*_TABLE_KEY).agg(
        total("bytes").alias("full_bytes"),
        total("bytes", F.isnull("at")).alias("always_read"),
    )
    joined = splittable_join(range_totals, table_totals, _TABLE_KEY, "left")
    scan_bytes = F.col("bytes") + zero_if_null("always_read")
    full_bytes = zero_if_null("full_bytes")
    return joined.select(
        "request_id",
        "days_scanned",
        scan_bytes.alias("scan_bytes"),
        full_bytes.alias("full_bytes"),
        F.try_divide(full_bytes - scan_bytes, full_bytes).alias("saving"),
        (scan_bytes > byte_cap).alias("over_cap"),
    )


def compare_archive_cutoffs(
    partitions: DataFrame,
    requests: DataFrame,
    age_limits: Sequence[int],
    prices: Prices = LIST_PRICES,
) -> DataFrame:
    """Estimate archived partitions, their cost and affected reads per silver table and age limit.

    A request reads cold data if and only if the earliest partition in its range would be archived.
    Requests are therefore joined to one timeline per table, with at most one row per date, which
    avoids a many-to-many join with the partitions.
    """
    is_long_term = F.col("storage_tier") == "LONG_TERM"
    hot_price = F.when(is_long_term, prices.logical_long_term).otherwise(
        prices.logical_active
    )
    date_partitions = partitions.filter("dataset = 'silver'").withColumn(
        "day", parse_partition_date("partition_id")
    )
    date_partitions = date_partitions.filter("day IS NOT NULL").withColumn(
        "age", F.datediff("captured_on", "day")
    )
    silver_requests = requests.filter("dataset = 'silver'").select(
        "table_name",
        F.coalesce("first_day", F.expr("DATE'0001-01-01'")).alias("day"),
        "last_day",
    )
    partition_ages = date_partitions.select(
        "table_name", "day", F.struct("day", "age").alias("stored")
    )
    lookahead_window = Window.partitionBy("table_name").orderBy(F.desc("day"))
    timeline = (
        union_by_name(
            [partition_ages, silver_requests.drop("last_day")], fill_missing=True
        )
        .groupBy("table_name", "day")
        .agg(F.min(F.min("stored")).over(lookahead_window).alias("next"))
    )
    reads = splittable_join(
        silver_requests, timeline, ["table_name", "day"], "inner"
    ).selectExpr(
        "table_name",
        "if(last_day < next.day, NULL, next.age) AS age",
        "true AS is_read",
    )
    is_archived = F.col("age") > F.col("age_limit")
    is_partition = F.isnull("is_read")
    return (
        union_by_name([date_partitions, reads], fill_missing=True)
        .withColumn("age_limit", F.explode(F.lit(list(age_limits))))
        .groupBy("table_name", "age_limit")
        .agg(
            F.count_if(is_archived & is_partition).alias("days_moved"),
            total(F.col("total_logical_bytes") / GIB * hot_price, is_archived).alias(
                "hot_usd"
            ),
            (total("physical_bytes", is_archived) / GIB * prices.cold_files).alias(
                "cold_usd"
            ),
            F.count("is_read").alias("requests"),
            F.count_if(is_archived & ~is_partition).alias("cold_requests"),
            F.bool_or(is_partition).alias("has_days"),
        )
        .filter("has_days")
        .drop("has_days")
    )


def estimate_early_deletion_fees(
    files_to_delete: DataFrame,
    now: datetime,
    classes: Sequence[StorageClass] = STORAGE_CLASSES,
) -> DataFrame:
    """Estimate the fees for deleting ``files_to_delete`` at ``now``, per table and storage class.

    Only classes with a minimum storage duration are included. Each file is charged for the
    remainder of that duration. Files of unknown age incur no fee.
    """
    class_prices = explode_records(
        {
            "storage_class": storage_class.name,
            "stay": storage_class.minimum_days,
            "price": storage_class.store,
        }
        for storage_class in classes
        if storage_class.minimum_days
    )
    remaining_days = F.col("stay") - elapsed_micros("modified_at", F.lit(now)) / (
        24 * MICROS_PER_HOUR
    )
    fee = F.col("size_bytes") / GIB * F.col("price") * remaining_days / _DAYS_PER_MONTH
    return (
        files_to_delete.select("*", class_prices)
        .groupBy("table_name", "storage_class")
        .agg(
            F.count("*").alias("files"),
            F.count_if(F.isnull("modified_at")).alias("unknown_age_files"),
            F.count_if(remaining_days > 0).alias("early_files"),
            total("size_bytes", remaining_days > 0).alias("early_bytes"),
            total(fee, remaining_days > 0).alias("fee_usd"),
        )
    )


def compare_billing_models(
    partitions: DataFrame, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Compute each table's monthly cost under logical, physical and cold storage billing."""
    is_long_term = F.col("storage_tier").eqNullSafe("LONG_TERM")
    row_count, logical, physical = map(
        total, ("total_rows", "total_logical_bytes", "physical_bytes")
    )

    def sum_tiered_cost(
        size_column: str, active_price: float, long_term_price: float
    ) -> Column:
        return (
            total(size_column, ~is_long_term) * active_price
            + total(size_column, is_long_term) * long_term_price
        )

    logical_cost = sum_tiered_cost(
        "total_logical_bytes", prices.logical_active, prices.logical_long_term
    )
    physical_cost = sum_tiered_cost(
        "physical_bytes", prices.physical_active, prices.physical_long_term
    )
    time_travel_cost = total("time_travel_bytes") * prices.physical_active
    return partitions.groupBy(*_TABLE_KEY).agg(
        row_count.alias("row_count"),
        logical.alias("logical_bytes"),
        physical.alias("physical_bytes"),
        F.try_divide(logical, physical).alias("compression_ratio"),
        F.try_divide(logical, row_count).alias("bytes_per_row"),
        (logical_cost / GIB).alias("logical_usd"),
        ((physical_cost + time_travel_cost) / GIB).alias("physical_usd"),
        (physical / GIB * prices.cold_files).alias("cold_usd"),
    )


def compare_storage_classes(
    table_sizes: DataFrame,
    scale: float,
    read_share: float,
    classes: Sequence[StorageClass] = STORAGE_CLASSES,
) -> DataFrame:
    """Project each table's monthly cost per storage class at ``scale`` times its ``live_bytes``.

    ``read_share`` is the fraction of the data read each month. Ties for ``cheapest`` go to the
    class listed first, so an empty table always gets ``classes[0]``.
    """
    usd_per_gib = {
        storage_class.name: storage_class.store + storage_class.read * read_share
        for storage_class in classes
    }
    cheapest = F.when(
        F.col("live_bytes") * scale > 0, min(usd_per_gib, key=usd_per_gib.get)
    )
    class_prices = explode_records(
        {"storage_class": name, "price": usd} for name, usd in usd_per_gib.items()
    )
    return table_sizes.select("*", class_prices).select(
        "table_name",
        "storage_class",
        "live_bytes",
        (F.col("live_bytes") / GIB * scale * F.col("price")).alias("monthly_usd"),
        (F.col("storage_class") == cheapest.otherwise(classes[0].name)).alias(
            "cheapest"
        ),
    )


def compute_materialization_break_even(
    jobs: DataFrame, builds_per_month: int = 30, queries_per_month: int = 30
) -> DataFrame:
    """Compute each dashboard's monthly bytes as a table vs. a view, and break-even query count."""
    build_bytes, table_bytes, view_bytes = (
        F.avg(F.when(F.col("run_mode") == mode, F.col("total_bytes_billed")))
        for mode in ("build", "table", "view")
    )
    monthly_build_bytes = build_bytes * builds_per_month
    return (
        filter_finished_queries(jobs)
        .filter("workload IS NOT NULL")
        .groupBy("workload")
        .agg(
            (monthly_build_bytes + table_bytes * queries_per_month).alias(
                "table_month_bytes"
            ),
            (view_bytes * queries_per_month).alias("view_month_bytes"),
            F.try_divide(
                monthly_build_bytes,
                F.when(view_bytes > table_bytes, view_bytes - table_bytes),
            ).alias("break_even_queries"),
        )
    )


def workload_run_medians(jobs: DataFrame) -> DataFrame:
    """Compute exact median elapsed and slot times of successful runs per dashboard and run mode."""
    keys = ["workload", "run_mode"]
    measures = {
        "median_ms": integer_divide(elapsed_micros("start_time", "end_time"), 1000),
        "median_slot_ms": zero_if_null("total_slot_ms"),
    }
    timings = (
        filter_finished_queries(jobs)
        .filter("error_reason IS NULL")
        .dropna(subset=[*keys, "start_time", "end_time"])
        .select(
            *keys,
            explode_records(
                {"measure": name, "ms": ms} for name, ms in measures.items()
            ),
        )
    )
    medians = (
        total("median", F.col("measure") == name).alias(name) for name in measures
    )
    return (
        compute_exact_medians(timings, [*keys, "measure"], "ms")
        .groupBy(*keys)
        .agg(F.max("values").alias("runs"), *medians)
    )
