"""Capture the lake's partition metadata so that its cost can be estimated like a warehouse's."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField

from fleetlake.functions.times import utc_day
from fleetlake.operators.frames import union_by_name
from fleetlake.sources.lake import LAYER_TABLES, Lake
from fleetlake.sources.tables import Table

# A partition that has not changed for this many days is billed at the long-term price.
LONG_TERM_DAYS = 90


def _logical_bytes(field: StructField) -> Column:
    """Return a value's uncompressed bytes: string length + 2, boolean 1, null 0, otherwise 8."""
    if isinstance(field.dataType, StringType):
        size = F.octet_length(field.name) + 2
    else:
        size = 1 if isinstance(field.dataType, BooleanType) else 8
    return F.when(F.isnull(field.name), 0).otherwise(size)


def _capture_table(table: Table, layer: str, today: date) -> DataFrame:
    day_col = table.spec.day_column
    partition_id = (
        F.replace(F.col(day_col).cast("string"), F.lit("-")) if day_col else F.lit(None)
    )
    unchanged_days = F.datediff(F.lit(today), utc_day("modified_at"))
    tier = F.when(unchanged_days >= LONG_TERM_DAYS, "LONG_TERM").otherwise("ACTIVE")
    inventory = table.inventory(logical_bytes=sum(map(_logical_bytes, table.schema)))
    return inventory.filter("row_count > 0").select(
        F.lit(layer).alias("dataset"),
        F.lit(table.spec.name).alias("table_name"),
        partition_id.cast("string").alias("partition_id"),
        F.col("row_count").alias("total_rows"),
        F.col("logical_bytes").alias("total_logical_bytes"),
        F.col("size_bytes").alias("physical_bytes"),
        F.lit(0).cast("bigint").alias("time_travel_bytes"),
        tier.alias("storage_tier"),
        F.col("modified_at").alias("last_modified_time"),
        F.lit(today).alias("captured_on"),
    )


def capture_partitions(lake: Lake, today: date) -> DataFrame:
    """Return the lake's partition metadata in the schema of the ``table_partitions`` input table.

    The ledger, pricing and retention operators accept it in place of a warehouse's own capture.
    Logical sizes are computed from the data, so this scans every table once, without shuffling
    its rows.
    """
    return union_by_name(
        _capture_table(lake[spec], layer, today)
        for layer, specs in LAYER_TABLES.items()
        for spec in specs
    )
