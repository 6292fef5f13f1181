"""Retention job: purge expired date partitions from all tables except the cold table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.days import DayRange, date_in_days, add_days
from fleetlake.functions.numbers import zero_if_null
from fleetlake.operators.frames import union_by_name
from fleetlake.settings import RETENTION_DAYS
from fleetlake.sources.lake import COLD_READINGS, LAYER_TABLES, Lake
from fleetlake.sources.scratch import materialize
from fleetlake.sources.tables import TableSpec

EXPIRING_TABLES = tuple(
    spec for spec in LAYER_TABLES["silver"] + LAYER_TABLES["gold"] if spec.day_column
)


def run_purge(
    lake: Lake,
    run_date: date,
    retention_days: int = RETENTION_DAYS,
    tables: Sequence[TableSpec] = EXPIRING_TABLES,
) -> DataFrame:
    """Drop partitions of ``tables`` older than ``retention_days`` and report on every partition.

    Only whole partitions are dropped, so retained files are untouched and a rerun completes an
    interrupted purge. ``rows_after`` and ``bytes_freed`` are computed from the files remaining in
    each table's directory. A scratch lake deletes expired files immediately. Other lakes
    soft-delete the partitions (see ``Table.clear``) and report no bytes freed, because physical
    deletion is left to the lake's owner.
    """
    expired_days = DayRange.before(add_days(run_date, -retention_days))
    report_specs = [*tables, COLD_READINGS]
    before_df = materialize(
        union_by_name(
            _get_partition_sizes(spec, lake[spec].read()) for spec in report_specs
        )
    )
    for spec in tables:
        lake[spec].clear(expired_days)
    after_df = union_by_name(
        _get_partition_sizes(
            spec, lake.spark.read.schema(spec.ddl).parquet(lake.folder(spec))
        )
        for spec in report_specs
    )
    joined_df = before_df.alias("old").join(
        after_df.alias("new"), ["table_name", "partition_date"], "left"
    )
    can_expire = F.col("table_name") != COLD_READINGS.name
    return materialize(
        joined_df.select(
            "table_name",
            "partition_date",
            (can_expire & date_in_days("partition_date", expired_days)).alias(
                "expired"
            ),
            F.col("old.row_count").alias("rows_before"),
            zero_if_null("new.row_count").alias("rows_after"),
            (F.col("old.size_bytes") - zero_if_null("new.size_bytes")).alias(
                "bytes_freed"
            ),
        )
    )


def _get_partition_sizes(spec: TableSpec, df: DataFrame) -> DataFrame:
    return spec.inventory(df).select(
        F.lit(spec.name).alias("table_name"),
        F.col(spec.day_column).alias("partition_date"),
        "row_count",
        "size_bytes",
    )
