"""Date-partitioned Parquet tables in the session catalog.

Rows are updated by an ``INSERT OVERWRITE`` of whole partitions. Spark stages the new files and
swaps them in on job commit, so a write can read the partitions it replaces, executor loss only
causes task retries, and a write that fails before committing leaves the table unchanged. Each
table supports a single writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from copy import copy
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fleetlake.days import ALL_DAYS, Days, date_in_days
from fleetlake.functions.records import sql_literal
from fleetlake.operators.frames import (
    align_schema,
    first_per_key,
    can_broadcast,
    find_missing_fields,
)
from fleetlake.sources.files import FileStore

_WRITE_OPTIONS = {"compression": "zstd", "partitionOverwriteMode": "dynamic"}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SMALL_PARTITION_WRITERS = 8

# Tombstone marker for the directory of a partition dropped from an external table.
_RETIRED = "_RETIRED"


@dataclass(frozen=True)
class TableSpec:
    """The schema and file layout of a table.

    Attributes:
        name: The table name, also used as its directory name.
        columns: DDL of the columns, excluding the partition column.
        day_column: The date column that partitions the table, if any.
        order: The sort columns within a partition.
        unique: Whether the partition column and ``order`` form a unique key.
        small_days: Whether partitions hold only a few rows, regardless of fleet size.
    """

    name: str
    columns: str
    day_column: str | None = None
    order: tuple[str, ...] = ()
    unique: bool = False
    small_days: bool = False

    @property
    def partition_columns(self) -> tuple[str, ...]:
        """The partition column as a tuple, empty for an unpartitioned table."""
        return (self.day_column,) if self.day_column else ()

    @property
    def sort_columns(self) -> tuple[str, ...]:
        """The full sort key, which is also the primary key if the table is ``unique``."""
        return self.partition_columns + self.order

    def distribute(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` evenly across write tasks, regardless of date or device skew.

        Range partitioning on a unique key gives each file a disjoint key range, which enables
        file skipping. Non-unique sort keys may have low cardinality, so those tables are
        rebalanced by size instead. Small partitions are dominated by per-file overhead, so they
        are spread across several tasks.
        """
        if self.small_days:
            return rows.repartition(_SMALL_PARTITION_WRITERS, self.day_column)
        if self.unique:
            return rows.repartitionByRange(*self.sort_columns)
        return rows.hint("rebalance", *self.partition_columns)

    def sort(self, rows: DataFrame) -> DataFrame:
        """Sort the rows within each Spark partition by the table's sort key."""
        return (
            rows.sortWithinPartitions(*self.sort_columns) if self.sort_columns else rows
        )

    def write_files(self, rows: DataFrame, path: str) -> None:
        """Write the partitions in ``rows`` to ``path`` in this layout, bypassing the catalog."""
        rows = align_schema(rows, StructType.fromDDL(self.ddl))
        writer = self.sort(self.distribute(rows)).write.options(**_WRITE_OPTIONS)
        writer.partitionBy(*self.partition_columns).parquet(path, mode="overwrite")

    def inventory(self, rows: DataFrame, **extra_metrics: Column) -> DataFrame:
        """Compute :meth:`Table.inventory` for ``rows`` read directly from files in this layout."""
        partition_cols = list(self.partition_columns)
        file_cols = (
            f"_metadata.file_{field}" for field in ("name", "size", "modification_time")
        )
        metrics = {"row_count": F.lit(1), **extra_metrics}
        sum_exprs = (F.sum(expr).alias(name) for name, expr in metrics.items())
        files_df = (
            rows.groupBy(*partition_cols, *file_cols)
            .agg(*sum_exprs)
            .dropna(subset=partition_cols)
        )
        return files_df.groupBy(*partition_cols).agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.count("*").alias("file_count"),
            F.sum("file_size").alias("size_bytes"),
            F.max("file_modification_time").alias("modified_at"),
        )

    @property
    def ddl(self) -> str:
        """DDL of all columns, with the partition column last."""
        return ", ".join(
            [self.columns, *(f"{name} date" for name in self.partition_columns)]
        )


class Table:
    """A catalog table defined by a :class:`TableSpec`, created if it does not exist.

    With a ``location`` the table is external, and dropping it or its partitions does not delete
    the files. Without one it is managed and stored in the database directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        spec: TableSpec,
        location: str | None = None,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.name = f"`{database}`.`{spec.name}`"
        self._takes_distributed_rows = False
        self._external = FileStore(spark, location) if location else None
        options = ", ".join(f"{key} '{value}'" for key, value in _WRITE_OPTIONS.items())
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({spec.ddl}) USING parquet OPTIONS ({options})"
            + (f" PARTITIONED BY ({spec.day_column})" if spec.day_column else "")
            + (f" LOCATION {sql_literal(location)}" if location else "")
        )

    @property
    def schema(self) -> StructType:
        """The current schema, including columns added since the table was created."""
        return self.read().schema

    def read(self) -> DataFrame:
        """Read the full table."""
        return self.spark.table(self.name)

    def scan(self, days: Days, columns: Sequence[str] | None = None) -> DataFrame:
        """Read only the partitions for ``days``, optionally selecting ``columns`` that exist."""
        if days is None:
            raise ValueError(f"a scan of {self.name} needs date bounds")
        df = self.read().filter(date_in_days(self.spec.day_column, days))
        if columns is None:
            return df
        existing_cols = {name.lower() for name in df.columns}
        return df.select([name for name in columns if name.lower() in existing_cols])

    def days(self, date_filter: Days = ALL_DAYS) -> list[date]:
        """Return the sorted partition dates from the catalog, without reading any files."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        values = (partition.split("=")[1] for (partition,) in partitions)
        dates = (
            date.fromisoformat(value) for value in values if value != _NULL_PARTITION
        )
        return sorted(day for day in dates if day in date_filter)

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return not self.days() if self.spec.day_column else self.read().isEmpty()

    def inventory(self, **extra_metrics: Column) -> DataFrame:
        """Return the row count, file count, size and last modification time per partition.

        An unpartitioned table is summarized in one row. Each expression in ``extra_metrics`` is
        summed into an additional column.
        """
        return self.spec.inventory(self.read(), **extra_metrics)

    def taking_distributed_rows(self) -> Table:
        """Return a table handle that treats its input as ``distributed``; see :meth:`overwrite`."""
        table = copy(self)
        table._takes_distributed_rows = True
        return table

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``. Tombstoned partitions are overwritten so old rows do not reappear."""
        rows = self._align(rows)
        if tombstoned_days := self._retired_days():
            is_tombstoned = date_in_days(
                self.spec.day_column, tombstoned_days
            ).eqNullSafe(True)
            self.overwrite(rows.filter(is_tombstoned))
            rows = rows.filter(~is_tombstoned)
        self._insert(self.spec.distribute(rows), overwrite=False)

    def overwrite(self, rows: DataFrame, distributed: bool = False) -> None:
        """Overwrite the partitions present in ``rows``, or the whole table if unpartitioned.

        Set ``distributed`` to skip the shuffle when the input is already clustered by date, e.g.
        when it was read from another table with the same layout.
        """
        self._insert(self._spread(self._align(rows), distributed))

    def replace(
        self, rows: DataFrame, days: Days = ALL_DAYS, distributed: bool = False
    ) -> None:
        """Replace exactly the partitions for ``days``, dropping any that receive no rows."""
        rows = self._spread(self._confine(self._align(rows), days), distributed)
        self._insert_and_clear(rows, self.days(days))

    def upsert(
        self,
        rows: DataFrame,
        days: Days,
        newest_by: str | None = None,
        discard: Column | None = None,
        distributed: bool = False,
        touched: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows``: replace existing rows with a matching key and insert the rest.

        Only the partitions for ``days`` are read and rewritten. The key is also the sort key, so
        one range shuffle both co-locates the versions of a key and lays out the new files. Key
        matching is null-safe.

        Args:
            rows: At most one row per key, all within ``days``.
            days: The partition dates that may change.
            newest_by: A version column. An existing row with a greater value is not replaced.
            discard: A predicate selecting existing rows in ``days`` to delete before the merge.
            distributed: See :meth:`overwrite`. Applies only if no partition for ``days`` exists.
            touched: Every combination of the partition column and a subset of the key columns
                present in ``rows``, with no nulls. If it is small enough to broadcast, existing
                rows that do not match are rewritten without a shuffle, and the merged rows go
                to separate files.
        """
        if not self.spec.unique:
            raise ValueError(f"{self.name} has no key to upsert by")
        incoming_df = self._confine(self._align(rows), days)
        existing_days = self.days(days)
        if not existing_days:
            self._insert(self._spread(incoming_df, distributed))
            return
        existing_df = self.scan(existing_days)
        if discard is not None:
            existing_df = existing_df.filter(~discard.eqNullSafe(True))
        unchanged_df = existing_df.limit(0)
        if touched is not None:
            touched = touched.filter(date_in_days(self.spec.day_column, existing_days))
            if can_broadcast(touched):
                unchanged_df = existing_df.join(
                    F.broadcast(touched), touched.columns, "left_anti"
                )
                existing_df = existing_df.join(
                    F.broadcast(touched), touched.columns, "left_semi"
                )
        versions_df = existing_df.withColumn("_incoming", F.lit(False)).unionByName(
            incoming_df.withColumn("_incoming", F.lit(True))
        )
        order_by = [F.desc(name) for name in (newest_by, "_incoming") if name]
        merged_df = first_per_key(
            self.spec.distribute(versions_df), self.spec.sort_columns, order_by
        )
        output_df = merged_df.select(
            *(f"`{name}`" for name in incoming_df.columns)
        ).unionByName(unchanged_df)
        self._insert_and_clear(output_df, [] if discard is None else existing_days)

    def clear(self, days: Days) -> None:
        """Drop the partitions for ``days`` without running a Spark job.

        An external table's directories are tombstoned rather than deleted, so a refresh does not
        restore them. :meth:`retired_folders` lists them for the storage owner to delete.
        """
        existing_days = self.days(days)
        if self._external:
            for day in existing_days:
                self._external.mark(
                    f"{self._external.root}/{self.spec.day_column}={day}", _RETIRED
                )
        self._drop_partitions(map(str, existing_days))

    def retired_folders(self) -> list[str]:
        """List tombstoned partition directories. Rewriting a partition clears its tombstone."""
        return self._external.marked(_RETIRED) if self._external else []

    def add_columns(self, fields: Iterable[StructField]) -> None:
        """Add any missing ``fields`` without rewriting files. Existing rows read them as null."""
        missing = find_missing_fields(fields, self.schema.names)
        if missing:
            ddl = ", ".join(
                f"`{field.name}` {field.dataType.simpleString()}" for field in missing
            )
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({ddl})")

    def refresh(self) -> None:
        """Sync the catalog with the table's directory, including files from other writers."""
        if self.spec.day_column:
            self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")
        self._drop_partitions(map(str, self._retired_days()))

    def _retired_days(self) -> list[date]:
        return [
            date.fromisoformat(path.rsplit("=", 1)[1])
            for path in self.retired_folders()
        ]

    def _drop_partitions(self, days: Iterable[str]) -> None:
        partitions = ", ".join(
            f"PARTITION ({self.spec.day_column} = '{day}')" for day in days
        )
        if partitions:
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partitions}")
        self.spark.catalog.refreshTable(self.name)

    def _spread(self, rows: DataFrame, distributed: bool) -> DataFrame:
        return (
            rows
            if distributed or self._takes_distributed_rows
            else self.spec.distribute(rows)
        )

    def _align(self, rows: DataFrame) -> DataFrame:
        return align_schema(rows, self.schema)

    def _confine(self, rows: DataFrame, days: Days) -> DataFrame:
        """Fail the write on any row outside ``days``, as it would overwrite its whole partition.

        The check is attached to a column outside the sort key, so sorted input is not re-sorted.
        """
        day_col = self.spec.day_column
        check_col = next(
            (name for name in rows.columns if name not in self.spec.sort_columns),
            day_col,
        )
        error = F.raise_error(
            f"a row lies outside the days being written to {self.name}"
        )
        check_expr = F.when(
            date_in_days(day_col, days), F.col(f"`{check_col}`")
        ).otherwise(error)
        return rows.withColumn(check_col, check_expr)

    def _insert(self, distributed: DataFrame, overwrite: bool = True) -> None:
        self.spec.sort(distributed).write.insertInto(self.name, overwrite=overwrite)
        # A micro-batch writes through its own session, leaving this session's metadata stale.
        if distributed.sparkSession is not self.spark:
            self.spark.catalog.refreshTable(self.name)

    def _insert_and_clear(
        self, distributed: DataFrame, replaced_days: Sequence[date]
    ) -> None:
        """Overwrite, then drop the partitions in ``replaced_days`` that received no rows."""
        if not replaced_days:
            self._insert(distributed)
            return
        observation = Observation()
        days_expr = F.collect_set(self.spec.day_column)
        self._insert(distributed.observe(observation, days_expr.alias("days")))
        stale_days = set(replaced_days).difference(observation.get["days"])
        if stale_days:
            self.clear(stale_days)
