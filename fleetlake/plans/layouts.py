"""Table layout benchmarks: run the same queries against the same readings in different layouts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.numbers import total
from fleetlake.functions.records import all_of
from fleetlake.functions.times import MICROS_PER_HOUR
from fleetlake.operators.frames import create_literal_df
from fleetlake.session import map_concurrently
from fleetlake.sources.lake import READINGS, ScratchLake
from fleetlake.sources.tables import Table, TableSpec

# Without clustering, rows are ordered by time to simulate arrival order.
BENCHMARK_LAYOUTS = {
    "flat": TableSpec("readings_flat", READINGS.ddl),
    "by_day": replace(READINGS, name="readings_by_day", order=("ts",), unique=False),
}


@contextmanager
def trial_copies(readings: Table) -> Iterator[dict[str, Table]]:
    """Copy the clustered silver table into each benchmark layout and drop the copies on exit.

    The copies are written to a separate scratch lake. Yields all three tables keyed by layout name.
    Each task sorts the files it reads locally, so copying requires no shuffle.
    """
    scratch_lake = ScratchLake(readings.spark)

    def copy_table(spec: TableSpec) -> Table:
        table = scratch_lake[spec]
        table.add_columns(readings.schema)
        df = readings.read()
        if not spec.sort_columns:
            # Sorting by time of day interleaves dates and devices, removing the source clustering.
            df = df.sortWithinPartitions(F.unix_micros("ts") % (24 * MICROS_PER_HOUR))
        table.overwrite(df, distributed=True)
        return table

    try:
        copies = map_concurrently(
            readings.spark, copy_table, BENCHMARK_LAYOUTS.values()
        )
        yield {**dict(zip(BENCHMARK_LAYOUTS, copies)), "clustered": readings}
    finally:
        for spec in BENCHMARK_LAYOUTS.values():
            scratch_lake.drop(spec)


class ScanQuery(NamedTuple):
    """A query that selects ``columns`` and filters rows by inclusive ``bounds``."""

    columns: Sequence[str]
    bounds: Mapping[str, tuple[Any, Any]]

    def within(self, names: Iterable[str]) -> Column:
        """Build a range predicate for the columns in ``names``, ignoring those without bounds."""
        filters = (
            F.col(name).between(*self.bounds[name])
            for name in names
            if name in self.bounds
        )
        return all_of([F.lit(True), *filters])


def measure_scan(table: Table, query: ScanQuery) -> dict[str, int]:
    """Measure the files, bytes and rows a query scans, and the number of rows it matches.

    Files are counted after partition pruning. Bytes are the compressed size of the required column
    chunks in row groups not pruned by min/max statistics; tasks read this from the Parquet footers.
    ``rows_read`` counts the rows decoded by Spark's scan, so it also reflects page skipping.
    """
    required_columns = {*query.columns, *query.bounds}
    bounds = dict(query.bounds)

    def may_match(chunk: pq.ColumnChunkMetaData) -> bool:
        limits = bounds.get(chunk.path_in_schema)
        stats = chunk.statistics
        can_use_stats = limits and stats and stats.has_min_max
        return not can_use_stats or (stats.min <= limits[1] and limits[0] <= stats.max)

    def compute_scan_bytes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
            footer, size_bytes = pq.read_metadata(uri), 0
            for row_group in map(footer.row_group, range(footer.num_row_groups)):
                chunks = [row_group.column(i) for i in range(row_group.num_columns)]
                if all(map(may_match, chunks)):
                    projected = (
                        chunk
                        for chunk in chunks
                        if chunk.path_in_schema in required_columns
                    )
                    size_bytes += sum(
                        chunk.total_compressed_size for chunk in projected
                    )
            yield pa.record_batch({"bytes": [size_bytes]})

    pruned_df = table.read().filter(query.within(table.spec.partition_columns))
    files_df = (
        pruned_df.select("_metadata.file_path")
        .distinct()
        .mapInArrow(compute_scan_bytes, "bytes long")
    )
    files_read, bytes_read = files_df.agg(F.count("*"), total("bytes")).first()

    result_df = table.read().filter(query.within(bounds)).select(*query.columns)
    execution = result_df._jdf.queryExecution()
    rows_matched = execution.toRdd().count()
    rows_metric = (
        execution.executedPlan().collectLeaves().head().metrics().apply("numOutputRows")
    )
    scan_metrics = {
        "files_read": files_read,
        "bytes_read": bytes_read,
        "rows_read": rows_metric.value(),
    }
    return {**scan_metrics, "rows_matched": rows_matched}


def measure_scan_savings(
    tables: Mapping[str, Table], queries: Mapping[str, ScanQuery]
) -> DataFrame:
    """Return scan metrics per query and layout, with the savings relative to a full table scan."""
    spark = next(iter(tables.values())).spark

    def measure_layout(layout: str) -> list[dict]:
        table = tables[layout]
        full_scan = measure_scan(table, ScanQuery(table.schema.names, {}))
        table_size = {
            "table_bytes": full_scan["bytes_read"],
            "table_rows": full_scan["rows_read"],
        }
        return [
            {
                "layout": layout,
                "question": name,
                **table_size,
                **measure_scan(table, query),
            }
            for name, query in queries.items()
        ]

    records = [
        record
        for results in map_concurrently(spark, measure_layout, tables)
        for record in results
    ]
    return create_literal_df(spark, records).withColumns(
        {
            "bytes_saving": 1 - F.try_divide("bytes_read", "table_bytes"),
            "rows_saving": 1 - F.try_divide("rows_read", "table_rows"),
        }
    )
