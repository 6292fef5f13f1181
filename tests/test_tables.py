"""Tests for table write semantics, partition isolation and file layout."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.days import DayRange
from fleetlake.queries.ingest.landing import partition_inventory
from fleetlake.sources.lake import Lake, ScratchLake
from fleetlake.sources.tables import TableSpec
from tests.builders import day, make_df, collect_rows
from tests.comparison import assert_matches_sql

UNIQUE_SPEC = TableSpec(
    "keyed", "id string, version int", "day", order=("id",), unique=True
)
NON_UNIQUE_SPEC = TableSpec("loose", "id string, version int", "day", order=("id",))


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(
        spark, UNIQUE_SPEC.ddl, [(*row[:2], day(row[2])) for row in values]
    )


@pytest.fixture
def table(lake, rows):
    lake[UNIQUE_SPEC].overwrite(
        rows(("a", 1, 1), ("a", 5, 2), (None, 1, 2), ("b", 1, 2), ("a", 1, 3))
    )
    return lake[UNIQUE_SPEC]


def get_data_files(table):
    return {Path(unquote(urlparse(uri).path)) for uri in table.read().inputFiles()}


def content(table):
    return [
        (key, version, partition_date.day)
        for key, version, partition_date in collect_rows(table.read())
    ]


def test_upsert_replaces_by_key_and_rewrites_only_target_partitions(table, rows):
    files_before = get_data_files(table)
    table.upsert(rows(("a", 2, 2), (None, 2, 2), ("c", 2, 2)), [day(2)])
    assert content(table) == [
        (None, 2, 2),
        ("a", 1, 1),
        ("a", 1, 3),
        ("a", 2, 2),
        ("b", 1, 2),
        ("c", 2, 2),
    ]
    assert {path.parent.name for path in files_before - get_data_files(table)} == {
        f"day={day(2)}"
    }


def test_upsert_with_newest_by_keeps_latest_version(table, rows):
    table.upsert(rows(("a", 2, 2), ("b", 2, 2)), [day(2)], newest_by="version")
    assert collect_rows(table.scan([day(2)]), "id", "version") == [
        (None, 1),
        ("a", 5),
        ("b", 2),
    ]


def test_upsert_with_discard_deletes_rows_and_can_empty_partition(table, rows):
    table.upsert(rows(), [day(2), day(3)], discard=F.col("id") == "a")
    assert content(table) == [(None, 1, 2), ("a", 1, 1), ("b", 1, 2)]


def test_partition_replaced_with_no_rows_stays_empty_after_refresh(table, rows):
    table.replace(rows(("z", 9, 3)), [day(2), day(3)])
    table.replace(rows(), [day(1)])
    table.refresh()
    assert content(table) == [("z", 9, 3)]
    assert table.days() == [day(3)]


def test_cleared_partition_keeps_files_but_rows_stay_deleted(spark, lake, table, rows):
    files = get_data_files(table)
    table.clear([day(2)])
    assert all(path.exists() for path in files)
    assert table.retired_folders() == [f"{lake.folder(UNIQUE_SPEC)}/day={day(2)}"]
    assert Lake(spark, lake.root, f"{lake.database}_again")[UNIQUE_SPEC].days() == [
        day(1),
        day(3),
    ]
    table.upsert(rows(("z", 9, 2)), [day(2)])
    table.refresh()
    assert collect_rows(table.scan([day(2)]), "id") == [("z",)]
    assert table.retired_folders() == []


def test_append_to_cleared_partition_does_not_restore_deleted_rows(table, rows):
    table.clear([day(2)])
    table.append(rows(("y", 9, 2), ("z", 9, 3)))
    table.refresh()
    assert content(table) == [("a", 1, 1), ("a", 1, 3), ("y", 9, 2), ("z", 9, 3)]


def test_row_outside_target_partitions_fails_write_and_leaves_table_unchanged(
    table, rows
):
    rows_before = content(table)
    with pytest.raises(PySparkException, match="outside the days"):
        table.replace(rows(("z", 9, 2), ("z", 9, 3)), [day(2)])
    assert content(table) == rows_before


def test_scan_requires_date_bounds_and_ignores_unknown_columns(table):
    with pytest.raises(ValueError, match="date bounds"):
        table.scan(None)
    scanned_df = table.scan(DayRange(day(3), day(9)), ["ID", "mood", "version"])
    assert collect_rows(scanned_df) == [("a", 1)]


def test_reopened_lake_discovers_partitions_and_added_columns_from_files(
    spark, lake, table, rows
):
    files_before = get_data_files(table)
    table.add_columns(StructType.fromDDL("Version int, note string"))
    table.upsert(rows(("n", 1, 4)).withColumn("note", F.lit("new")), [day(4)])
    assert files_before < get_data_files(table)
    reopened_table = Lake(spark, lake.root, f"{lake.database}_again")[UNIQUE_SPEC]
    assert collect_rows(reopened_table.scan([day(3), day(4)]), "id", "note") == [
        ("a", None),
        ("n", "new"),
    ]


def test_database_cannot_be_shared_by_two_lakes(spark, lake, tmp_path):
    with pytest.raises(ValueError, match="already belongs"):
        Lake(spark, str(tmp_path / "elsewhere"), lake.database)


@pytest.mark.parametrize(
    "spec", [UNIQUE_SPEC, NON_UNIQUE_SPEC], ids=lambda spec: spec.name
)
def test_data_files_are_sorted_and_compressed(spark, lake, spec):
    unsorted_df = spark.range(5000).selectExpr(
        "md5(string(id)) AS id", f"DATE'{day(1)}' AS day"
    )
    for write in (lake[spec].overwrite, lake[spec].replace):
        write(unsorted_df)
        for path in get_data_files(lake[spec]):
            parquet_file = pq.ParquetFile(path)
            ids = parquet_file.read(["id"])["id"].to_pylist()
            assert ids == sorted(ids)
            assert parquet_file.metadata.row_group(0).column(0).compression == "ZSTD"


def test_inventory_matches_files_on_disk(table):
    file_sizes = [path.stat().st_size for path in sorted(get_data_files(table))]
    assert collect_rows(table.inventory().drop("modified_at")) == [
        (day(n), row_count, 1, size)
        for n, row_count, size in zip((1, 2, 3), (1, 3, 1), file_sizes, strict=True)
    ]


def test_staged_readings_inventory_ignores_null_event_dates(spark, data_dir):
    inventory_df = partition_inventory(spark, data_dir)
    with_file_stats_df = inventory_df.filter(
        "file_count > 0 AND size_bytes > 0 AND modified_at IS NOT NULL"
    )
    daily_counts_sql = """
        SELECT ts::DATE AS event_date, count(*) AS row_count
        FROM bronze_readings WHERE ts IS NOT NULL GROUP BY event_date
    """
    assert_matches_sql(
        with_file_stats_df.select("event_date", "row_count"), daily_counts_sql, data_dir
    )


def test_dropping_scratch_table_deletes_files_and_is_idempotent(spark, rows):
    scratch_lake = ScratchLake(spark)
    scratch_lake[UNIQUE_SPEC].overwrite(rows(("a", 1, 1)))
    (path,) = get_data_files(scratch_lake[UNIQUE_SPEC])
    scratch_lake.drop(UNIQUE_SPEC)
    scratch_lake.drop(UNIQUE_SPEC)
    assert not path.exists()
    scratch_lake.discard()
    assert not spark.catalog.databaseExists(scratch_lake.database)
