"""Tests for cold-tier archiving without data loss or duplication, and for layout scan savings."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from fleetlake.days import ALL_DAYS, add_days
from fleetlake.operators.readings import silver_readings
from fleetlake.operators.retention import orphan_files
from fleetlake.plans import archive
from fleetlake.plans.capture import capture_partitions
from fleetlake.plans.layouts import ScanQuery, measure_scan, trial_copies
from fleetlake.plans.purge import run_purge
from fleetlake.queries.statements import expand_includes
from fleetlake.queries.tiering.layouts import layout_scan_savings, tier_storage_cost
from fleetlake.sources.files import list_files
from fleetlake.sources.lake import COLD_READINGS, DEVICES, READINGS
from fleetlake.sources.tables import Table
from tests.builders import (
    at,
    make_batch,
    collect_column,
    day,
    make_df,
    make_reading,
    collect_rows,
)
from tests.comparison import assert_matches_sql


def make_silver_readings(spark, *rows):
    batch = make_batch(spark, rows)
    return silver_readings(batch.readings.drop("skin_temp"), batch.devices)


@pytest.fixture
def filled(spark, lake):
    rows = [make_reading("D1", at(n), steps=n) for n in (1, 2, 3, 4)]
    lake[READINGS].overwrite(make_silver_readings(spark, *rows))
    return lake


def collect_tiers(lake):
    return collect_rows(archive.read_tiers(lake, ALL_DAYS), "steps", "tier")


@pytest.mark.parametrize("chunk_days", [None, 2])
def test_partitions_strictly_older_than_cutoff_are_archived_once(
    spark, filled, chunk_days
):
    result = archive.run_archive(filled, day(94), chunk_days=chunk_days)
    assert result == ([day(1), day(2), day(3)], 3)
    assert archive.run_archive(filled, day(94)) == ([], 0)
    assert collect_tiers(filled) == [(1, "cold"), (2, "cold"), (3, "cold"), (4, "hot")]
    count_sql = f"SELECT count(archived_at), count(skin_temp) FROM {filled.database}.cold_readings"
    assert tuple(spark.sql(count_sql).first()) == (3, 0)


@pytest.mark.parametrize(
    "damage",
    [lambda df: df.filter("steps != 2"), lambda df: df.withColumn("battery", F.lit(0))],
    ids=["row lost", "value changed"],
)
def test_corrupt_copy_aborts_archive_before_any_delete(filled, monkeypatch, damage):
    upsert = Table.upsert
    with monkeypatch.context() as patch, pytest.raises(archive.ArchiveMismatchError):
        patch.setattr(
            Table, "upsert", lambda self, df, days: upsert(self, damage(df), days)
        )
        archive.run_archive(filled, day(94))
    assert filled[READINGS].read().count() == 4
    expected = [(steps, 50) for steps in (1, 2, 3, 4)]
    assert (
        collect_rows(archive.read_history(filled, ALL_DAYS), "steps", "battery")
        == expected
    )
    archive.run_archive(filled, day(94))
    assert (
        collect_rows(archive.read_tiers(filled, ALL_DAYS), "steps", "battery")
        == expected
    )


@pytest.mark.parametrize(
    ("mode", "steps"), [("merge", [2, 3, 10, 30]), ("replace", [2, 10, 30])]
)
def test_replay_leaves_intermediate_partitions_unchanged(spark, filled, mode, steps):
    archive.run_archive(filled, day(94))
    late_df = make_silver_readings(
        spark, make_reading("D1", at(1), steps=10), make_reading("D2", at(3), steps=30)
    )
    for _ in range(2):
        archive.copy_to_cold(filled[COLD_READINGS], late_df, [day(1), day(3)], mode)
    assert collect_column(filled[COLD_READINGS].read(), "steps") == steps


def test_date_partitioning_scans_fewer_bytes_for_the_same_result(spark, data_dir):
    scan_metrics = layout_scan_savings(spark, data_dir).collect()
    assert len(scan_metrics) == 8
    assert (
        len({(row.question, row.rows_matched, row.table_rows) for row in scan_metrics})
        == 2
    )
    for row in scan_metrics:
        assert 0 < row.rows_matched <= row.rows_read <= row.table_rows
        assert row.bytes_saving > (0 if row.layout == "flat" else 0.5)


def test_column_pruning_and_clustering_reduce_bytes_read(spark, lake):
    df = spark.range(40 * 288).selectExpr(
        "format_string('D%02d', id % 40) AS device_id",
        f"timestamp_seconds({int(at(1, '00:00').timestamp())} + id div 40 * 300) AS ts",
        "pmod(hash(id), 200) AS heart_rate",
        "pmod(hash(id, 1), 999) AS steps",
        f"DATE'{day(1)}' AS event_date",
    )
    device_query = ScanQuery(["heart_rate"], {"device_id": ("D07", "D07")})
    spark.conf.set("parquet.block.size", "4096")
    try:
        lake[READINGS].overwrite(df)
        with trial_copies(lake[READINGS]) as tables:
            bytes_read = {
                name: measure_scan(tables[name], device_query)["bytes_read"]
                for name in tables
            }
    finally:
        spark.conf.unset("parquet.block.size")
    assert 0 < 3 * bytes_read["clustered"] < bytes_read["by_day"]
    wider_scan = measure_scan(
        lake[READINGS], device_query._replace(columns=["heart_rate", "steps"])
    )
    assert wider_scan["bytes_read"] > bytes_read["clustered"]
    assert wider_scan["rows_matched"] == 288


def test_restart_does_not_recopy_verified_partitions(filled):
    archive_days = archive.get_days_to_archive(filled, day(94))
    cold_table = filled[COLD_READINGS]
    archive.copy_to_cold(cold_table, filled[READINGS].scan(archive_days), archive_days)
    files = set(cold_table.read().inputFiles())
    assert archive.run_archive(filled, day(94)).days == archive_days
    assert set(cold_table.read().inputFiles()) == files


def test_purge_soft_deletes_expired_partitions_and_keeps_cold_tier(filled):
    archive.run_archive(filled, day(92))
    report = run_purge(filled, day(404), tables=[READINGS])
    assert collect_rows(
        report, "table_name", "partition_date", "expired", "bytes_freed"
    ) == [
        ("cold_readings", day(1), False, 0),
        ("readings", day(2), True, 0),
        ("readings", day(3), True, 0),
        ("readings", day(4), False, 0),
    ]
    assert collect_tiers(filled) == [(1, "cold"), (4, "hot")]
    assert len(filled[READINGS].retired_folders()) == 3
    assert run_purge(filled, day(404), tables=[READINGS]).filter("expired").isEmpty()


def test_capture_reports_size_of_every_partition(spark, filled):
    filled[DEVICES].overwrite(make_batch(spark, days=[1]).devices)
    partitions_df = capture_partitions(filled, add_days(date.today(), 100))
    assert partitions_df.dtypes == make_df(spark, "table_partitions", []).dtypes
    columns = (
        "table_name",
        "partition_id",
        "total_rows",
        "total_logical_bytes",
        "storage_tier",
    )
    assert collect_rows(partitions_df.filter("physical_bytes > 0"), *columns) == [
        ("devices", None, 2, 2 * (4 + 4 + 6 + 5 + 8), "LONG_TERM"),
        *(("readings", f"2024010{n}", 1, 4 + 7 * 8, "LONG_TERM") for n in (1, 2, 3, 4)),
    ]


def test_tier_storage_cost_covers_every_reading(spark, data_dir):
    cost_df = tier_storage_cost(spark, data_dir).filter(
        "logical_usd > 0 AND physical_usd > 0"
    )
    expected_sql = """
        SELECT if(tier = 'hot', 'silver', 'cold') AS dataset, sum(row_count)::BIGINT AS row_count
        FROM ${tier_row_counts} GROUP BY tier
    """
    assert_matches_sql(
        cost_df.select("dataset", "row_count"), expand_includes(expected_sql), data_dir
    )


def test_orphan_files_are_detected_on_disk_but_not_deleted(spark, tmp_path):
    referenced = tmp_path / "day=1" / "in use.parquet"
    orphan = tmp_path / "day=1" / "left over.parquet"
    referenced.parent.mkdir()
    for path in (referenced, orphan):
        path.write_text("12345")
    orphans_df = orphan_files(
        make_df(spark, "cold_snapshots", [(1, "t", None, at(1))]),
        make_df(spark, "cold_manifests", [(1, f"file://{referenced}")]),
        list_files(spark, str(tmp_path), "t"),
        now=datetime.now(timezone.utc) + timedelta(hours=2),
    )
    assert collect_rows(orphans_df, "object_path", "size_bytes") == [(str(orphan), 5)]
    assert orphan.exists()
