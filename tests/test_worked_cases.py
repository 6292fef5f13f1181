"""Tests for reports on small inputs with hand-computed expected results."""

import pytest

from fleetlake.operators import metrics, pricing, quality, readings, registry, retention
from fleetlake.settings import GIB
from tests.builders import at, make_batch, day, make_df, make_reading, collect_rows


def make_partition_snapshot(spark, snapshot_day, row_counts):
    rows = [
        {
            "dataset": "silver",
            "table_name": table_name,
            "partition_id": f"{day(day_number):%Y%m%d}",
            "total_rows": row_count,
            "total_logical_bytes": GIB,
            "physical_bytes": GIB // 2,
            "captured_on": day(snapshot_day),
        }
        for (table_name, day_number), row_count in row_counts.items()
    ]
    return make_df(spark, "table_partitions", rows)


def test_detects_registry_changes_across_three_snapshots(spark):
    entries = [("D1", "U1", "1.0", 1), ("D2", "U2", "1.0", 1), ("D1", "U3", "1.0", 2)]
    entries += [("D1", "U3", "1.0", 5), ("D2", "U2", "2.0", 5)]
    rows = [
        (device_id, user_id, "band", version, day(1), day(n))
        for device_id, user_id, version, n in entries
    ]
    assert collect_rows(
        registry.detect_registry_changes(make_df(spark, "bronze_devices", rows))
    ) == [
        ("D1", day(2), "changed", "U1", "U3", "1.0", "1.0"),
        ("D2", day(2), "removed", "U2", None, "1.0", None),
        ("D2", day(5), "added", None, "U2", None, "2.0"),
    ]


def test_outage_spans_cover_reporting_gaps_and_may_be_ongoing(spark):
    reported_days = [("D1", day(2)), ("D1", day(5)), ("D1", day(6)), ("D2", day(3))]
    reported_df = make_df(spark, "device_id string, event_date date", reported_days)
    assert collect_rows(
        metrics.find_outage_spans(
            reported_df, make_batch(spark, days=[6]).devices, day(6)
        )
    ) == [
        ("D1", day(3), day(4), 2, False),
        ("D2", day(2), day(2), 1, False),
        ("D2", day(4), day(6), 3, True),
    ]


def test_arrival_delay_uses_earliest_arrival_of_each_reading(spark):
    rows = [
        make_reading("D1", at(1)),
        make_reading("D1", at(1), day(3)),
        make_reading("D1", at(1, "09:00"), day(3)),
        make_reading("D2", at(1), day(3)),
        make_reading("D2", at(2), day(10)),
    ]
    assert collect_rows(
        quality.compute_arrival_delays(make_df(spark, "bronze_readings", rows))
    ) == [
        (0, 1, 1, 0.25, True),
        (2, 2, 2, 0.75, True),
        (8, 1, 1, 1.0, False),
    ]


def test_archive_plan_chunks_existing_partitions(spark):
    partitions_df = make_partition_snapshot(
        spark, 100, {("t", day_number): 5 for day_number in (1, 4, 9, 10)}
    )
    assert collect_rows(retention.build_archive_plan(partitions_df, chunk_size=2)) == [
        ("t", day(1), 1, day(1), day(4), 5),
        ("t", day(4), 1, day(1), day(4), 5),
        ("t", day(9), 2, day(9), day(9), 5),
    ]


def test_row_count_mismatch_blocks_purge_for_entire_table(spark):
    partitions_df = make_partition_snapshot(
        spark, 100, {("a", 1): 5, ("a", 2): 5, ("b", 1): 5, ("b", 2): 5}
    )
    snapshots_df = make_df(
        spark, "cold_snapshots", [(1, "a", None, at(99)), (2, "b", None, at(99))]
    )
    manifest_rows = [
        (1, "w", day(1), 2),
        (1, "x", day(1), 3),
        (2, "y", day(1), 5),
        (2, "z", day(2), 4),
    ]
    status_df = retention.compute_archive_status(
        partitions_df, snapshots_df, make_df(spark, "cold_manifests", manifest_rows)
    )
    assert collect_rows(
        status_df, "table_name", "partition_date", "status", "may_purge"
    ) == [
        ("a", day(1), "verified", True),
        ("a", day(2), "missing", False),
        ("b", day(1), "verified", False),
        ("b", day(2), "mismatch", False),
    ]


def test_backfill_adds_very_late_rows_drops_removed_devices_and_reverts_resends(spark):
    rows = [
        make_reading("D1", at(1, "01:00")),
        make_reading("D1", at(1, "02:00"), day(20)),
        make_reading("D2", at(1, "03:00")),
        make_reading("D1", at(1, "04:00"), steps=1),
        make_reading("D1", at(1, "04:00"), day(2), steps=2),
    ]
    daily_batch = make_batch(spark, rows)
    backfill_batch = make_batch(spark, rows, owners={"D1": "U1"}).as_one_delivery(
        day(20)
    )
    daily_df = readings.silver_readings(daily_batch.readings, daily_batch.devices)
    backfill_df = readings.silver_readings(
        backfill_batch.readings, backfill_batch.devices, 26
    )
    assert collect_rows(readings.compare_readings(daily_df, backfill_df)) == [
        (day(1), 1, 1, 1, 1)
    ]


def test_rewrite_is_restorable_while_parent_snapshot_and_files_are_retained(spark):
    snapshot_rows = [(1, "t", None, at(1)), (2, "t", 1, at(18)), (3, "t", 2, at(19))]
    manifest_rows = [
        (1, "a", day(1), 9),
        (2, "store://b", day(1), 9),
        (2, "c", None, 4),
    ]
    manifest_rows += [(3, "d", day(1), 8)]
    changes_df = retention.summarize_commit_changes(
        make_df(spark, "cold_snapshots", snapshot_rows),
        make_df(spark, "cold_manifests", manifest_rows),
        make_df(spark, "cold_objects", [(path, "t", True) for path in "abd"]),
        now=at(20),
    )
    assert collect_rows(changes_df.drop("table_name")) == [
        (1, day(1), 1, 0, 0, 9, False, None),
        (2, None, 1, 0, 0, 4, False, None),
        (2, day(1), 1, 1, 9, 9, False, False),
        (3, None, 0, 1, 4, 0, True, False),
        (3, day(1), 1, 1, 9, 8, True, True),
    ]


def test_scan_hits_cold_storage_only_if_range_includes_archived_partition(spark):
    partitions_df = make_partition_snapshot(spark, 100, {("t", 10): 1, ("t", 50): 1})
    date_ranges = [
        (None, None),
        (day(11), day(49)),
        (day(11), day(50)),
        (day(50), day(10)),
    ]
    request_rows = [
        (request_id, "silver", "t", *bounds)
        for request_id, bounds in enumerate(date_ranges)
    ]
    requests_df = make_df(spark, "scan_requests", request_rows)
    comparison_df = pricing.compare_archive_cutoffs(
        partitions_df, requests_df, [49, 50]
    )
    assert collect_rows(comparison_df) == [
        ("t", 49, 2, 0.046, 0.02, 4, 2),
        ("t", 50, 1, 0.023, 0.01, 4, 1),
    ]


def test_early_deletion_fee_covers_remaining_minimum_storage_duration(spark):
    objects_to_delete = [("a", "t", True, GIB, at(1)), ("b", "t", True, GIB, None)]
    fees_df = pricing.estimate_early_deletion_fees(
        make_df(spark, "cold_objects", objects_to_delete), at(31)
    )
    assert collect_rows(
        fees_df, "storage_class", "unknown_age_files", "early_files", "fee_usd"
    ) == [
        ("archive", 1, 1, pytest.approx(0.0012 * 335 / 30)),
        ("coldline", 1, 1, pytest.approx(0.004 * 2)),
        ("nearline", 1, 0, 0),
    ]
