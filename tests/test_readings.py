"""Tests for reading validation, plus hand-calculated metrics and quality checks for one batch."""

import random
from datetime import timedelta

import pytest

from fleetlake.days import add_days
from fleetlake.operators import metrics, quality, readings
from fleetlake.operators.frames import create_empty_df
from fleetlake.operators.sessions import build_silver_sessions
from tests.builders import (
    at,
    make_batch,
    day,
    make_df,
    make_reading,
    collect_rows,
    make_example_batch,
)


@pytest.fixture(scope="module")
def example(spark):
    return make_example_batch(spark)


@pytest.fixture(scope="module")
def silver(example):
    return readings.silver_readings(example.readings, example.devices)


def build_quality_report(batch):
    counts_df = quality.compute_delivery_counts(
        quality.compute_track_counts(batch.readings), batch.devices
    )
    return quality.quality_report(
        counts_df, create_empty_df(counts_df.sparkSession, "batch_date date")
    )


def test_quarantine_reason_is_first_failed_rule(example):
    classified_df = readings.classify_readings(example.readings, example.devices)
    assert collect_rows(
        readings.filter_rejected(classified_df), "quarantine_reason", "device_id", "ts"
    ) == [
        ("null_key", None, at(30, "09:00")),
        ("null_key", "D1", None),
        ("orphan_device", "D9", at(30, "09:00")),
        ("out_of_range", "D1", at(30, "09:05")),
        ("out_of_range", "D1", at(30, "09:10")),
        ("out_of_range", "D1", at(30, "09:15")),
        ("out_of_window", "D3", at(22, "23:59:59")),
        ("out_of_window", "D3", at(31, "00:00")),
        ("out_of_window", "D9", at(1, "09:00")),
    ]
    valid_df = readings.filter_valid_readings(example.readings, example.devices)
    assert collect_rows(
        readings.filter_accepted(classified_df), *valid_df.columns
    ) == collect_rows(valid_df)


def test_deduplication_prefers_latest_batch_then_lowest_values(spark):
    duplicates = [
        make_reading("D1", at(10), day(10), heart_rate=40),
        make_reading("D1", at(10), day(12), heart_rate=90, steps=0),
        make_reading("D1", at(10), day(12), heart_rate=80, steps=None),
        make_reading("D1", at(10), day(12), heart_rate=80, steps=9),
        make_reading("D1", at(10), day(12), heart_rate=80, steps=9, skin_temp=40.0),
        make_reading("D1", at(10), day(13), heart_rate=999),
    ]
    for rows in (duplicates, duplicates[::-1]):
        batch = make_batch(spark, rows)
        deduplicated_df = readings.silver_readings(batch.readings, batch.devices)
        assert collect_rows(
            deduplicated_df, "heart_rate", "steps", "skin_temp", "batch_date"
        ) == [(80, 9, 40.0, day(12))]


@pytest.mark.parametrize(
    ("lookback", "dropped"),
    [(7, []), (7, ["skin_temp"]), (512, ["skin_temp"]), (513, ["skin_temp"])],
)
def test_deduplication_matches_brute_force_at_boundary_values(spark, lookback, dropped):
    rng = random.Random(lookback)
    boundary_values = {
        "heart_rate": (30, 250),
        "steps": (0, 2**31 - 1, None),
        "spo2": (70, 100),
        "battery": (0, 100),
        "skin_temp": (-1.0, 40.0, None),
    }
    start_times = (at(10, "23:00"), at(10, "23:00:00.000001"), at(-30000, "23:00"))
    timestamps = [
        start + timedelta(minutes=5 * slot)
        for start in start_times
        for slot in range(30)
    ]
    rows = [
        make_reading("D1", ts, add_days(ts.date(), rng.choice((0, 1, lookback))))
        | {name: rng.choice(choices) for name, choices in boundary_values.items()}
        for ts in timestamps
        for _ in range(rng.choice((1, 3, 40)))
    ]
    value_columns = [name for name in boundary_values if name not in dropped]

    def sort_key(row):
        return -row["dt"].toordinal(), [
            (row[name] is None, row[name]) for name in value_columns
        ]

    expected_rows = [
        min((row for row in rows if row["ts"] == ts), key=sort_key)
        for ts in sorted(timestamps)
    ]
    raw_df = make_df(spark, "bronze_readings", rows).drop(*dropped)
    result_df = readings.silver_readings(
        raw_df, raw_df.select("device_id", "dt").distinct(), lookback
    )
    assert collect_rows(result_df, "ts", *value_columns, "batch_date") == [
        tuple(row[name] for name in ("ts", *value_columns, "dt"))
        for row in expected_rows
    ]


def test_user_metrics_do_not_double_count_across_devices(example, silver):
    metrics_df = metrics.user_daily_metrics(
        silver, build_silver_sessions(example.sessions), example.devices
    )
    assert collect_rows(metrics_df) == [
        ("U1", day(30), 300, 126.7, 60, 250, 390, 2),
        ("U2", day(23), None, 30.0, 30, 30, 0, 1),
    ]


def test_device_health_includes_no_signal_days_since_activation(example, silver):
    health_df = metrics.device_health(
        metrics.aggregate_daily_device_stats(silver), example.devices, day(30)
    )
    assert collect_rows(health_df.groupBy("device_id").count()) == [
        ("D1", 8),
        ("D2", 8),
        ("D3", 8),
        ("D4", 1),
    ]
    assert collect_rows(
        health_df.filter("has_signal").drop("user_id", "model", "firmware")
    ) == [
        ("D1", day(30), 2, 0.007, 79.5, 79, at(30, "08:05"), True),
        ("D2", day(30), 1, 0.003, 0.0, 0, at(30, "08:00"), True),
        ("D3", day(23), 1, 0.003, 100.0, 100, at(23, "00:00"), True),
    ]


def test_device_health_and_outages_are_empty_without_readings(example, silver):
    empty_df = silver.limit(0)
    stats_df = metrics.aggregate_daily_device_stats(empty_df)
    assert metrics.device_health(stats_df, example.devices, day(30)).isEmpty()
    assert metrics.find_outage_spans(empty_df, example.devices, day(30)).isEmpty()


def test_each_check_has_its_own_denominator(example):
    columns = ("check_name", "rows_evaluated", "rows_failed", "failure_rate", "status")
    assert collect_rows(build_quality_report(example), *columns) == [
        ("duplicate_readings", 12, 1, 0.0833, "fail"),
        ("late_arrival", 4, 1, 0.25, "warn"),
        ("null_key", 14, 2, 0.1429, "fail"),
        ("orphan_device", 14, 1, 0.0714, "warn"),
        ("out_of_range", 14, 3, 0.2143, "warn"),
        ("out_of_window", 14, 3, 0.2143, "warn"),
        ("schema_change", None, 0, None, "pass"),
        ("silent_devices", 4, 2, 0.5, "warn"),
    ]


@pytest.mark.parametrize(
    ("distinct", "copies", "blocked"),
    [(19, 1, False), (1899, 100, True), (0, 0, False)],
)
def test_quality_gate_blocks_only_when_unrounded_rate_exceeds_five_percent(
    spark, distinct, copies, blocked
):
    rows = [make_reading(f"D{n}", at(30)) for n in range(distinct)]
    batch = make_batch(spark, rows + rows[:copies], days=[30])
    failures = collect_rows(
        quality.get_blocking_failures(build_quality_report(batch)), "failure_rate"
    )
    assert failures == ([(0.05,)] if blocked else [])


def test_reconciliation_detects_missing_row(example, silver):
    counts_df = quality.compute_delivery_counts(
        quality.compute_track_counts(example.readings), example.devices
    )
    quarantine_df = readings.filter_rejected(
        readings.classify_readings(example.readings, example.devices)
    )

    def reconcile(silver_df):
        return collect_rows(
            quality.reconcile_row_counts(
                counts_df, *map(quality.rows_per_delivery, (silver_df, quarantine_df))
            )
        )

    assert reconcile(silver) == [(day(30), 14, 4, 9, 0, 1, 1, 0, True, True)]
    incomplete_df = silver.filter("device_id != 'D2'")
    assert reconcile(incomplete_df) == [(day(30), 14, 3, 9, 0, 1, 1, 1, False, False)]
