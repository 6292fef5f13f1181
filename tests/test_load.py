"""Tests for the daily job, backfill and workflow: quality gates, reruns and failure recovery."""

import pytest
from fleetlake.plans import silver
from fleetlake.plans.archive import read_history, run_archive
from fleetlake.plans.workflow import run_workflow
from fleetlake.sources import lake as tables
from tests.builders import (
    at,
    make_batch,
    collect_column,
    day,
    make_reading,
    collect_rows,
)

AUDIT_TIMESTAMP_COLUMNS = ("loaded_at", "checked_at", "detected_at")
OUTPUT_TABLES = (
    *tables.SILVER_TABLES.values(),
    tables.QUARANTINE,
    tables.SCHEMA_EVENTS,
    tables.QUALITY_REPORT,
    tables.COST_DAILY,
    tables.USER_METRICS,
    tables.DEVICE_HEALTH,
    tables.AUDIT_FINDINGS,
)


def state(lake):
    return {
        spec.name: collect_rows(lake[spec].read().drop(*AUDIT_TIMESTAMP_COLUMNS))
        for spec in OUTPUT_TABLES
    }


def collect_daily_steps(lake):
    return collect_rows(
        lake[tables.USER_METRICS].read(), "metric_date", "steps", "published_on"
    )


def stop(*_args):
    raise InterruptedError


def test_loading_older_batch_does_not_overwrite_newer_data(spark, lake):
    versions = [
        make_reading("D1", at(9), steps=1),
        make_reading("D1", at(9), day(10), steps=2),
    ]
    batch = make_batch(spark, versions)
    for day_number in (10, 9):
        daily_batch = batch.on([day(day_number)])
        silver.load_readings(
            lake, daily_batch.readings, daily_batch.devices, [day(day_number)]
        )
    assert collect_rows(lake[tables.READINGS].read(), "steps", "batch_date") == [
        (2, day(10))
    ]


def test_quarantine_release_is_idempotent_and_insert_only(spark, lake):
    rows = [
        make_reading("D1", at(9, "01:00"), steps=1),
        make_reading("D1", at(9, "02:00"), steps=2),
        make_reading("D1", at(9, "03:00"), spo2=1),
        make_reading("D1", at(9, "02:00"), day(10), steps=3),
    ]
    batch = make_batch(spark, rows, days=[10])
    silver.load_readings(lake, batch.readings, batch.devices, [day(9), day(10)])
    silver.load_registries(lake, batch.devices, batch.users)
    assert collect_column(silver.release_quarantine(lake), "steps") == [1]
    assert collect_column(lake[tables.READINGS].read(), "steps") == [1, 3]
    assert silver.release_quarantine(lake).isEmpty()
    run_archive(lake, day(200))
    assert silver.release_quarantine(lake).isEmpty()
