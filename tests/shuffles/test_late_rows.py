"""Tests that merging a few late rows into a partition does not shuffle the rest of it."""

import pytest

from fleetlake.plans import silver
from fleetlake.sources import lake as tables
from tests.builders import at, make_batch, day, make_reading, collect_rows
from tests.shuffles.traffic import N_ROWS, make_full_day_batch, count_shuffled_rows


@pytest.fixture
def loaded(spark, lake, configure):
    readings, _, devices, _ = make_full_day_batch(spark)
    silver.rebuild_readings(lake, readings, devices)
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    return lake


def load_late_rows(lake, *rows, **options):
    late_batch = make_batch(lake.spark, rows, days=[11])
    silver.load_readings(
        lake, late_batch.readings, late_batch.devices, [day(11)], **options
    )


def stored(lake):
    df = lake[tables.READINGS].read()
    return df.count(), collect_rows(
        df.filter("batch_date > event_date"), "device_id", "ts"
    )


def test_quarantine_release_does_not_shuffle_other_devices(spark, loaded):
    load_late_rows(
        loaded,
        make_reading("new", at(10), day(11)),
        make_reading("D7", at(10), day(11)),
    )
    loaded[tables.DEVICES].overwrite(
        make_batch(spark, (), (), {"new": "U1", "D7": "U1"}, [12]).devices
    )
    assert (
        count_shuffled_rows(spark, lambda: silver.release_quarantine(loaded))
        < N_ROWS / 20
    )
    assert stored(loaded) == (N_ROWS + 1, [("new", at(10))])


def test_late_batch_does_not_shuffle_other_devices(spark, loaded):
    keys = [("D1", at(10)), ("D2", at(10, "08:01"))]
    late_rows = [make_reading(*key, day(11)) for key in keys]
    assert (
        count_shuffled_rows(spark, lambda: load_late_rows(loaded, *late_rows))
        < N_ROWS / 20
    )
    assert stored(loaded) == (N_ROWS + 1, keys)


def test_reload_removes_superseded_rows_without_shuffling_other_devices(spark, loaded):
    load_late_rows(loaded, make_reading("D1", at(10), day(11)))
    corrected = make_reading("D2", at(10), day(11))
    assert (
        count_shuffled_rows(
            spark, lambda: load_late_rows(loaded, corrected, supersede=True)
        )
        < N_ROWS / 20
    )
    assert stored(loaded) == (N_ROWS - 1, [("D2", at(10))])
