"""Tests that streaming output is independent of micro-batch order, boundaries and replays."""

import random
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetlake.plans import gold
from fleetlake.session import run_concurrently
from fleetlake.sources import lake as tables
from fleetlake.streaming import device_stats, gate, signal_gaps
from tests.builders import (
    at,
    make_batch,
    collect_column,
    day,
    make_df,
    make_reading,
    collect_rows,
    session,
)

# Three daily batches. The last resends a reading and is blocked by its final row's null timestamp.
READINGS = [
    make_reading("D1", at(10), steps=5),
    make_reading("D2", at(10, "09:00"), steps=700),
    make_reading("D1", at(11), steps=6),
    make_reading("D1", at(10, "20:00"), day(11), steps=7),
    make_reading("D7", at(11)),
    make_reading("D1", at(10), day(12), steps=900),
    make_reading("D1", at(12)),
    make_reading("D1", None, day(12)),
]
SESSIONS = [
    session("S1", at(10), at(10, "09:00")),
    session("S1", at(10), at(10, "11:00"), day(12)),
]


@pytest.fixture(scope="module")
def devices(spark):
    return make_batch(spark).devices


@pytest.fixture
def raw(spark):
    return lambda *rows: make_df(spark, "bronze_readings", rows)


def test_quality_gate_detects_cross_batch_duplicates_and_ignores_replays(
    lake, devices, raw
):
    def collect_verdicts():
        return collect_rows(
            gate.get_live_gate_verdicts(lake, devices),
            "total_rows",
            "duplicate_rows",
            "blocked",
        )

    first_batch_df = raw(make_reading("D1", at(10)), make_reading("D7", at(10)))
    for _ in range(2):
        gate.update_gate(lake, first_batch_df, 0, devices)
    assert collect_verdicts() == [(2, 0, False)]
    gate.update_gate(lake, raw(make_reading("D1", at(10), steps=9)), 1, devices)
    assert collect_verdicts() == [(3, 1, True)]
    for batch_id, day_number in ((2, 11), (2, 11), (3, 10), (3, 10)):
        gate.update_gate(
            lake, raw(make_reading("D1", at(day_number))), batch_id, devices
        )
    assert collect_verdicts() == [(1, 0, False), (4, 2, True)]


def test_micro_batches_are_written_once_then_compacted(spark, lake, devices, raw):
    def process_batch(batch_id, batch_df):
        run_concurrently(
            spark,
            lambda: gate.update_gate(lake, batch_df, batch_id, devices),
            lambda: device_stats.update_device_stats(lake, batch_df, devices),
            lambda: signal_gaps.update_signal_gaps(lake, batch_df, devices),
        )

    seen_files = set()
    for batch_index in range(20):
        process_batch(
            batch_index,
            raw(make_reading("D1", at(10) + timedelta(minutes=5 * batch_index))),
        )
        new_files = (
            set(Path(lake.root.removeprefix("file:")).rglob("*.parquet")) - seen_files
        )
        assert sum(pq.read_metadata(path).num_rows for path in new_files) == 3
        seen_files |= new_files
    process_batch(20, raw(make_reading("D1", at(11))))
    assert lake[gate.DELIVERY_PARTIALS].scan([day(10)]).count() == 1
    assert collect_column(lake[gate.GATE_VERDICTS].read(), "total_rows") == [20]
    assert collect_column(lake[device_stats.DEVICE_STATS].read(), "readings_count") == [
        20
    ]
    for spec in (device_stats.TRACK_PARTIALS, signal_gaps.SPAN_PARTIALS):
        assert lake[spec].days() == [day(11)]


def test_device_stats_accept_late_rows_after_far_future_timestamp(lake, devices, raw):
    resent_reading = make_reading("D1", at(10), day(17), heart_rate=50)
    late_df = raw(resent_reading, make_reading("D1", at(10, "09:01"), day(17)))
    for batch_df in (
        raw(make_reading("D1", at(10)), make_reading("D1", at(900), day(10))),
        late_df,
        late_df,
    ):
        device_stats.update_device_stats(lake, batch_df, devices)
    assert collect_rows(device_stats.get_live_device_stats(lake, devices)) == [
        ("D1", 2, 50, 70, 50, at(10, "09:01"), day(10))
    ]


def test_signal_gaps_are_correct_after_each_out_of_order_batch(lake, devices, raw):
    rng = random.Random(3)
    timestamps_by_device = {"D1": set(), "D2": set()}
    for first_day in (10, 20, 2, 27, 14):
        reading_keys = [
            (
                rng.choice(list(timestamps_by_device)),
                at(first_day) + timedelta(hours=12 * rng.randrange(16)),
            )
            for _ in range(7)
        ]
        for device_id, ts in reading_keys:
            timestamps_by_device[device_id].add(ts)
        signal_gaps.update_signal_gaps(
            lake, raw(*(make_reading(*key) for key in reading_keys)), devices
        )
        assert collect_rows(signal_gaps.signal_gaps(lake, devices)) == [
            (device_id, start, end, (end - start) // timedelta(minutes=1))
            for device_id, timestamps in timestamps_by_device.items()
            for start, end in pairwise(sorted(timestamps))
            if end - start > timedelta(hours=24)
        ]


def test_signal_gap_is_retracted_when_late_reading_fills_it(lake, devices, raw):
    signal_gaps.update_signal_gaps(
        lake, raw(make_reading("D1", at(10)), make_reading("D1", at(12))), devices
    )
    assert collect_column(signal_gaps.signal_gaps(lake, devices), "gap_minutes") == [
        2880
    ]
    for _ in range(2):
        signal_gaps.update_signal_gaps(
            lake, raw(make_reading("D1", at(11), day(13))), devices
        )
        assert signal_gaps.signal_gaps(lake, devices).isEmpty()


def snapshot_tables(lake):
    specs = tables.LAYER_TABLES["silver"] + tables.LAYER_TABLES["gold"]
    return {
        spec.name: collect_rows(lake[spec].read().drop("loaded_at", "checked_at"))
        for spec in specs
    }
