"""Tests for fault injection: exact counts, no unintended changes and deterministic sampling."""

from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException

from fleetlake.operators import drift, faults, quality
from fleetlake.plans import drills
from fleetlake.queries.faults import drills as queries
from fleetlake.queries.history import History
from fleetlake.sources.scratch import materialize
from tests.builders import at, make_batch, collect_column, day, collect_rows

VALUE_COLUMNS = ("device_id", "ts", "heart_rate", "steps", "spo2", "battery")


@pytest.fixture(scope="module")
def data(spark, data_dir):
    return History(spark, data_dir)


@pytest.fixture(scope="module")
def clean(data):
    return materialize(data.readings())


def collect_records(df):
    return df.toArrow().to_pylist()


def by_day(rows, get_date):
    rows_by_date = defaultdict(list)
    for row in rows:
        rows_by_date[get_date(row)].append(row)
    return rows_by_date


def test_injects_exact_count_of_each_fault_per_day(spark, data_dir, data, clean):
    originals = {(row["device_id"], row["ts"]): row for row in collect_records(clean)}
    registered_ids = set(collect_column(data.delivered("devices"), "device_id"))
    corrupted_rows = collect_records(queries.inject_row_faults(spark, data_dir))
    for rows in by_day(corrupted_rows, lambda row: row["source_ts"].date()).values():
        rows_per_fault = round(len(rows) * Fraction(2, 100))
        change_counts = Counter()
        for row in rows:
            original = originals.pop((row["source_device_id"], row["source_ts"]))
            changed_columns = tuple(
                name for name in VALUE_COLUMNS if row[name] != original[name]
            )
            change_counts[row["fault"], row["copies"], *changed_columns] += 1
        assert change_counts == Counter(
            {
                (None, 1): len(rows) - 4 * rows_per_fault,
                ("duplicate", 2): rows_per_fault,
                ("out_of_range", 1, "heart_rate"): rows_per_fault // 2,
                ("out_of_range", 1, "spo2"): rows_per_fault - rows_per_fault // 2,
                ("null_key", 1, "device_id"): rows_per_fault // 2,
                ("null_key", 1, "ts"): rows_per_fault - rows_per_fault // 2,
                ("orphan_device", 1, "device_id"): rows_per_fault,
            }
        )
        orphan_ids = {
            row["device_id"] for row in rows if row["fault"] == "orphan_device"
        }
        assert len(orphan_ids - registered_ids - {None}) == rows_per_fault
    assert not originals
    for row in corrupted_rows:
        heart_rate, spo2 = row["heart_rate"], row["spo2"]
        is_out_of_range = (
            -49 <= heart_rate <= -1 or 251 <= heart_rate <= 299 or 101 <= spo2 <= 110
        )
        assert is_out_of_range == (row["fault"] == "out_of_range")
        assert (None in (row["device_id"], row["ts"])) == (row["fault"] == "null_key")


def test_fault_sampling_is_independent_of_partitioning(data, clean):
    def inject(df):
        return collect_rows(
            faults.inject_row_faults(df, data.delivered("devices"), 0.08, 42),
            *VALUE_COLUMNS,
        )

    assert inject(clean.repartition(7)) == inject(clean.orderBy("battery"))


def test_rejects_infeasible_fault_rates(data, clean):
    devices_df = data.delivered("devices")
    for rate in (0.26, -0.01):
        with pytest.raises(ValueError):
            faults.inject_row_faults(clean, devices_df, rate, 42)
    three_row_df = materialize(clean.filter(clean.event_date == data.run_date).limit(3))
    with pytest.raises(PySparkException, match="do not fit"):
        faults.inject_row_faults(three_row_df, devices_df, 0.25, 42).collect()


def test_delays_afternoon_readings_of_sampled_devices_by_three_days(
    spark, data_dir, clean
):
    delayed_df = materialize(queries.delay_rows(spark, data_dir))
    assert collect_rows(delayed_df, *VALUE_COLUMNS[:3]) == collect_rows(
        clean, *VALUE_COLUMNS[:3]
    )
    high_rate_df = faults.delay_rows(clean, 0.9, 42)
    for result_df, rate in (
        (delayed_df, Fraction(8, 100)),
        (high_rate_df, Fraction(9, 10)),
    ):
        for event_date, rows in by_day(
            collect_records(result_df), lambda row: row["ts"].date()
        ).items():
            reporting_ids = {row["device_id"] for row in rows}
            sampled_ids = {row["device_id"] for row in rows if row["device_drawn"]}
            assert len(sampled_ids) == min(
                round(len(rows) * rate / 144), len(reporting_ids)
            )
            for row in rows:
                is_late = row["device_id"] in sampled_ids and row["ts"].hour >= 12
                assert row["delivery_date"] == event_date + timedelta(
                    days=3 if is_late else 0
                )


def test_outages_drop_entire_device_days(spark, test_data):
    device_days = collect_records(
        queries.drop_outages(spark, str(test_data / "sf0.01"))
    )
    outage_starts = [row for row in device_days if row["outage_days"] is not None]
    assert {row["outage_days"] for row in outage_starts} == {2, 3, 4, 5}
    for rows in by_day(device_days, lambda row: row["event_date"]).values():
        assert sum(row in outage_starts for row in rows) == round(
            len(rows) * Fraction(2, 100)
        )
    outage_keys = {
        (row["device_id"], row["event_date"] + timedelta(days=offset))
        for row in outage_starts
        for offset in range(row["outage_days"])
    }
    for row in device_days:
        is_online = (row["device_id"], row["event_date"]) not in outage_keys
        assert row["readings_after"] == row["readings_before"] * is_online
        assert row["sessions_after"] == row["sessions_before"] * is_online


def test_injected_column_is_populated_from_its_start_date(spark):
    raw_df = spark.range(200).selectExpr(
        "id", f"date_add(DATE'{day(1)}', int(id / 100)) AS dt"
    )
    injected_rows = collect_rows(faults.inject_skin_temp(raw_df, day(2), 42))
    assert injected_rows == collect_rows(
        faults.inject_skin_temp(raw_df.repartition(3), day(2), 42)
    )
    assert {value for _, dt, value in injected_rows if dt == day(1)} == {None}
    assert all(
        value == round(value, 1) and 30 < value < 37
        for _, _, value in injected_rows[100:]
    )


def test_each_check_counts_only_its_own_fault_when_all_are_injected(spark):
    device_owners = {f"D{i}": "U1" for i in range(100)}
    full_day_df = spark.range(100 * 288).selectExpr(
        "concat('D', id div 288) AS device_id",
        f"timestamp_seconds({int(at(1, '00:00').timestamp())} + pmod(id, 288) * 300) AS ts",
        *(f"80 AS {name}" for name in VALUE_COLUMNS[2:]),
        f"DATE'{day(1)}' AS event_date",
    )
    devices_df = make_batch(spark, owners=device_owners, days=[1, 4]).devices
    corrupted_df = materialize(
        drills.inject_all_faults(full_day_df, devices_df, 0.08, 42, day(4))
    )
    counts_df = quality.compute_delivery_counts(
        quality.compute_track_counts(corrupted_df), devices_df
    )
    silent_count = 2
    late_count = round(98 * 288 * 0.08 / 144) * 144
    rows_per_fault = round((98 * 288 - late_count) * 0.08)
    fault_columns = ("duplicate_rows", "null_key", "orphan_device", "out_of_range")
    assert collect_rows(
        counts_df, "batch_date", "silent_devices", "late_keys", *fault_columns
    ) == [
        (
            day(1),
            silent_count,
            0,
            rows_per_fault,
            rows_per_fault,
            rows_per_fault,
            rows_per_fault,
        ),
        (day(4), len(device_owners), late_count, 0, 0, 0, 0),
    ]
    assert collect_rows(drift.infer_column_additions(corrupted_df, ["skin_temp"])) == [
        ("skin_temp", day(4))
    ]


def test_two_percent_fault_rate_warns_without_blocking(spark, data_dir, data):
    report_df = queries.all_faults_quality_report(spark, data_dir)
    latest_df = report_df.filter(report_df.batch_date == data.run_date)
    statuses = dict(collect_rows(latest_df, "check_name", "status"))
    assert {statuses[name] for name in ("duplicate_readings", "null_key")} == {"pass"}
    assert {statuses[name] for name in ("out_of_range", "orphan_device")} == {"warn"}
    assert statuses["schema_change"] == "warn"
