"""Tests for looking up each reading's device in the registry snapshot for its batch."""

import pytest

from fleetlake.operators import frames
from fleetlake.operators.readings import flag_registered, filter_by_registered_devices
from tests.builders import day, make_df, collect_rows

KEY_SCHEMA = "device_id string, dt date"


@pytest.mark.parametrize("threshold", ["10m", "1", "-1"])
def test_registry_lookup_matches_exact_device_and_date(spark, configure, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    days = [day(n) for n in (*range(-19_790, -19_650), *range(140))]
    registered = [("D1", dt) for dt in days[::3]] + [("D2", dt) for dt in days]
    lookup_keys = [
        (device_id, dt)
        for device_id in ("D1", "D2", "d1", None)
        for dt in (*days, None)
    ]
    readings = make_df(spark, KEY_SCHEMA, lookup_keys)
    devices = make_df(spark, KEY_SCHEMA, [*registered, (None, days[0])])
    assert collect_rows(filter_by_registered_devices(readings, devices)) == registered
    flagged = collect_rows(flag_registered(readings, devices))
    assert sorted(flagged, key=str) == sorted(
        ((*key, key in registered) for key in lookup_keys), key=str
    )


def test_only_a_bounded_number_of_keys_is_broadcast(spark, configure, monkeypatch):
    monkeypatch.setattr(frames, "_BROADCAST_KEYS", 5)
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    assert frames.can_broadcast(spark.range(5))
    assert not frames.can_broadcast(spark.range(6))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not frames.can_broadcast(spark.range(1))
