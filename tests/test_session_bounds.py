"""Tests for matching readings at and around overlapping session bounds, against brute force."""

import random
from datetime import timedelta

import pytest

from fleetlake.operators import sessions
from tests.builders import at, make_df, make_reading, collect_rows, session

TIMES = [at(10, "21:00") + timedelta(minutes=5 * step) for step in range(96)]


@pytest.fixture(scope="module")
def night(spark):
    """Return synthetic sessions (some reversed or empty) and readings, as tuples and DataFrames."""
    rng = random.Random(3)
    session_rows = [session("long", TIMES[1], TIMES[84], kind="day")]
    for i in range(30):
        start = rng.randrange(2, 80)
        device_id = rng.choice(["D1", "D2", "D3"])
        bounds = TIMES[start], TIMES[start + rng.randrange(-1, 15)]
        session_rows.append(
            session(
                f"S{i}", *bounds, None, device_id, rng.choice(sessions.SESSION_KINDS)
            )
        )
    reading_keys = [
        (device, ts) for device in ("D1", "D2", "D4") for ts in TIMES if ts.hour != 23
    ]
    readings_df = make_df(
        spark, "bronze_readings", [make_reading(*key) for key in reading_keys]
    )
    return (
        session_rows,
        reading_keys,
        sessions.build_silver_sessions(make_df(spark, "bronze_sessions", session_rows)),
        readings_df,
    )


def covers(session_row, device_id, ts):
    return session_row[1] == device_id and session_row[3] <= ts < session_row[4]


def test_session_vitals_counts_readings_within_session_bounds(night):
    session_rows, reading_keys, sessions_df, readings_df = night
    expected = sorted(
        (row[0], sum(covers(row, *key) for key in reading_keys)) for row in session_rows
    )
    assert (
        collect_rows(
            sessions.session_vitals(sessions_df, readings_df), "session_id", "readings"
        )
        == expected
    )


def test_reading_label_is_highest_priority_matching_session_kind(night):
    session_rows, reading_keys, sessions_df, readings_df = night
    expected = [
        (*key, min(kinds, key=sessions.LABEL_PRIORITY.index))
        for key in reading_keys
        if (kinds := [row[2] for row in session_rows if covers(row, *key)])
    ]
    labelled_df = sessions.label_readings(readings_df, sessions_df)
    assert collect_rows(labelled_df, "device_id", "ts", "label") == expected
