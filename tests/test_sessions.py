"""Tests for upserting sessions by session_id, which does not determine the date partition."""

import random

from fleetlake.operators.sessions import build_silver_sessions
from fleetlake.plans.silver import load_sessions
from fleetlake.sources.lake import SESSIONS
from tests.builders import at, day, make_df, collect_rows, session

COMPARED_COLUMNS = ("session_id", "started_at", "batch_date")


def load(lake, *sessions):
    batch_dates = {row[-1] for row in sessions}
    load_sessions(lake, make_df(lake.spark, "bronze_sessions", sessions), batch_dates)


def upsert_sequentially(sessions):
    target_rows = []
    for batch_date in sorted({row[-1] for row in sessions}):
        earliest_starts = {}
        for session_id, _, _, started_at, _, dt in sessions:
            if dt == batch_date and 0 <= (dt - started_at.date()).days <= 7:
                earliest_starts[session_id] = min(
                    started_at, earliest_starts.get(session_id, started_at)
                )
        target_rows = [
            row
            for row in target_rows
            if row[0] not in earliest_starts or (batch_date - row[1].date()).days > 7
        ]
        target_rows += [(*entry, batch_date) for entry in earliest_starts.items()]
    return sorted(target_rows)


def test_full_rebuild_matches_incremental_loads(spark, lake):
    rng = random.Random(7)
    batch_days = (10, 13, 18, 26)
    sessions = [
        session(f"S{rng.randrange(25)}", at(dt - rng.randrange(-1, 10)), None, day(dt))
        for dt in batch_days
        for _ in range(30)
    ]
    expected = upsert_sequentially(sessions)
    assert (
        collect_rows(
            build_silver_sessions(make_df(spark, "bronze_sessions", sessions)),
            *COMPARED_COLUMNS,
        )
        == expected
    )
    for dt in (*batch_days, batch_days[-1]):
        load(lake, *(row for row in sessions if row[-1] == day(dt)))
    assert collect_rows(lake[SESSIONS].read(), *COMPARED_COLUMNS) == expected


def test_upsert_removes_session_from_old_partition_when_start_date_changes(lake):
    original = session("S1", at(10), None)
    load(lake, original)
    load(lake, session("S1", at(11), None, day(12)))
    load(lake, original)
    lake[SESSIONS].refresh()
    assert lake[SESSIONS].days() == [day(11)]
    assert collect_rows(lake[SESSIONS].read(), *COMPARED_COLUMNS) == [
        ("S1", at(11), day(12))
    ]
