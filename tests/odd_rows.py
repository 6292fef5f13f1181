"""Synthetic edge-case rows with values at and beyond the boundaries of every rule."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MAX_INT32 = 2**31 - 1


def june_date(day: int) -> date:
    return date(2026, 6, day)


def at(day: int, time: str) -> datetime:
    return datetime.fromisoformat(f"{june_date(day)}T{time}+00:00")


def make_job(
    name,
    source_tables,
    target_table,
    *,
    day=26,
    error=None,
    billed=2**20,
    elapsed_us=1500,
    mode="view",
):
    created_at = at(day, "23:59:59.999999")
    ended_at = created_at + timedelta(microseconds=elapsed_us)
    metadata = (
        f"odd-{name}",
        created_at,
        created_at,
        ended_at,
        "Pipeline-runner@example.org",
    )
    outcome = ("QUERY", "DONE", error, 2**20, billed, None)
    return (*metadata, *outcome, source_tables, target_table, "odd", mode, None)


def partition(partition_id, rows=5, tier="ACTIVE"):
    return (
        "silver",
        "odd",
        partition_id,
        rows,
        600_000_000,
        None,
        1,
        tier,
        None,
        june_date(26),
    )


EDGE_CASE_ROWS = {
    "bronze_readings": [
        ("odd", at(19, "00:00:00"), 30, None, 70, 0, None, june_date(26)),
        ("odd", at(18, "23:59:59.999999"), 70, 1, 97, 50, None, june_date(26)),
        (
            "odd",
            at(26, "23:59:59.999999"),
            250,
            MAX_INT32,
            100,
            100,
            float("nan"),
            june_date(26),
        ),
        (
            "odd",
            at(26, "23:54:59.999999"),
            250,
            MAX_INT32,
            100,
            100,
            -1.0,
            june_date(26),
        ),
        ("odd", at(27, "00:00:00"), 70, 1, 97, 50, None, june_date(26)),
        ("odd", at(20, "00:00:00"), 60, 5, 97, 50, None, june_date(20)),
        ("odd", at(20, "00:00:00"), 90, None, 97, 50, None, june_date(24)),
        ("odd", at(20, "00:00:00"), 90, 7, 97, 50, None, june_date(24)),
        ("odd", at(20, "00:00:00"), 90, 7, 97, 50, 36.6, june_date(24)),
        ("odd", at(20, "00:00:00"), 29, 7, 97, 50, None, june_date(26)),
        ("odd", at(21, "00:00:00.000001"), 70, 0, 97, 50, None, june_date(21)),
        ("odd", at(22, "12:00:00"), 70, 0, 97, 50, None, june_date(22)),
        ("odd", at(22, "12:00:00"), 65, 0, 97, 50, None, june_date(22)),
        (
            "odd",
            at(26, "12:00:00") - timedelta(days=21000),
            70,
            0,
            97,
            50,
            None,
            june_date(26),
        ),
        ("", at(26, "12:00:00"), 70, 0, 97, 50, None, june_date(26)),
        ("", at(26, "12:05:00"), 70, 0, 97, 49, None, june_date(26)),
        ("ODD", at(26, "12:00:00"), 251, -1, 69, 101, None, june_date(26)),
        (None, None, None, None, None, None, None, june_date(26)),
        (None, None, None, None, None, None, None, june_date(26)),
    ],
    "bronze_sessions": [
        (
            "reused",
            "odd",
            "sleep",
            at(18, "23:59:59"),
            at(26, "23:59:59.999999"),
            june_date(19),
        ),
        (
            "reused",
            "odd",
            "sleep",
            at(26, "01:00:00"),
            at(26, "02:00:59"),
            june_date(26),
        ),
        (
            "moved",
            "odd",
            "sleep",
            at(19, "00:00:00"),
            at(19, "08:00:00"),
            june_date(19),
        ),
        ("moved", "odd", "sleep", at(20, "00:00:00"), None, june_date(26)),
        (
            "reversed",
            "odd",
            "sleep",
            at(21, "01:00:00"),
            at(21, "00:58:30"),
            june_date(21),
        ),
        (
            "tied",
            "odd",
            "\U0001f4a4",
            at(20, "00:00:00"),
            at(21, "00:00:00.000001"),
            june_date(24),
        ),
        (
            "tied",
            "odd",
            "\uff5a",
            at(20, "00:00:00"),
            at(21, "00:00:00.000001"),
            june_date(24),
        ),
        ("", None, None, at(26, "00:00:00"), at(26, "00:00:00"), june_date(26)),
        (
            "after",
            "odd",
            "sleep",
            at(26, "22:00:00"),
            at(27, "06:00:00"),
            june_date(27),
        ),
    ],
    "bronze_devices": [
        *(
            ("odd", None, "odd", None, june_date(20), june_date(day))
            for day in (20, 21, 24, 25, 26)
        ),
        ("", "", None, "", None, june_date(26)),
        ("future", "", "odd", None, june_date(27), june_date(26)),
    ],
    "bronze_users": [
        ("", None, None, None, june_date(26)),
        ("idle", "65+ ", "", None, june_date(26)),
    ],
    "query_jobs": [
        *(
            make_job(f"chain{n}", [f"odd.t{n}"], f"odd.t{(n + 1) % 8}")
            for n in range(8)
        ),
        make_job(
            "self",
            ["odd.t3", "odd.t3", None, "odd.t1"],
            "odd.t3",
            elapsed_us=-2500,
            mode="table",
        ),
        make_job("twin", [], None, elapsed_us=-1999, billed=0, mode="table"),
        make_job("failed1", None, "odd.t1", error="stopped", billed=None, mode="build"),
        make_job(
            "failed2",
            ["odd.unused"],
            "odd.t2",
            error="stopped",
            billed=2**41,
            mode="build",
        ),
        make_job("unmetered", None, None, day=30, billed=None),
    ],
    "table_partitions": [
        *map(
            partition,
            ("20260230", "20250101\n", " 2025010", "00000101", "202501", None),
        ),
        partition("\u0662\u0660\u0662\u0665\u0660\u0661\u0660\u0661"),
        partition("20240229", rows=None, tier=None),
        partition("20250521", tier="LONG_TERM"),
        *map(partition, ("20250522", "20260327", "20260328")),
    ],
    "scan_requests": [
        (-1, "silver", "odd", None, None),
        (-2, "silver", "odd", date(2025, 5, 22), date(2025, 5, 22)),
        (-3, "silver", "odd", date(2025, 5, 22), date(2025, 5, 21)),
        (-4, "silver", "odd", date.min, date.max),
        (-5, "Silver", "odd", None, None),
    ],
    "cold_snapshots": [
        (-1, "odd", None, at(20, "09:00:00"), None),
        (-2, "odd", None, at(20, "09:00:00"), None),
        (-3, "odd", None, at(20, "08:59:59.999999"), None),
        (-4, "empty", None, at(1, "00:00:00"), None),
    ],
    "cold_manifests": [
        (-1, "a://odd/b://current", date(2025, 5, 22), 5, 10),
        (-1, "odd/lost", date(2024, 2, 29), 0, 10),
        (-2, "://odd/kept", None, 1, 10),
        (-3, "x://odd/expired", date(2025, 5, 21), 5, 10),
    ],
    "cold_objects": [
        ("c://odd/b://current", "odd", True, 10, None),
        ("odd/b://current", "odd", True, 10, None),
        ("odd/kept", "unlogged", True, 10, None),
        ("odd/expired", "odd", True, None, at(27, "08:00:00")),
        ("odd/young", "odd", True, 10, at(27, "08:00:00.000001")),
    ],
}


def copy_with_edge_case_rows(source: Path, target: Path) -> None:
    """Copy each table from ``source`` to ``target`` with its edge-case rows appended."""
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(source / f"{name}.parquet")
        records = [dict(zip(table.column_names, row, strict=True)) for row in rows]
        edge_cases = pa.Table.from_pylist(records, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target / f"{name}.parquet"
        )
