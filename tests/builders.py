"""Builders for small test DataFrames. Days are numbered from 1 January 2024, which is day 1."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlake.days import add_days
from fleetlake.plans.gold import Metering
from fleetlake.schemas import INPUT_TABLES
from fleetlake.sources.dataset import Batch


def day(day_number: int) -> date:
    return add_days(date(2024, 1, 1), day_number - 1)


def at(day_number: int, time: str = "08:00") -> datetime:
    return datetime.fromisoformat(f"{day(day_number)}T{time}+00:00")


def make_df(spark: SparkSession, ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    schema = StructType.fromDDL(INPUT_TABLES.get(ddl, ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first, with timestamps in UTC."""
    table = df.select(*columns or df.columns).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def make_reading(device_id, ts, dt=None, **overrides) -> dict:
    """Build a reading with valid default values. The delivery date defaults to the event date."""
    defaults = {"heart_rate": 70, "steps": 1, "spo2": 97, "battery": 50}
    return {
        "device_id": device_id,
        "ts": ts,
        "dt": dt or ts.date(),
        **defaults,
        **overrides,
    }


def session(
    session_id, started_at, ended_at, dt=None, device_id="D1", kind="sleep"
) -> tuple:
    return (session_id, device_id, kind, started_at, ended_at, dt or started_at.date())


def make_batch(
    spark: SparkSession, readings=(), sessions=(), owners=None, days=range(1, 41)
) -> Batch:
    """Build a batch with the same registry on each of ``days``. By default, U1 owns D1 and D2."""
    owners = owners or {"D1": "U1", "D2": "U1"}
    devices = [
        (*pair, "band", "1.0", day(1), day(n)) for pair in owners.items() for n in days
    ]
    user_ids = set(owners.values()) - {None}
    users = [
        (user_id, "25-34", "Oslo", day(1), day(n)) for user_id in user_ids for n in days
    ]
    tables = (readings, sessions, devices, users)
    return Batch(
        *(
            make_df(spark, f"bronze_{name}", rows)
            for name, rows in zip(Batch._fields, tables)
        )
    )


def make_empty_metering(spark: SparkSession) -> Metering:
    return Metering(
        make_df(spark, "query_jobs", []), make_df(spark, "table_partitions", [])
    )


def make_example_batch(spark: SparkSession) -> Batch:
    """Build a delivery for day 30 that covers every rule and every case of rule precedence."""
    batch_date = day(30)
    readings = [
        make_reading("D1", at(30, "08:00"), heart_rate=60, steps=100, battery=80),
        make_reading("D1", at(30, "08:05"), steps=200, battery=79),
        make_reading("D1", at(30, "08:05"), steps=200, battery=79),
        make_reading(
            "D2", at(30, "08:00"), heart_rate=250, steps=250, spo2=70, battery=0
        ),
        make_reading(
            "D3",
            at(23, "00:00"),
            batch_date,
            heart_rate=30,
            steps=None,
            spo2=100,
            battery=100,
        ),
        make_reading("D3", at(22, "23:59:59"), batch_date),
        make_reading("D3", at(31, "00:00"), batch_date),
        make_reading(None, at(30, "09:00"), heart_rate=300),
        make_reading("D1", None, batch_date),
        make_reading("D9", at(30, "09:00"), heart_rate=300),
        make_reading("D9", at(1, "09:00"), batch_date),
        make_reading("D1", at(30, "09:05"), heart_rate=251),
        make_reading("D1", at(30, "09:10"), spo2=None),
        make_reading("D1", at(30, "09:15"), steps=-1),
    ]
    sessions = [
        session("S1", at(30, "00:00"), at(30, "06:00:59")),
        session("S1", at(30, "00:10"), at(30, "09:00")),
        session("S2", at(30, "00:00"), at(30, "06:30"), device_id="D2"),
        session("S3", at(30, "17:00"), at(30, "18:00"), kind="workout"),
        session("S4", at(30, "00:00"), at(30, "07:00"), device_id="D4"),
        session(None, at(30, "13:00"), at(30, "14:00")),
    ]
    owners = {"D1": "U1", "D2": "U1", "D3": "U2", "D4": "U2", "D5": "U2"}
    activation_dates = {"D4": batch_date, "D5": day(46)}
    devices = [
        (
            device_id,
            user_id,
            "band",
            "1.0",
            activation_dates.get(device_id, day(1)),
            batch_date,
        )
        for device_id, user_id in owners.items()
    ]
    batch = make_batch(spark, readings, sessions, owners, days=[30])
    return batch._replace(devices=make_df(spark, "bronze_devices", devices))
