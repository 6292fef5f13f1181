"""Tests for schema drift detection in the landing zone."""

import pytest
from pyspark.sql.types import StructType
from fleetlake.operators.drift import schema_events
from fleetlake.sources.lake import SCHEMA_EVENTS
from tests.builders import at, day, make_df, make_reading


@pytest.fixture
def readings(spark):
    rows = [
        make_reading("D1", at(1)),
        make_reading("D1", at(1)),
        make_reading(None, at(2), skin_temp=33.0),
    ]
    return make_df(spark, "bronze_readings", rows)


def test_new_column_emits_one_schema_event_regardless_of_case(spark):
    ddls = ["ID bigint", "id int, note string", "id int", "id int, NOTE string"]
    schemas_by_date = {day(n): StructType.fromDDL(ddl) for n, ddl in enumerate(ddls, 1)}
    assert schema_events("t", ["id", "loaded_at"], schemas_by_date) == [
        ("t", "note", "string", day(2), "added")
    ]
