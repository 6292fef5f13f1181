"""Tests that rows already in a table's sort order are not sorted again on write."""

import re

from fleetlake.plans import silver
from fleetlake.sources.lake import READINGS
from fleetlake.sources.tables import Table
from tests.builders import make_example_batch


def test_rebuild_sorts_readings_once(spark, lake, monkeypatch, capsys):
    monkeypatch.setattr(Table, "_insert", lambda _, df: READINGS.sort(df).explain())
    readings, _, devices, _ = make_example_batch(spark)
    silver.rebuild_readings(lake, readings, devices)
    assert len(re.findall(r"\bSort \[event_date", capsys.readouterr().out)) == 1
