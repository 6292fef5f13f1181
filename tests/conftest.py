"""Fixtures: a shared Spark session, the input tables, and an empty lake per test."""

from __future__ import annotations

import os
from pathlib import Path
from uuid import uuid4

import pytest

from fleetlake.session import build_session
from fleetlake.sources.lake import Lake
from fleetlake.sources.scratch import CHECKPOINT_DIR_KEY
from tests.odd_rows import copy_with_edge_case_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a non-UTC time zone to catch time-zone-dependent results."""
    session = build_session(
        min(8, os.cpu_count()),
        {
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def test_data():
    """Return the directory containing the input tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(test_data, tmp_path_factory):
    """Return a directory of the smallest input tables, with edge-case rows added to each."""
    tables_dir = tmp_path_factory.mktemp("tables")
    copy_with_edge_case_rows(test_data / "sf0.001", tables_dir)
    return str(tables_dir)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "the lake"), f"test_{uuid4().hex}")
