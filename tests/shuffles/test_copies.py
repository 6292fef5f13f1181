"""Tests for copying a stored table and sizing the partitions used to sort the copies."""

from fleetlake.plans.layouts import trial_copies
from fleetlake.session import tune_partition_sizes
from fleetlake.sources.lake import READINGS
from tests.shuffles.traffic import N_ROWS, count_shuffled_rows, make_full_day_silver


def test_trial_layouts_are_copied_without_a_shuffle(spark, lake):
    lake[READINGS].overwrite(make_full_day_silver(spark))

    def copy_layouts():
        with trial_copies(lake[READINGS]) as tables:
            assert {table.read().count() for table in tables.values()} == {N_ROWS}

    assert count_shuffled_rows(spark, copy_layouts) < 100


def test_partition_size_decreases_for_large_table_and_never_increases(spark):
    session = spark.newSession()
    for stored_bytes, task_bytes in ((5000 << 20, 10 << 20), (100 << 20, 20 << 20)):
        tune_partition_sizes(session, stored_bytes, task_bytes)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == str(10 << 20)
    assert (
        session.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
        == "500"
    )
