"""Shuffle tests for archiving daily partitions from the hot table to the cold table."""

from fleetlake.plans import archive
from fleetlake.sources.lake import COLD_READINGS, READINGS
from tests.builders import day
from tests.shuffles.traffic import N_ROWS, count_shuffled_rows, make_full_day_silver


def test_archiving_and_rearchiving_a_partition_avoid_shuffle(spark, lake):
    silver_df = make_full_day_silver(spark)
    for _ in range(2):
        lake[READINGS].overwrite(silver_df)
        assert (
            count_shuffled_rows(
                spark, lambda: archive.run_archive(lake, day(20), hot_days=5)
            )
            < 100
        )
        assert lake[COLD_READINGS].read().count() == N_ROWS
