"""Shuffle tests for the unique key constraint on stored readings."""

from fleetlake.operators.constraints import Unique, count_violations
from fleetlake.schemas import READING_KEY
from tests.shuffles.traffic import N_ROWS, count_shuffled_rows, make_full_day_silver


def test_duplicate_keys_are_counted_without_shuffling_every_key(spark):
    clean_df = make_full_day_silver(spark)
    duplicates_df = clean_df.filter("device_id = 'D7'")

    def check_uniqueness():
        counts = count_violations(
            clean_df.union(duplicates_df).union(duplicates_df),
            [Unique(READING_KEY)],
            {},
        )
        assert counts.first().violations == 288

    assert count_shuffled_rows(spark, check_uniqueness) < N_ROWS / 10
