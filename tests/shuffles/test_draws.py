"""Shuffle tests for sampling rows for fault injection or late arrival."""

from fleetlake.operators import faults
from tests.builders import collect_rows
from tests.shuffles.traffic import (
    N_ROWS,
    make_full_day_batch,
    count_shuffled_rows,
    make_full_day_silver,
)


def test_fault_injection_shuffles_few_rows_and_matches_full_ranking(spark):
    clean_df = make_full_day_silver(spark)
    devices = make_full_day_batch(spark).devices
    actual = []

    def inject_faults():
        actual.extend(
            collect_rows(faults.inject_row_faults(clean_df, devices, 0.08, 42))
        )

    assert count_shuffled_rows(spark, inject_faults) < N_ROWS / 5
    assigned_df = faults.assign_faults(faults.shuffle_readings(clean_df, 42), 0.08)
    assert actual == collect_rows(faults.apply_faults(assigned_df, devices, 42))
