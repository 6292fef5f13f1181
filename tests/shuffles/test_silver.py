"""Tests for deduplicating and partitioning the silver readings."""

from fleetlake.operators.dedup import has_key_skew
from fleetlake.operators.readings import silver_readings
from fleetlake.plans import silver
from fleetlake.sources.lake import READINGS
from tests.builders import day, collect_rows, make_example_batch
from tests.shuffles.traffic import N_ROWS, make_full_day_batch, count_shuffled_rows


def test_initial_load_and_rebuild_shuffle_each_reading_once(spark, lake):
    readings, _, devices, _ = make_full_day_batch(spark)
    for load in (
        lambda: silver.load_readings(lake, readings, devices, [day(10)]),
        lambda: silver.rebuild_readings(lake, readings, devices),
    ):
        assert N_ROWS <= count_shuffled_rows(spark, load) < 1.1 * N_ROWS
        assert lake[READINGS].read().count() == N_ROWS


def test_all_dedup_strategies_return_the_same_rows(spark):
    readings, _, devices, _ = make_example_batch(spark)
    expected = collect_rows(silver_readings(readings, devices))
    range_layout = READINGS.distribute
    for layout, skewed in ((None, False), (range_layout, False), (range_layout, True)):
        deduped_df = silver_readings(readings, devices, layout=layout, flooded=skewed)
        assert collect_rows(deduped_df) == expected


def test_skew_is_detected_for_hot_key_but_not_high_volume_device(spark):
    df = spark.range(400_000).selectExpr(
        "'D1' AS device_id", "timestamp_micros(id) AS ts"
    )
    assert not has_key_skew(df)
    assert has_key_skew(df.selectExpr("device_id", "timestamp_micros(0) AS ts"))
