"""Tests for date, timestamp, bitmap and exact arithmetic helpers."""

from datetime import date, datetime, timedelta, timezone
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlake.days import DayRange, timestamp_in_days, date_in_days, parse_day
from fleetlake.functions import draws, times, tracks
from fleetlake.functions.numbers import scale_count
from fleetlake.operators.frames import create_literal_df
from tests.builders import at, collect_column, day, make_df, collect_rows

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize(
    "text", ["2024-02-30", "20240130", "2024-1-30", "2024-01-30\n", ""]
)
def test_parse_day_rejects_malformed_and_invalid_dates(text):
    with pytest.raises(ValueError):
        parse_day(text)


@pytest.mark.parametrize("bounds", [(None, day(1)), (day(1), None), (day(2), day(1))])
def test_day_range_rejects_missing_or_reversed_bounds(bounds):
    with pytest.raises(ValueError):
        DayRange(*bounds)


def test_seven_day_lookback_spans_eight_days():
    assert list(DayRange.lookback(day(30), 7)) == [day(n) for n in range(23, 31)]


def test_date_filters_include_both_bounds(spark):
    timestamps = [
        at(1, "23:59:59.999999"),
        at(2, "00:00"),
        at(3, "23:59:59.999999"),
        at(4, "00:00"),
    ]
    df = make_df(spark, "ts timestamp, d date", [(ts, ts.date()) for ts in timestamps])
    days = DayRange(day(2), day(3))
    for condition in (
        timestamp_in_days("ts", days),
        date_in_days("d", days),
        date_in_days("d", list(days)),
    ):
        assert collect_column(df.filter(condition), "ts") == timestamps[1:3]
    assert df.filter(date_in_days("d", [])).isEmpty()


def test_utc_day_and_hour_handle_timestamps_before_and_after_epoch(spark):
    timestamps = [EPOCH - timedelta(microseconds=1), EPOCH, at(70, "05:59:59")]
    df = make_df(spark, "ts timestamp", [(ts,) for ts in timestamps])
    result_df = df.select(
        times.utc_day("ts").alias("day"), times.utc_hour("ts").alias("hour")
    )
    assert collect_rows(result_df) == [(ts.date(), ts.hour) for ts in timestamps]


def test_elapsed_minutes_truncates_toward_zero_and_ignores_dst(spark):
    intervals = [
        (at(1, "01:00"), at(1, "00:58:01")),
        (at(1, "01:00:30"), at(1, "01:01:29")),
        (at(70, "00:00"), at(71, "00:00")),
    ]
    minutes_df = make_df(spark, "a timestamp, b timestamp", intervals).select(
        times.elapsed_minutes("a", "b").alias("minutes")
    )
    assert collect_column(minutes_df, "minutes") == [-1, 0, 1440]


def test_parse_partition_date_accepts_only_valid_yyyymmdd(spark):
    partition_ids = [
        "20240229",
        "20230229",
        "202402",
        "20240229\n",
        "2024-2-9",
        "00000101",
        "__NULL__",
        None,
    ]
    df = make_df(
        spark, "id string", [(partition_id,) for partition_id in partition_ids]
    )
    parsed_df = df.withColumn("day", times.parse_partition_date("id")).dropna()
    assert collect_rows(parsed_df) == [("20240229", date(2024, 2, 29))]


def test_scale_count_rounds_half_to_even(spark):
    counts = [0, 899, 900, 901, 2700, 4500, 10**13 + 900]
    ratio = Fraction(8, 100) / 144
    df = make_df(spark, "n bigint", [(n,) for n in counts])
    result_df = df.withColumn("k", scale_count(F.col("n"), ratio))
    assert collect_rows(result_df) == [(n, round(n * ratio)) for n in counts]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-300, 300), st.sampled_from([0, 0, 1, -1])), min_size=1
    )
)
def test_bitmaps_count_distinct_timestamps_per_day_exactly(spark, slot_offsets):
    timestamps = [
        EPOCH + timedelta(minutes=5 * slot, microseconds=offset)
        for slot, offset in slot_offsets
    ]
    counts_df = (
        make_df(spark, "ts timestamp", [(ts,) for ts in timestamps * 2])
        .groupBy(tracks.track_of("ts").alias("track"))
        .agg(F.bit_or(tracks.slot_bit("ts")).alias("slots"))
        .groupBy(times.utc_day("track").alias("day"))
        .agg(tracks.count_slots("slots").alias("n"))
    )
    dates = [ts.date() for ts in set(timestamps)]
    assert dict(collect_rows(counts_df)) == {d: dates.count(d) for d in dates}


def test_normal_samples_match_requested_mean_and_stddev(spark):
    sample_col = draws.normal(42, "test", ["id"], mean=33.5, spread=0.6)
    mean, stddev = (
        spark.range(100_000).agg(F.avg(sample_col), F.stddev(sample_col)).first()
    )
    assert (mean, stddev) == pytest.approx((33.5, 0.6), abs=0.01)


def test_literal_df_preserves_special_characters(spark):
    record = {
        "text": 'it\'s \\n "${spark.app.name}"\n',
        "n": 3,
        "ok": True,
        "day": day(1),
    }
    assert collect_rows(create_literal_df(spark, [record])) == [tuple(record.values())]
