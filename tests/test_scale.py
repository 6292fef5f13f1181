"""Tests for the physical plan properties needed to scale to large, skewed input."""

import re
from contextlib import redirect_stdout
from io import StringIO
from types import SimpleNamespace

import pytest

from fleetlake.days import DayRange
from fleetlake.operators import dashboards, quality, readings
from fleetlake.queries import discover_queries
from fleetlake.queries.history import History
from fleetlake.schemas import MEASURES
from fleetlake.sources import scratch
from fleetlake.sources.lake import READINGS
from tests.builders import at, make_batch, day

SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def get_plan(df, mode="simple"):
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_executed_plan(df):
    df.toArrow()
    return get_plan(df).split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def flooded(spark):
    """Return a skewed batch in which device D1 accounts for about half of the rows."""
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(hash(id) < 0, 'D1', string(id)) AS device_id",
        f"timestamp_micros({int(at(10).timestamp())}000000 + id) AS ts",
        *(f"80 AS {name}" for name in MEASURES),
        f"DATE'{day(10)}' AS dt",
    )
    return make_batch(spark)._replace(readings=scratch.materialize(skewed_df))


@pytest.mark.parametrize("as_backfill", [False, True])
def test_skew_join_splits_hot_key_when_registry_is_not_broadcast(
    flooded, configure, as_backfill
):
    configure(SKEW_JOIN_SETTINGS)
    batch = flooded.as_one_delivery(day(10)) if as_backfill else flooded
    for operator in (readings.silver_readings, readings.classify_readings):
        assert "skew=true" in get_executed_plan(operator(batch.readings, batch.devices))


def test_partial_deduplication_runs_before_shuffle(flooded):
    extended_df = flooded.readings.selectExpr("*", "33.5D AS skin_temp")
    plans = [
        get_plan(readings.silver_readings(df, flooded.devices))
        for df in (flooded.readings, extended_df)
    ]
    for plan in plans:
        assert re.search(
            r"Exchange hashpartitioning\(device_id.*\n.*GroupLimit.*Partial", plan
        )
        assert plan.count("Exchange hashpartitioning") == 1


def test_history_date_range_pushes_down_batch_date_filter(spark, data_dir):
    plan = get_plan(
        History(spark, data_dir).readings(DayRange.before(day(10))), "formatted"
    )
    assert f"LessThanOrEqual(dt,{day(16)})" in plan


def test_quality_report_scans_readings_once(spark, data_dir, monkeypatch):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(get_plan(df))
        return scratch.materialize(df)

    monkeypatch.setattr(
        "fleetlake.queries.history.materialize", record_plan_and_materialize
    )
    plans.append(get_plan(History(spark, data_dir).quality_report()))
    assert len(re.findall(r"FileScan parquet \[[^\]]*\bts#", "".join(plans))) == 1


def test_full_device_day_aggregates_to_six_rows(spark):
    df = spark.range(288).selectExpr(
        "'D1' AS device_id",
        f"timestamp_seconds({int(at(10, '00:00').timestamp())} + id * 300) AS ts",
        *(f"80 AS {name}" for name in MEASURES),
        f"DATE'{day(10)}' AS dt",
    )
    assert quality.compute_track_counts(df).count() == 6


def test_lookup_prunes_partitions_and_columns_and_pushes_down_device_filter(lake):
    week_df = lake[READINGS].scan(DayRange.lookback(day(10), 6))
    plan = get_plan(dashboards.device_daily_trend(week_df, "D1"), "formatted")
    assert re.search(rf"PartitionFilters: .*>= {day(4)}.*<= {day(10)}", plan)
    assert "EqualTo(device_id,D1)" in plan
    assert "ReadSchema: struct<device_id:string,heart_rate:bigint>" in plan


def test_validation_filters_are_pushed_down_to_raw_scan(spark, data_dir):
    plan = get_plan(History(spark, data_dir).readings(), "formatted")
    assert "GreaterThanOrEqual(heart_rate,30)" in plan


@pytest.mark.parametrize(
    "name", ["session_vitals", "battery_drain_model", "delay_rows"]
)
def test_readings_are_scanned_and_deduplicated_once(spark, data_dir, name):
    plan = get_executed_plan(discover_queries()[name](spark, data_dir))
    assert len(re.findall(r"FileScan parquet \[[^\]]*heart_rate", plan)) == 1


@pytest.mark.parametrize(
    "name",
    ["session_vitals", "scan_estimate", "no_signal_devices", "workload_run_medians"],
)
def test_range_and_rank_queries_avoid_cross_joins_udfs_and_single_partition_sorts(
    spark, data_dir, name
):
    plan = get_plan(discover_queries()[name](spark, data_dir))
    assert not re.search("CartesianProduct|NestedLoop|Python|Pandas", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(1)).inputFiles()
    assert files and all(
        scratch.get_shared_folder(spark).split(":")[-1] in file for file in files
    )


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
