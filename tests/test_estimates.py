"""Tests for sketch accuracy against exact counts and classifier accuracy on held-out days."""

from collections import Counter

import pytest

from fleetlake.operators import models, sketches
from fleetlake.queries.fleet.models import (
    activity_classifier_scores,
    activity_kind_classifier,
)
from fleetlake.queries.quality.profiles import (
    approx_batch_cardinality,
    approx_flooding_devices,
)
from fleetlake.queries.statements import expand_includes
from tests.builders import at, collect_column, day, make_df, collect_rows
from tests.comparison import assert_matches_sql, connect

EXACT_CARDINALITY_SQL = """
    SELECT ['day', 'month', 'all'][1 + bit_count(grouping(month, dt))],
           coalesce(dt, month, min(dt)), count(*), count(DISTINCT device_id),
           count(DISTINCT (device_id, ts))
    FROM (SELECT *, date_trunc('month', dt)::DATE AS month FROM bronze_readings)
    WHERE device_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ROLLUP (month, dt)
"""
EXACT_SHARES_SQL = """
    SELECT dt, device_id, sum(count(*)) OVER (PARTITION BY dt), count(*)
    FROM bronze_readings WHERE device_id IS NOT NULL GROUP BY dt, device_id
"""
LABELS_SQL = "SELECT device_id, ts, label FROM ${labelled_readings}"
TRAINING_LABELS_SQL = LABELS_SQL + " WHERE event_date < ${latest_delivery} - 6"
HELD_OUT_LABELS_SQL = LABELS_SQL + " WHERE event_date >= ${latest_delivery} - 6"


def run_reference_query(sql, data_dir):
    with connect(data_dir) as connection:
        return sorted(connection.sql(expand_includes(sql)).fetchall())


def test_cardinality_estimates_are_within_five_percent(spark, data_dir):
    estimates = collect_rows(approx_batch_cardinality(spark, data_dir))
    for estimate, exact in zip(
        estimates, run_reference_query(EXACT_CARDINALITY_SQL, data_dir), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_reports_only_heavy_hitter_devices_and_misses_none(spark, data_dir):
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_rows(approx_flooding_devices(spark, data_dir))
    }
    for batch_date, device_id, total, count in run_reference_query(
        EXACT_SHARES_SQL, data_dir
    ):
        if (batch_date, device_id) in heavy_hitters:
            assert count >= 0.04 * total
            assert heavy_hitters[batch_date, device_id] == (
                total,
                pytest.approx(count, abs=0.01 * total),
            )
        else:
            assert count < 0.05 * total


def test_detects_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    device_id_expr = "CASE WHEN id < 10000 THEN 'at 5%' WHEN id < 17999 THEN 'under 4%' ELSE string(id) END"
    df = spark.range(200_000).selectExpr(
        f"{device_id_expr} AS device_id", f"DATE'{day(1)}' AS dt"
    )
    assert collect_rows(
        sketches.find_heavy_hitter_devices(df.repartition(8)), "device_id", "rows_est"
    ) == [("at 5%", pytest.approx(10_000, abs=2000))]


def test_classifier_beats_majority_class_baseline(spark, data_dir):
    predictions_df = activity_kind_classifier(spark, data_dir)
    assert_matches_sql(
        predictions_df.drop("predicted"), expand_includes(HELD_OUT_LABELS_SQL), data_dir
    )
    ((majority_class, _),) = Counter(
        row[2] for row in run_reference_query(TRAINING_LABELS_SQL, data_dir)
    ).most_common(1)
    outcomes = collect_rows(predictions_df, "label", "predicted")
    error_count = sum(label != predicted for label, predicted in outcomes)
    assert error_count <= 0.6 * sum(label != majority_class for label, _ in outcomes)
    scores = dict(
        collect_rows(activity_classifier_scores(spark, data_dir), "kind", "hit_rate")
    )
    assert scores["all"] == pytest.approx(1 - error_count / len(outcomes))
    assert scores.keys() == {"all", *(label for label, _ in outcomes)}


def test_classifier_defaults_to_day_without_training_data(spark):
    ddl = "ts timestamp, heart_rate bigint, steps bigint, spo2 bigint, label string"
    df = make_df(
        spark, ddl, [(at(1), 250, None, 70, "sleep"), (at(1), 30, 2**40, 100, "sleep")]
    )
    for training_df, expected in ((df.limit(0), "day"), (df, "sleep")):
        prediction = models.ActivityClassifier.fit(training_df).prediction()
        assert collect_column(df.select(prediction.alias("kind")), "kind") == [
            expected,
            expected,
        ]
