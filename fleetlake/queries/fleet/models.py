"""Battery drain and activity classification models trained on the readings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from fleetlake.days import DayRange, date_in_days
from fleetlake.functions.times import hour_number
from fleetlake.operators import models
from fleetlake.operators.sessions import label_readings
from fleetlake.queries.history import History
from fleetlake.sources.scratch import materialize

log = logging.getLogger(__name__)


def battery_drain_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate idle battery drain per five minutes and extra drain per step, by device model."""
    history = History(spark, data_dir)
    return models.battery_drain_model(history.measures(), history.current("devices"))


def _predict_last_week(history: History) -> DataFrame:
    measures_df = history.measures(period=hour_number)
    features_df = measures_df.select(
        "device_id", "ts", "heart_rate", "steps", "spo2", "event_date"
    )
    labeled_df = materialize(label_readings(features_df, history.sessions()))
    is_holdout = date_in_days("event_date", DayRange.lookback(history.run_date, 6))
    classifier = models.ActivityClassifier.fit(labeled_df.filter(~is_holdout))
    return labeled_df.filter(is_holdout).select(
        "device_id", "ts", "label", classifier.prediction().alias("predicted")
    )


def activity_kind_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted activity for the last week's readings, training on earlier data.

    Logs accuracy and per-class recall; ``activity_classifier_scores`` returns these metrics.
    """
    predictions_df = _predict_last_week(History(spark, data_dir))
    for score in models.evaluate_predictions(predictions_df).collect():
        log.info(
            "%s: %d of %d held-out readings right",
            score.kind,
            score.correct,
            score.examples,
        )
    return predictions_df


def activity_classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity classifier's accuracy and per-class recall on the held-out last week."""
    return models.evaluate_predictions(_predict_last_week(History(spark, data_dir)))
