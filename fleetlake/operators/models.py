"""Models trained on silver readings. Both are fitted from counts and sums in a single pass."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.numbers import integer_divide
from fleetlake.functions.times import elapsed_micros, utc_hour
from fleetlake.functions.tracks import SLOT_MICROS
from fleetlake.schemas import VITAL_RANGES

DEFAULT_KIND = "day"

# Step counts use log2 bins; the last bin is open-ended.
_STEP_BINS = 14


def battery_drain_model(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Fit a least-squares regression of five-minute battery drain on steps, per device model.

    Each example pairs a reading with the one exactly five minutes earlier, unless the battery was
    charged in between. Both have the same offset from the five-minute grid, and a device has at
    most 288 readings a day per offset, so window partitions stay small for high-volume devices too.
    """
    offset = F.pmod(F.unix_micros("ts"), SLOT_MICROS)
    window = Window.partitionBy("device_id", offset).orderBy("ts")
    deltas = readings.select(
        "device_id",
        F.col("steps").cast("double"),
        (F.lag("battery").over(window) - F.col("battery")).alias("drain"),
        elapsed_micros(F.lag("ts").over(window), "ts").alias("elapsed"),
    )
    steps, drain = F.col("steps"), F.col("drain")
    examples = deltas.filter(
        (F.col("elapsed") == SLOT_MICROS) & steps.isNotNull() & (drain >= 0)
    )
    terms = {
        "n": F.lit(1),
        "x": steps,
        "y": drain,
        "xx": steps * steps,
        "xy": steps * drain,
    }
    device_stats = examples.groupBy("device_id").agg(
        *(F.sum(term).alias(name) for name, term in terms.items()),
        F.min(steps).alias("fewest"),
        F.max(steps).alias("most"),
    )
    n, x, y, xx, xy = map(F.sum, terms)
    slope = F.when(
        F.min("fewest") < F.max("most"), F.try_divide(xy - x * y / n, xx - x * x / n)
    )
    return (
        device_stats.join(devices.select("device_id", "model"), "device_id")
        .groupBy("model")
        .agg(
            n.alias("examples"),
            ((y - slope * x) / n).alias("idle_drain"),
            slope.alias("drain_per_step"),
        )
    )


class _Feature(NamedTuple):
    """A binned feature column with integer values in ``[0, size)``."""

    value: Column
    size: int


def _build_activity_features() -> list[_Feature]:
    def bin_vital(name: str, width: int) -> _Feature:
        low, high = VITAL_RANGES[name]
        return _Feature(
            integer_divide(F.col(name) - low, width), (high - low) // width + 1
        )

    step_bin = F.least(F.ceil(F.log2(F.col("steps") + 1)), F.lit(_STEP_BINS - 1))
    return [
        bin_vital("heart_rate", width=3),
        bin_vital("spo2", width=1),
        _Feature(
            F.when(F.isnull("steps"), _STEP_BINS).otherwise(step_bin), _STEP_BINS + 1
        ),
        _Feature(utc_hour("ts"), 24),
    ]


@dataclass(frozen=True)
class ActivityClassifier:
    """Naive Bayes classifier that labels a silver reading as sleep, day or workout.

    The features are binned heart rate, SpO2, steps and hour of day. The model stores a few hundred
    exact counts regardless of training set size, so fitting is independent of partitioning and
    prediction is a native column expression.
    """

    counts: Mapping[tuple[str, int, int], int]

    @classmethod
    def fit(cls, examples: DataFrame) -> ActivityClassifier:
        """Fit the classifier by counting examples per ``label``, feature and bin."""
        bins = F.array(*(feature.value for feature in _build_activity_features()))
        counts = (
            examples.select("label", F.posexplode(bins))
            .groupBy("label", "pos", "col")
            .count()
        )
        return cls(
            {
                (label, feature, value): n
                for label, feature, value, n in counts.collect()
            }
        )

    def prediction(self) -> Column:
        """Return a column expression for the most probable activity label of each reading."""
        label_counts = Counter()
        for (label, feature, _), count in self.counts.items():
            label_counts[label] += count if feature == 0 else 0
        if not label_counts:
            return F.lit(DEFAULT_KIND)
        scores = (
            F.struct(
                self._log_score(label, count).alias("score"), F.lit(label).alias("kind")
            )
            for label, count in sorted(label_counts.items())
        )
        return F.array_max(F.array(*scores))["kind"]

    def _log_score(self, label: str, label_count: int) -> Column:
        """Return the label's unnormalized log posterior, with Laplace (add-one) smoothing."""
        score = F.lit(math.log(label_count))
        for index, feature in enumerate(_build_activity_features()):
            bin_counts = (
                self.counts.get((label, index, value), 0)
                for value in range(feature.size)
            )
            log_probs = ", ".join(
                f"{math.log((n + 1) / (label_count + feature.size))}D"
                for n in bin_counts
            )
            score += F.get(F.expr(f"array({log_probs})"), feature.value.cast("int"))
        return score


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute ``hit_rate``: recall for each true label, and overall accuracy in the ``all`` row."""
    is_correct = F.col("predicted") == F.col("label")
    outcomes = predictions.select("label", is_correct.alias("hit"))
    return (
        outcomes.rollup("label")
        .agg(F.count("*").alias("examples"), F.count_if("hit").alias("correct"))
        .selectExpr("coalesce(label, 'all') AS kind", "examples", "correct")
        .withColumn("hit_rate", F.try_divide("correct", "examples"))
    )
