"""Mix sources to target weights by entropy balancing, using only DataFrame operations.

Among all sampling rates that meet each source's target word count, entropy balancing chooses those
closest to 1 in relative entropy. They have the form ``exp(tilt * size)``, capped at the maximum
number of copies, with one tilt per source. The tilts minimise a convex dual whose gradient is the
difference between expected and target word counts. Each document belongs to one source, so the
Hessian is diagonal and a Newton step for all sources is a single aggregation. The rates are then
rounded to integer copy counts.

Sources are never collected to the driver, so there can be as many sources as documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.frames import join_results, store, text_or_empty
from fleetlake.llm.words import WHITE_SPACE
from fleetlake.operators.frames import splittable_join

WeightFunction = Callable[[DataFrame], DataFrame]

_MAX_NEWTON_STEPS = 100
_ROUNDING_PASSES = 3
# Limits each sorted block to about 1 / (4 * _BLOCKS_PER_LOGIT) of a source's documents.
_BLOCKS_PER_LOGIT = 256


def cycling_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a function that assigns ``cycle`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = F.asc_nulls_last("source")
        partitioned = sources.repartitionByRange(order).withColumn(
            "block", F.spark_partition_id()
        )
        ranked = _with_exclusive_prefix_sum(
            store(partitioned).withColumn("all", F.lit(0)), "all", order, F.lit(1)
        )
        index = (F.col("before") % len(cycle)).cast("int")
        return ranked.select(
            "source", F.lit([float(w) for w in cycle])[index].alias("weight")
        )

    return assign_weights


def plan_mix(
    documents: DataFrame,
    weight_fn: WeightFunction,
    *,
    share: float = 1.0,
    max_copies: int = 3,
) -> DataFrame:
    """Compute per-document ``copies`` for a mix of ``share`` times the corpus word count.

    ``weight_fn`` adds a ``weight`` column to a DataFrame of distinct ``source`` values. Words are
    allocated to sources by weight, capped at ``max_copies`` times each source's word count; any
    excess is redistributed by weight. Adds ``size`` in words, ``source_size``, the source's
    ``target``, ``rate``, ``copies`` and ``taken`` (``copies * size``). ``copies`` is the rate rounded
    up or down, and each source misses its target by less than one of its documents. The result is
    deterministic.

    A null source is treated as a separate source, and sources without a positive weight contribute
    no words. Null texts and texts without words get size 0 and one copy. Rows with the same
    ``doc_id`` (including null), source and text get the same number of copies, and each counts
    towards the target.
    """
    source = F.col("source").cast("string")
    join_keys = {
        "row_key": F.xxhash64(F.col("doc_id"), text_or_empty()),
        "source_key": _source_key(source),
    }
    size = F.regexp_count(text_or_empty(), F.lit(f"[^{WHITE_SPACE}]+")).cast("long")
    doc_sizes = documents.select(
        *(join_keys[name].alias(name) for name in join_keys), size.alias("size")
    )
    doc_counts = store(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("n"))
    )

    histogram = store(
        doc_counts.groupBy("source_key", "size").agg(F.sum("n").alias("n"))
    )
    targets = _allocate_targets(histogram, weight_fn, share, max_copies)
    tilts = _solve_tilts(histogram, targets, max_copies)
    with_tilts = splittable_join(doc_counts, tilts, ["source_key"], "inner")
    rounded = _round_sampling_rates(
        with_tilts.withColumn("rate", _sampling_rate(max_copies)).drop("tilt")
    )
    plan = rounded.select(*join_keys, "size", "source_size", "target", "rate", "copies")
    return join_results(
        documents, plan.withColumn("taken", F.col("copies") * F.col("size")), join_keys
    )


def _source_key(source: Column) -> Column:
    """Build a non-null join key: ``:`` plus the source name, or an empty string for null."""
    return F.coalesce(F.concat(F.lit(":"), source), F.lit(""))


def _allocate_targets(
    histogram: DataFrame, weight_fn: WeightFunction, share: float, max_copies: int
) -> DataFrame:
    """Allocate target word counts by weighted water-filling, redistributing any excess over a cap."""
    n_words = F.col("n") * F.col("size")
    squared_sizes = n_words.cast("decimal(19, 0)") * F.col("size")
    sources = histogram.groupBy("source_key").agg(
        F.sum(n_words).alias("source_size"),
        F.try_divide(F.sum(squared_sizes).cast("double"), F.sum(n_words)).alias(
            "typical_size"
        ),
        F.min(F.nullifzero("size")).alias("least_size"),
    )
    source_name = F.when(F.col("source_key") != "", F.substr("source_key", F.lit(2)))
    weights = weight_fn(sources.select(source_name.alias("source"))).select(
        _source_key(F.col("source")).alias("source_key"), F.col("weight").cast("double")
    )
    weight = F.greatest("weight", F.lit(0.0))
    cap = max_copies * F.col("source_size")
    sources = store(sources.join(weights, "source_key", "left"))

    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining = share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(weight * level, cap)).drop(
                "weight"
            )
        level = next_level


def _sampling_rate(max_copies: int) -> Column:
    exponent = F.col("tilt") * F.col("size")
    return F.when(exponent < math.log(max_copies), F.exp(exponent)).otherwise(
        float(max_copies)
    )


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's tilt by Newton's method, bisecting if a step leaves the bracket."""
    tilt = F.col("tilt")
    target = F.col("target")
    size = F.col("size")
    low = F.coalesce(-50 / F.col("least_size"), F.lit(0.0))
    high = F.coalesce(math.log(max_copies + 1) / F.col("least_size"), F.lit(0.0))
    initial_tilt = (
        F.when(target >= max_copies * F.col("source_size"), high)
        .when(target <= 0, low)
        .otherwise(F.log(target / F.col("source_size")) / F.col("typical_size"))
    )
    state = targets.withColumns({"tilt": initial_tilt, "low": low, "high": high})
    state = state.drop("typical_size", "least_size")

    def exact_sum(value: Column) -> Column:
        """Sum as decimals so the result is order-independent and the solver is deterministic."""
        return F.sum(value.cast("decimal(38, 9)")).cast("double")

    expected_words = F.col("n") * size * _sampling_rate(max_copies)
    gradient = exact_sum(expected_words) - target
    curvature = exact_sum(
        F.when(_sampling_rate(max_copies) < max_copies, expected_words * size)
    )
    is_unconverged = F.abs("gradient") > F.greatest(target * 1e-5, F.lit(0.25))
    for _ in range(_MAX_NEWTON_STEPS):
        evaluated = store(
            splittable_join(histogram, state, ["source_key"], "inner")
            .groupBy(*state.columns)
            .agg(gradient.alias("gradient"), curvature.alias("curvature"))
        )
        if evaluated.filter(is_unconverged).isEmpty():
            return evaluated.select("source_key", "source_size", "target", "tilt")
        low = F.when(F.col("gradient") < 0, tilt).otherwise(F.col("low"))
        high = F.when(F.col("gradient") > 0, tilt).otherwise(F.col("high"))
        newton = tilt - F.try_divide("gradient", "curvature")
        next_tilt = F.when(~is_unconverged, tilt).when(
            (newton > low) & (newton < high), newton
        )
        updates = {
            "tilt": next_tilt.otherwise((low + high) / 2),
            "low": low,
            "high": high,
        }
        state = evaluated.withColumns(updates).drop("gradient", "curvature")
    raise ArithmeticError("the sources' tilts did not converge")


def _round_sampling_rates(rates: DataFrame) -> DataFrame:
    """Round all rates down, then round selected rates up until each source reaches its target.

    Documents are ranked by Pareto sampling with a hash-based uniform draw, so each is rounded up
    with probability close to the fractional part of its rate. Each pass stops at the first document
    that would exceed the target, and the next pass fills the gap with smaller documents. The final
    pass may overshoot if that reduces the error.
    """
    fraction = F.col("rate") - F.floor("rate")
    uniform = (F.pmod(F.xxhash64("row_key"), F.lit(1 << 40)) + 0.5) / (1 << 40)
    sort_key = _logit(uniform) - _logit(
        F.greatest(F.least(fraction, F.lit(1 - 1e-9)), F.lit(1e-9))
    )
    rounded = store(rates.withColumns({"copies": F.floor("rate"), "turn": sort_key}))
    n_words = F.col("n") * F.col("size")
    for passes_left in reversed(range(_ROUNDING_PASSES)):
        required_gap = n_words if passes_left else n_words / 2
        gap = F.first("target") - F.sum(n_words * F.col("copies"))
        gaps = rounded.groupBy("source_key").agg(gap.alias("gap"))
        candidates = (
            splittable_join(
                rounded.filter("copies < rate"), gaps, ["source_key"], "inner"
            )
            .filter(required_gap <= F.col("gap"))
            .withColumn("block", F.floor(F.col("turn") * _BLOCKS_PER_LOGIT))
        )
        increments = (
            _with_exclusive_prefix_sum(
                candidates, "source_key", F.struct("turn", "row_key"), n_words
            )
            .filter(F.col("before") + required_gap <= F.col("gap"))
            .select("row_key", "source_key", F.lit(1).alias("more"))
        )
        joined = rounded.join(increments, ["row_key", "source_key"], "left")
        copies = F.col("copies") + F.zeroifnull("more")
        rounded = store(joined.withColumn("copies", copies).drop("more"))
    return rounded


def _logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def _with_exclusive_prefix_sum(
    df: DataFrame, group_col: str, order: Column, amount: Column
) -> DataFrame:
    """Add ``before``, each group's exclusive prefix sum of ``amount``, sorting only within a ``block``."""

    def sum_preceding(value: Column, *keys: str, order_by: Column) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum(value).over(window))

    block_totals = df.groupBy(group_col, "block").agg(F.sum(amount).alias("offset"))
    offsets = block_totals.withColumn(
        "offset", sum_preceding(F.col("offset"), group_col, order_by=F.col("block"))
    )
    prefix_sum = F.col("offset") + sum_preceding(
        amount, group_col, "block", order_by=order
    )
    return (
        df.join(offsets, [group_col, "block"])
        .withColumn("before", prefix_sum)
        .drop("offset")
    )
