"""Skew-resistant running totals, and the ranks, medians and range sums built on them.

A window partitioned by a key sorts all rows for that key in one task. Here each group is split into
blocks along its sort order. Windows run within each block, and only the block subtotals are
accumulated per group, so even a hot key with a third of the rows is distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.draws import random_int64
from fleetlake.functions.numbers import zero_if_null, integer_divide
from fleetlake.operators.frames import splittable_join
from fleetlake.sources.scratch import materialize

_DRAW_BLOCKS_PER_TASK = 4
_MIN_COARSE_BITS = 9

# A block of the value histogram spans a factor of e ** (1 / 256), about 0.4%.
_HISTOGRAM_RESOLUTION = 256


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add ``<col>_so_far`` (inclusive running total) and ``<col>_overall`` within each group.

    Args:
        df: The input; ``keys`` and ``block`` must not be null.
        keys: The grouping columns.
        block: Splits a group into blocks; it must be non-decreasing along ``order_by``.
        order_by: The sort order of the running totals.
        sum_cols: The integer columns to sum; null counts as 0.
    """
    # A nullable block would push a filter into one of the two passes over the input, which would
    # prevent them from reusing the same upstream shuffles.
    with_blocks = df.withColumn("_block", zero_if_null(block))
    block_keys = [*keys, "_block"]
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = with_blocks.groupBy(*block_keys).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    block_offsets = subtotals.select(
        *block_keys,
        *(
            zero_if_null(F.sum(name).over(preceding_window)).alias(f"_carried_{name}")
            for name in sum_cols
        ),
        *(
            zero_if_null(F.sum(name).over(group_window)).alias(f"{name}_overall")
            for name in sum_cols
        ),
    )
    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = with_blocks.withColumns(
        {f"_local_{name}": F.sum(name).over(block_window) for name in sum_cols}
    )
    return local_totals.join(block_offsets, block_keys).select(
        *df.columns,
        *(
            (zero_if_null(f"_local_{name}") + F.col(f"_carried_{name}")).alias(
                f"{name}_so_far"
            )
            for name in sum_cols
        ),
        *(f"{name}_overall" for name in sum_cols),
    )


def shuffle_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    seed: int,
    purpose: str,
    *sum_cols: str,
) -> DataFrame:
    """Rank each group's rows in a reproducible random order, for exact-size sampling.

    Adds ``draw`` (the row's 1-based rank), ``group_size``, and ``<col>_overall`` for each of
    ``sum_cols``. ``id_cols`` must uniquely identify rows within a group. The number of blocks scales
    with the shuffle partition count and does not affect the result.
    """
    with_sort_key = df.withColumns(
        {"_ticket": random_int64(seed, purpose, [*keys, *id_cols]), "_one": F.lit(1)}
    )
    block = F.shiftright("_ticket", 64 - _block_bits(df))
    return add_running_totals(
        with_sort_key, keys, block, ["_ticket", *id_cols], ["_one", *sum_cols]
    ).select(
        *df.columns,
        F.col("_one_so_far").alias("draw"),
        F.col("_one_overall").alias("group_size"),
        *(f"{name}_overall" for name in sum_cols),
    )


def shuffle_days_coarsely(
    df: DataFrame,
    day_col: str,
    id_cols: Sequence[str],
    seed: int,
    purpose: str,
    needs_exact_rank: Callable[[Column, Column, Column], Column],
) -> DataFrame:
    """Rank rows per day like :func:`shuffle_within_groups`, with an exact ``draw`` only if needed.

    ``needs_exact_rank`` receives a block's first and last rank and the row count of its day. Only
    matching blocks are shuffled. Other rows skip the shuffle and get their block's first rank as
    ``draw``. ``df`` is read three times.
    """
    with_sort_key = df.withColumn(
        "_ticket", random_int64(seed, purpose, [day_col, *id_cols])
    )
    bits = max(_block_bits(df), _MIN_COARSE_BITS)
    with_blocks = with_sort_key.withColumn("_block", F.shiftright("_ticket", 64 - bits))
    block_keys = [day_col, "_block"]
    day_window = Window.partitionBy(day_col)
    last_rank, group_size = (
        F.sum("count").over(window)
        for window in (day_window.orderBy("_block"), day_window)
    )
    first_rank = last_rank - F.col("count") + 1
    rank_cols = {
        "draw": first_rank,
        "group_size": group_size,
        "_matters": needs_exact_rank(first_rank, last_rank, group_size),
    }
    blocks = materialize(
        with_blocks.groupBy(*block_keys).count().withColumns(rank_cols).drop("count")
    )
    # Safe to broadcast: the block count scales with days and shuffle partitions, not with rows.
    coarse_ranks = with_blocks.join(F.broadcast(blocks), block_keys)
    rank_in_block = F.row_number().over(
        Window.partitionBy(*block_keys).orderBy("_ticket", *id_cols)
    )
    exact_ranks = coarse_ranks.filter("_matters").withColumn(
        "draw", F.col("draw") + rank_in_block - 1
    )
    return (
        coarse_ranks.filter("NOT _matters")
        .union(exact_ranks)
        .select(*df.columns, "draw", "group_size")
    )


def _block_bits(df: DataFrame) -> int:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (num_partitions * _DRAW_BLOCKS_PER_TASK - 1).bit_length()


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the non-null count (``values``) and exact ``median`` of an integer column per group.

    For an even count, the median is the mean of the two middle values, truncated toward zero.
    Spark's built-in ``median`` would hold all distinct values of a group in one task's memory.
    """
    histogram = (
        df.dropna(subset=value_col)
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("seen"))
    )
    value = F.col(value_col).cast("double")
    block = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _HISTOGRAM_RESOLUTION)
    cumulative = add_running_totals(histogram, keys, block, [value_col], ["seen"])
    midpoint_offset = F.col("seen_so_far") * 2 - F.col("seen_overall")
    lower = F.min(F.when(midpoint_offset >= 0, F.col(value_col)))
    upper = F.min(F.when(midpoint_offset > 0, F.col(value_col)))
    return cumulative.groupBy(*keys).agg(
        F.sum("seen").alias("values"),
        integer_divide(lower.cast("decimal(20,0)") + upper, 2).alias("median"),
    )


def compute_range_totals(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    sum_cols: Sequence[str],
    block_width: int,
) -> DataFrame:
    """For each interval, sum ``sum_cols`` over its key's points with ``start <= at < stop``.

    ``intervals`` has the bigint columns ``start`` and ``stop``, and ``points`` has ``at``. Each sum
    is the running total at the interval's end minus the running total at its start. This avoids a
    range join, so the cost is linear regardless of interval length or overlap. Intervals that are
    empty, reversed or have a null key or bound get zeros.
    """
    bounds = intervals.select(
        *keys, F.explode(F.array("start", "stop")).alias("at")
    ).dropna()
    boundary_rows = bounds.distinct().withColumn("_is_point", F.lit(False))
    timeline = boundary_rows.unionByName(
        points.select(*keys, "at", *sum_cols, F.lit(True).alias("_is_point")),
        allowMissingColumns=True,
    )
    block = integer_divide(F.col("at"), block_width)
    running_totals = add_running_totals(
        timeline, keys, block, ["at", "_is_point"], sum_cols
    )
    prefix_sums = running_totals.filter("NOT _is_point")

    def get_prefix_sums(bound: str) -> DataFrame:
        sums = F.struct(*(F.col(f"{name}_so_far").alias(name) for name in sum_cols))
        return prefix_sums.select(
            *keys, F.col("at").alias(bound), sums.alias(f"_below_{bound}")
        )

    def compute_range_sum(name: str) -> Column:
        difference = F.col(f"_below_stop.{name}") - F.col(f"_below_start.{name}")
        return zero_if_null(F.when(F.col("start") < F.col("stop"), difference)).alias(
            name
        )

    joined = intervals
    for bound in ("start", "stop"):
        joined = splittable_join(joined, get_prefix_sums(bound), [*keys, bound], "left")
    return joined.select(*intervals.columns, *map(compute_range_sum, sum_cols))
