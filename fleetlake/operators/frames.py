"""Table-agnostic DataFrame utilities."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fleetlake.functions.records import sql_literal

# Broadcast row limit. With an ID and a few numeric columns, the hash table is roughly 300 MB.
_BROADCAST_KEYS = 2_000_000


def union_by_name(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union ``dfs`` by column name; ``fill_missing`` fills missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def move_columns_first(rows: DataFrame, *columns: str) -> DataFrame:
    """Move ``columns`` to the front; stored tables always return the date partition column last."""
    return rows.select(
        *columns, *(f"`{name}`" for name in rows.columns if name not in columns)
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order``.

    Spark plans this as a group limit on both sides of the shuffle, so each task sends at most one
    row per key, regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def splittable_join(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join so that adaptive query execution can always split the skewed keys of ``rows``.

    Spark only splits a skewed partition if both sides come straight from a shuffle and no later
    step relies on the join's partitioning. Adding a hash of the keys to the condition guarantees
    both, as nothing else is partitioned by it. A small ``lookup`` is still broadcast. The join keys
    must have the same types on both sides.
    """
    left, right = (
        df.withColumn("_key_hash", F.hash(*join_keys)) for df in (rows, lookup)
    )
    return left.join(right, ["_key_hash", *join_keys], how).drop("_key_hash")


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_auto_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the auto-broadcast threshold."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= _get_broadcast_threshold(rows)


def can_broadcast(keys_df: DataFrame) -> bool:
    """Return whether a narrow key table can be broadcast; false if broadcasts are disabled.

    Spark estimates an aggregate's size from its input, and has already shuffled the other side of
    the join when runtime statistics arrive. If the estimate is too large, fall back to a row count.
    """
    return is_auto_broadcastable(keys_df) or (
        _get_broadcast_threshold(keys_df) > 0 and keys_df.count() <= _BROADCAST_KEYS
    )


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``keys_df`` if :func:`can_broadcast` allows it."""
    return F.broadcast(keys_df) if can_broadcast(keys_df) else keys_df


def find_missing_fields(
    fields: Iterable[StructField], known_columns: Iterable[str]
) -> list[StructField]:
    """Return the ``fields`` whose names are not in ``known_columns``, ignoring case."""
    names = {name.lower() for name in known_columns}
    return [field for field in fields if field.name.lower() not in names]


def align_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, cast and reorder columns to match ``schema``, filling missing ones with nulls."""
    missing_columns = {
        field.name for field in find_missing_fields(schema, rows.columns)
    }

    def build_cast_expr(field: StructField) -> str:
        value = "NULL" if field.name in missing_columns else f"`{field.name}`"
        return f"CAST({value} AS {field.dataType.simpleString()}) AS `{field.name}`"

    return rows.selectExpr(*map(build_cast_expr, schema))


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return align_schema(spark.range(0).select().limit(0), StructType.fromDDL(ddl))


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Create a small DataFrame (e.g. log entries) from SQL literals, avoiding Python workers."""
    names = list(records[0])
    rows = (
        ", ".join(sql_literal(record[name]) for name in names) for record in records
    )
    structs = ", ".join(f"struct({row})" for row in rows)
    return (
        spark.range(1, numPartitions=1)
        .selectExpr(f"inline(array({structs}))")
        .toDF(*names)
    )


def add_timestamp(
    rows: DataFrame, column: str, now: datetime | None = None
) -> DataFrame:
    """Add a timestamp ``column`` set to ``now``, defaulting to the write time."""
    return rows.withColumn(column, F.current_timestamp() if now is None else F.lit(now))
