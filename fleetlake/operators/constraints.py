"""Declarative data quality constraints, validated on any table after it is written.

Nulls violate only :class:`NotNull`. The ``expect_*`` functions return the violations of a rule, and
:func:`run_constraint_suite` counts violations for a set of rules.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.numbers import total
from fleetlake.functions.records import explode_records, null_safe_equal
from fleetlake.functions.tracks import slot_bit, track_of
from fleetlake.operators.frames import (
    broadcast_if_small,
    splittable_join,
    union_by_name,
)
from fleetlake.schemas import READING_KEY
from fleetlake.sources.scratch import materialize


@dataclass(frozen=True)
class NotNull:
    """Require ``column`` to be non-null."""

    kind: ClassVar[str] = "not_null"
    column: str

    def broken(self) -> Column:
        """Return a predicate matching rows that violate the rule."""
        return F.isnull(self.column)


@dataclass(frozen=True)
class InRange:
    """Require ``column`` to be within inclusive bounds. Either bound may be omitted."""

    kind: ClassVar[str] = "range"
    column: str
    low: float | None = None
    high: float | None = None

    def too_low(self) -> Column:
        """Return a predicate matching rows below the lower bound."""
        return F.lit(False) if self.low is None else F.col(self.column) < self.low

    def broken(self) -> Column:
        """Return a predicate matching rows that violate the rule."""
        too_high = F.lit(False) if self.high is None else F.col(self.column) > self.high
        return self.too_low() | too_high


@dataclass(frozen=True)
class AcceptedValues:
    """Require ``column`` to exactly match one of ``values``."""

    kind: ClassVar[str] = "accepted_values"
    column: str
    values: tuple[str, ...]

    def broken(self) -> Column:
        """Return a predicate matching rows that violate the rule."""
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Unique:
    """Require ``columns`` to form a unique key."""

    kind: ClassVar[str] = "unique"
    columns: tuple[str, ...]

    @property
    def column(self) -> str:
        """The comma-separated column names, for reports."""
        return ",".join(self.columns)


@dataclass(frozen=True)
class Relationship:
    """Require ``column`` to be a foreign key into the table ``parent``.

    Set ``parent_column`` if the referenced column has a different name.
    """

    kind: ClassVar[str] = "relationship"
    column: str
    parent: str
    parent_column: str | None = None


RowRule = NotNull | InRange | AcceptedValues
Rule = RowRule | Unique | Relationship


def _explode_violations(
    df: DataFrame, details: Mapping[RowRule, Mapping[str, Column]]
) -> DataFrame:
    """Return one row per input row and violated rule, with ``column_name`` and rule details."""
    has_violation = F.lit(False)
    for rule in details:
        has_violation |= rule.broken()
    rule_results = explode_records(
        {"_broken": rule.broken(), "column_name": rule.column, **extra_columns}
        for rule, extra_columns in details.items()
    )
    return (
        df.filter(has_violation)
        .select("*", rule_results)
        .filter("_broken")
        .drop("_broken")
    )


def expect_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per null value in ``columns``, with the column named in ``column_name``."""
    return _explode_violations(df, {NotNull(column): {} for column in columns})


def expect_range(df: DataFrame, rules: Sequence[InRange]) -> DataFrame:
    """Return one row per out-of-range value, with ``column_name``, ``bad_value`` and ``side``."""

    def build_details(rule: InRange) -> dict[str, Column]:
        side = F.when(rule.too_low(), "below").otherwise("above")
        return {"bad_value": F.col(rule.column), "side": side}

    return _explode_violations(df, {rule: build_details(rule) for rule in rules})


def expect_accepted_values(df: DataFrame, rule: AcceptedValues) -> DataFrame:
    """Return each ``bad_value`` outside the accepted list, with its ``row_count``."""
    return (
        df.filter(rule.broken())
        .groupBy(
            F.lit(rule.column).alias("column_name"),
            F.col(rule.column).alias("bad_value"),
        )
        .agg(F.count("*").alias("row_count"))
    )


def expect_unique(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with ``row_count`` and ``extra_aggs``, ignoring keys with nulls."""
    return _find_duplicate_keys(df.dropna(subset=list(columns)), columns, *extra_aggs)


def _find_duplicate_keys(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    key_counts = df.groupBy(*columns).agg(F.count("*").alias("row_count"), *extra_aggs)
    return key_counts.filter("row_count > 1")


def expect_unique_combination(
    df: DataFrame, columns: Sequence[str], distinct_counts: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return duplicate keys, including those with nulls, and distinct counts of other columns.

    ``distinct_counts`` maps each output name to the columns whose distinct combinations it counts.
    Distinct aggregates multiply the shuffled rows, so they are computed only for duplicate keys.
    """
    duplicate_keys = _find_duplicate_keys(df, columns).alias("repeated")
    duplicate_rows = df.alias("raw").join(
        duplicate_keys, null_safe_equal("raw", "repeated", columns), "left_semi"
    )
    aggs = (
        F.count_distinct(F.struct(*cols)).alias(name)
        for name, cols in distinct_counts.items()
    )
    return _find_duplicate_keys(duplicate_rows, columns, *aggs)


def expect_relationship(
    child: DataFrame, parent: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``child`` keys missing from ``parent``, with their ``row_count``.

    Keys with nulls are ignored. The child is aggregated before the join to avoid shuffling every
    row of a hot key.
    """
    join_keys = list(columns)
    key_counts = (
        child.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts.join(parent, join_keys, "left_anti")


def run_constraint_suite(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    """Return one row per rule with its number of ``violations`` and whether it ``passed``.

    ``rules`` maps table names to their rules; ``tables`` must also include any referenced parent
    tables. Violations are counted in rows, or in duplicate keys for :class:`Unique`. All row-level
    rules of a table share one scan.
    """
    counts = (
        count_violations(tables[name], table_rules, tables).withColumn(
            "table_name", F.lit(name)
        )
        for name, table_rules in rules.items()
    )
    return union_by_name(counts).selectExpr(
        "table_name", "column_name", "rule", "violations", "violations = 0 AS passed"
    )


def count_violations(
    df: DataFrame, rules: Sequence[Rule], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count ``violations`` per rule for one table. Row-level rules also report ``rows_checked``."""

    def build_report(
        source: DataFrame, counts: Mapping[Rule, Column], **extra_columns: Column
    ) -> DataFrame:
        return source.select(
            explode_records(
                {
                    "column_name": rule.column,
                    "rule": rule.kind,
                    "violations": count,
                    **extra_columns,
                }
                for rule, count in counts.items()
            )
        )

    row_counts = {
        rule: F.count_if(rule.broken()) for rule in rules if isinstance(rule, RowRule)
    }
    reports = (
        [build_report(df, row_counts, rows_checked=F.count("*"))] if row_counts else []
    )
    for rule in rules:
        if isinstance(rule, Unique):
            is_reading_key = set(rule.columns) == set(READING_KEY)
            candidates = _find_candidate_duplicate_keys(df) if is_reading_key else df
            reports.append(
                build_report(
                    expect_unique(candidates, rule.columns), {rule: F.count("*")}
                )
            )
        elif isinstance(rule, Relationship):
            key = F.col(rule.parent_column or rule.column).alias(rule.column)
            orphan_keys = expect_relationship(
                df, tables[rule.parent].select(key), [rule.column]
            )
            reports.append(build_report(orphan_keys, {rule: total("row_count")}))
    return union_by_name(reports, fill_missing=True)


def _find_candidate_duplicate_keys(readings: DataFrame) -> DataFrame:
    """Return keys on tracks with more rows than distinct time slots. All other keys are unique."""
    keys = readings.select(*READING_KEY).dropna().withColumn("track", track_of("ts"))
    track_key = ["device_id", "track"]
    excess_count = (F.count("*") - F.bit_count(F.bit_or(slot_bit("ts")))).alias(
        "copies"
    )
    candidate_tracks = materialize(
        keys.groupBy(*track_key).agg(excess_count).filter("copies > 0")
    )
    return splittable_join(
        keys,
        broadcast_if_small(candidate_tracks.select(track_key)),
        track_key,
        "left_semi",
    )
