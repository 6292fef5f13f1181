"""Schema drift detection for columns added in incoming batches."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fleetlake.functions.records import explode_records
from fleetlake.operators.frames import align_schema, find_missing_fields
from fleetlake.schemas import SOURCE_SCHEMAS


class SchemaEvent(NamedTuple):
    """A new column detected for a table in the batch of ``batch_date``."""

    table_name: str
    column_name: str
    column_type: str
    batch_date: date
    change: str = "added"


def schema_events(
    table_name: str,
    known_columns: Iterable[str],
    batch_schemas: Mapping[date, StructType],
) -> list[SchemaEvent]:
    """Return an event for the first appearance of each column not in ``known_columns``.

    Names are compared case-insensitively. Dropped columns and type changes produce no events.
    """
    seen = set(known_columns)
    events = []
    for day in sorted(batch_schemas):
        for field in find_missing_fields(batch_schemas[day], seen):
            events.append(
                SchemaEvent(table_name, field.name, field.dataType.simpleString(), day)
            )
            seen.add(field.name)
    return events


def filter_unlogged_events(events: DataFrame, event_log: DataFrame) -> DataFrame:
    """Return the events whose table and column are not yet in ``event_log``."""
    join_condition = F.expr(
        "new.table_name = old.table_name AND lower(new.column_name) = lower(old.column_name)"
    )
    return events.alias("new").join(event_log.alias("old"), join_condition, "left_anti")


def infer_column_additions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the first non-null batch date of each column with no values in the earliest batch.

    This reconstructs schema drift after batches have been merged into a table with a single schema.
    """
    first_seen = explode_records(
        {
            "column_name": name,
            "batch_date": F.min(F.when(F.col(name).isNotNull(), F.col("dt"))),
            "_earliest": F.min("dt"),
        }
        for name in columns
    )
    return df.select(first_seen).filter("batch_date > _earliest").drop("_earliest")


def get_optional_fields(
    df: DataFrame, optional_columns: Sequence[str]
) -> list[StructField]:
    """Return fields for the ``optional_columns`` present in ``df``, keeping their source types."""
    types = {field.name.lower(): field.dataType for field in df.schema}
    return [
        StructField(name, types[name.lower()])
        for name in optional_columns
        if name.lower() in types
    ]


def conform_to_schema(
    df: DataFrame, entity: str, optional_columns: Sequence[str] = ()
) -> DataFrame:
    """Project raw rows onto an entity's declared columns plus any optional columns present.

    Declared columns take their declared casing and type, and are filled with nulls if missing.
    """
    declared = StructType.fromDDL(f"{SOURCE_SCHEMAS[entity]}, dt date")
    return align_schema(
        df, StructType([*declared, *get_optional_fields(df, optional_columns)])
    )
