"""Helpers for building and comparing groups of columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# Escape dollar signs because Spark applies variable substitution even inside string literals.
_SQL_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\044"})


def sql_literal(value: str | int | date) -> str:
    """Format a string, boolean, integer or date as a SQL literal."""
    if isinstance(value, str):
        return f"'{value.translate(_SQL_ESCAPES)}'"
    if isinstance(value, date):
        return f"DATE'{value}'"
    return str(value) if isinstance(value, bool) else f"{value:d}L"


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each input row into one row per record. Record values are columns or literals."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return F.inline(F.array(*structs))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def null_safe_equal(
    left_alias: str, right_alias: str, columns: Sequence[str]
) -> Column:
    """Build a null-safe equality condition on ``columns`` of two aliased DataFrames."""
    return all_of(
        F.expr(f"{left_alias}.`{name}` <=> {right_alias}.`{name}`") for name in columns
    )
