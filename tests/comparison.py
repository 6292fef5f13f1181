"""Helpers for comparing Spark results with DuckDB queries over the same input tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlake.schemas import INPUT_TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with each input table registered as a view."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(str(path)).create_view(name)
    return connection


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all columns, floats last, so that rounding errors do not affect the order."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that ``df`` has the same schema and rows as the query, and return the row count.

    Row order is ignored and floats are compared within a tolerance.
    """
    with connect(data_dir) as connection:
        expected = _sort_table(connection.sql(sql).to_arrow_table())
    actual = _sort_table(df.toArrow())
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {name}"
    return actual.num_rows
