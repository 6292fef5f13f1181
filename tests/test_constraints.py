"""Tests for declarative constraints, using generic tables independent of the lake."""

from fleetlake.operators.constraints import (
    AcceptedValues,
    InRange,
    NotNull,
    Relationship,
    Unique,
    run_constraint_suite,
)
from tests.builders import make_df, collect_rows

RULES = {
    "orders": [
        NotNull("id"),
        Unique(("id",)),
        Unique(("id", "state")),
        AcceptedValues("state", ("open", "paid")),
        InRange("amount", high=100),
        Relationship("buyer", "people", parent_column="name"),
    ]
}


def run_constraints(spark, orders):
    tables = {
        "orders": make_df(
            spark, "id int, state string, amount double, buyer string", orders
        ),
        "people": make_df(spark, "name string", [("kim",), ("kim",), (None,)]),
    }
    return collect_rows(
        run_constraint_suite(tables, RULES),
        "rule",
        "column_name",
        "violations",
        "passed",
    )


def test_violations_are_counted_and_nulls_only_violate_not_null(spark):
    orders = [
        (1, "open", 100.0, "kim"),
        (1, "Open", 100.5, "Kim"),
        (1, "paid", -5.0, "Kim"),
        (None, None, None, None),
        (None, None, None, None),
    ]
    assert run_constraints(spark, orders) == [
        ("accepted_values", "state", 1, False),
        ("not_null", "id", 2, False),
        ("range", "amount", 1, False),
        ("relationship", "buyer", 2, False),
        ("unique", "id", 1, False),
        ("unique", "id,state", 0, True),
    ]


def test_empty_table_passes_all_constraints(spark):
    assert [row[2:] for row in run_constraints(spark, [])] == [(0, True)] * 6
