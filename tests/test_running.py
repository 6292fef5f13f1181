"""Tests comparing block-partitioned running totals with brute-force results."""

import statistics

from hypothesis import example, given, settings
from hypothesis import strategies as st

from fleetlake.operators.running import (
    compute_exact_medians,
    compute_range_totals,
    shuffle_within_groups,
)
from tests.builders import make_df, collect_rows

few_examples = settings(max_examples=5, deadline=None, database=None)
keys = st.sampled_from("ab")
places = st.integers(-20, 20)


@few_examples
@given(
    st.lists(
        st.tuples(keys | st.none(), places | st.none(), places),
        min_size=10,
        max_size=30,
    ),
    st.lists(
        st.tuples(keys, places, st.integers(-9, 9) | st.none()),
        min_size=20,
        max_size=60,
    ),
)
@example(
    spans=[("a", start, stop) for start in range(-9, 9) for stop in range(-9, 9)],
    points=[("a", position, 2 ** (position + 8)) for position in range(-8, 8)],
)
def test_range_totals_match_brute_force(spark, spans, points):
    indexed_spans = [(n, *span) for n, span in enumerate(spans)]
    totals_df = compute_range_totals(
        make_df(spark, "n int, key string, start bigint, stop bigint", indexed_spans),
        make_df(spark, "key string, at bigint, amount bigint", points),
        ["key"],
        ["amount"],
        block_width=4,
    )

    def compute_expected_total(key, start, stop):
        if start is None:
            return 0
        return sum(
            amount or 0
            for k, position, amount in points
            if k == key and start <= position < stop
        )

    assert collect_rows(totals_df, "n", "amount") == [
        (n, compute_expected_total(*span)) for n, *span in indexed_spans
    ]


@few_examples
@given(
    st.lists(
        st.tuples(keys, st.integers(-(10**12), 10**12) | places),
        min_size=1,
        max_size=40,
    )
)
@example([("a", -2), ("a", -1), ("b", 1), ("b", 2), ("b", 2), ("b", 10**12)])
def test_medians_are_exact(spark, rows):
    values_by_key = {
        key: [value for row_key, value in rows if row_key == key] for key, _ in rows
    }
    medians_df = compute_exact_medians(
        make_df(spark, "key string, v bigint", rows), ["key"], "v"
    )
    assert collect_rows(medians_df) == sorted(
        (key, len(values), int(statistics.median(values)))
        for key, values in values_by_key.items()
    )


def test_shuffle_within_groups_is_permutation_determined_only_by_seed(spark, configure):
    df = spark.range(600).selectExpr("id", "if(id < 500, 'big', 'small') AS key")

    def collect_shuffled(source_df, seed):
        return collect_rows(
            shuffle_within_groups(source_df, ["key"], ["id"], seed, "test")
        )

    baseline = collect_shuffled(df, 1)
    assert sorted(rank for _, key, rank, _ in baseline if key == "big") == list(
        range(1, 501)
    )
    assert {(key, size) for _, key, _, size in baseline} == {
        ("big", 500),
        ("small", 100),
    }
    assert collect_shuffled(df, 2) != baseline
    configure({"spark.sql.shuffle.partitions": "3"})
    assert collect_shuffled(df.repartition(5), 1) == baseline
