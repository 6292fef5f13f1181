"""Tests for data mixing: source targets, exponentially tilted sampling rates and copy counts."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlake.llm.mixing import cycling_weights, plan_mix
from tests.builders import make_df, collect_rows

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def make_variable_length_texts(rng, n_words):
    """Yield texts with log-normally distributed lengths, totalling ``n_words`` words."""
    while n_words:
        size = min(n_words, math.ceil(rng.lognormvariate(2.5, 1)))
        n_words -= size
        yield "w " * size


def test_tilted_sampling_meets_capped_source_targets_regardless_of_row_order(spark):
    rng = random.Random(1)
    sizes = {"": 9000, "B": 300, "a": 1500, "é": 4000, None: 2600}
    texts = [
        (text, source)
        for source, n_words in sizes.items()
        for text in make_variable_length_texts(rng, n_words)
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(texts)]
    plan_df = plan_mix(
        make_df(spark, SOURCE_DOCUMENTS_SCHEMA, rows), cycling_weights([1, 2, 3])
    )
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)

    # "B" and "a" are capped at 3x their size; the other sources split 12,000 words 1:1:2.
    for source, target in {
        "": 3000,
        "B": 900,
        "a": 4500,
        "é": 3000,
        None: 6000,
    }.items():
        source_rows = rows_by_source[source]
        assert {(row.source_size, round(row.target, 6)) for row in source_rows} == {
            (sizes[source], target)
        }
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, abs=0.5
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=5)
        assert all(
            abs(row.copies - row.rate) < 1 and row.copies <= 3 for row in source_rows
        )
        assert (
            len(
                {
                    round(math.log(row.rate) / row.size, 9)
                    for row in source_rows
                    if row.rate < 3
                }
            )
            <= 1
        )

    reordered_plan_df = plan_mix(
        make_df(spark, SOURCE_DOCUMENTS_SCHEMA, rows[::-1]).repartition(3),
        cycling_weights([1, 2, 3]),
    )
    assert collect_rows(reordered_plan_df, "doc_id", "copies") == collect_rows(
        plan_df, "doc_id", "copies"
    )


def test_excludes_unweighted_sources_and_downsamples_to_requested_share(spark):
    rows = [(n, "w w", "kept" if n < 40 else "unweighted") for n in range(60)]
    plan_df = plan_mix(
        make_df(spark, SOURCE_DOCUMENTS_SCHEMA, rows),
        lambda sources_df: sources_df.filter("source = 'kept'").withColumn(
            "weight", F.lit(5)
        ),
        share=0.25,
    )
    assert collect_rows(plan_df.groupBy("source").sum("taken")) == [
        ("kept", 30),
        ("unweighted", 0),
    ]
