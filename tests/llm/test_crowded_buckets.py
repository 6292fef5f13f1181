"""Tests that near-duplicates in many skewed buckets go to few tiles without losing matches."""

import random
from itertools import combinations

import numpy as np
import pytest

from fleetlake.llm import linking
from fleetlake.llm.arrays import lists_to_matrix
from fleetlake.llm.frames import store
from fleetlake.operators.frames import splittable_join
from tests.builders import make_df
from tests.llm import brute_force


def cluster_numbers(spark, numbers, keys, chunk_items):
    """Cluster numbers by linking pairs that share a bucket key and differ by at most 1."""

    class AdjacentNumberMatcher:
        n_buckets, max_distance = len(keys[0]), 0

        def buckets(self, items):
            return lists_to_matrix(items["keys"]) * self.n_buckets + np.arange(
                self.n_buckets
            )

        def prepare(self, texts):
            return [int(text) for text in texts.to_pylist()]

        def may_link(self, texts, first, second):
            return np.ones(len(first), dtype=bool)

        def confirm(self, first, second):
            return abs(first - second) <= 1

    rows = [(n, str(number), [0], keys[n]) for n, number in enumerate(numbers)]
    items_df = store(
        make_df(
            spark, "id long, text string, sketch array<long>, keys array<long>", rows
        )
    )
    group_rows = linking.find_similar_groups(
        items_df, lambda df: df, AdjacentNumberMatcher(), chunk_items
    ).collect()
    return {n: n for n in range(len(numbers))} | dict(group_rows)


def test_near_duplicates_are_not_joined_once_per_bucket(spark, monkeypatch):
    join_row_counts = []

    def spy_join(df, lookup_df, keys, how):
        if keys == ["id"]:
            join_row_counts.append(df.count())
        return splittable_join(df, lookup_df, keys, how)

    monkeypatch.setattr(linking, "splittable_join", spy_join)
    numbers = [0] * 99 + [1, 2, 9]
    groups = cluster_numbers(spark, numbers, [[1] * 40] * len(numbers), chunk_items=32)
    assert list(groups.values()) == [0] * 101 + [101]
    assert 0 < sum(join_row_counts) < 3 * len(numbers)


@pytest.mark.parametrize("chunk_items", [6, 256])
def test_shared_tiles_link_exactly_the_matching_pairs_within_each_bucket(
    spark, chunk_items
):
    rng = random.Random(1)
    numbers = [
        rng.choice((0, 1, rng.randrange(60), rng.randrange(60))) for _ in range(160)
    ]
    keys = [
        [rng.randrange(6 if number > 1 else 2) for _ in range(3)] for number in numbers
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(numbers)), 2)
        if abs(numbers[a] - numbers[b]) <= 1 and np.equal(keys[a], keys[b]).any()
    ]
    expected = brute_force.components(range(len(numbers)), edges)
    assert cluster_numbers(spark, numbers, keys, chunk_items) == expected
