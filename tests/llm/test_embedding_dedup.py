"""Tests for embedding deduplication, checked against all-pairs cosine similarity."""

import math

import numpy as np
import pytest

from fleetlake.llm.arrays import unit
from fleetlake.llm.embedding_dedup import find_similar_vectors
from fleetlake.llm.quantiser import fit_quantiser
from tests.builders import make_df, collect_rows
from tests.llm import brute_force
from tests.llm.texts import collect_by_id

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_vectors_at_cosine(rng, vectors, cosines):
    noise = rng.standard_normal(vectors.shape)
    noise = unit(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    return cosines * vectors + np.sqrt(1 - cosines**2) * noise


def run_embedding_dedup(spark, vectors, **settings):
    result_df = find_similar_vectors(
        make_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist())), **settings
    )
    return collect_by_id(result_df, "n_links", "component_id", key="vec_id")


def test_similarity_estimate_error_is_bounded_by_quantisation_error():
    vectors = unit(np.random.default_rng(0).standard_normal((2000, 32)))
    quantiser = fit_quantiser(vectors, 10, 0.9)
    codes, quantisation_errors = quantiser.encode(vectors, np.full(len(vectors), 3))
    estimate_errors = np.abs(
        quantiser.estimate(codes, 3, vectors[:200]) - vectors @ vectors[:200].T
    )
    assert (estimate_errors <= quantisation_errors[:, None] + 1e-5).all()
    assert quantisation_errors.mean() < 0.5


def test_finds_pairs_just_above_the_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    base = unit(rng.standard_normal((1500, 64)))
    cosines = np.where(np.arange(1500) < 1200, 0.9001, 0.8999)[:, None]
    actual = run_embedding_dedup(
        spark, np.vstack([base, 7 * make_vectors_at_cosine(rng, base, cosines)])
    )
    assert np.mean([actual[1500 + n] == (1, n) for n in range(1200)]) >= 0.98
    assert all(actual[n] == (0, n) for n in range(2700, 3000))


@pytest.mark.parametrize("width", [64, 768])
def test_recall_stays_high_when_table_is_much_larger_than_sample(spark, width):
    rng = np.random.default_rng(3)
    base = unit(rng.standard_normal((1500, width)))
    vectors = np.vstack([base, make_vectors_at_cosine(rng, base, 0.9001)])
    expected = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    actual = run_embedding_dedup(spark, vectors, sample_values=200 * width)
    n_links = np.array([actual[n][0] for n in range(len(vectors))])
    assert (n_links <= expected).all()
    recall = n_links.sum() / expected.sum()
    assert recall >= 0.98


def test_skewed_inverted_list_counts_each_link_once(spark):
    rng = np.random.default_rng(2)
    centre = unit(rng.standard_normal((1, 10))).repeat(150, axis=0)
    cluster = make_vectors_at_cosine(rng, centre, rng.uniform(0.8, 1, (150, 1)))
    vectors = rng.permutation(
        np.vstack([cluster, cluster[:20], centre, rng.standard_normal((80, 10))])
    )
    adjacency = unit(vectors) @ unit(vectors).T >= 0.9
    groups = brute_force.components(range(len(vectors)), zip(*adjacency.nonzero()))
    assert run_embedding_dedup(spark, vectors, tile_vectors=16, recall=1.0) == {
        n: (row.sum() - 1, groups[n]) for n, row in enumerate(adjacency)
    }
    approximate = run_embedding_dedup(spark, vectors, tile_vectors=16)
    n_missed = np.array(
        [row.sum() - 1 - approximate[n][0] for n, row in enumerate(adjacency)]
    )
    assert n_missed.min() == 0 and n_missed.sum() < 0.01 * adjacency.sum()


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [*enumerate(invalid_vectors * 2), (None, [1.0, 1.0]), (19, [1.0, 1.0, 0.0])]
    rows += [(20, [1e300, 1e300]), (21, [1e-300, 1e-300]), (21, [1e-300, 1e-300])]
    vectors_df = make_df(spark, VECTORS_SCHEMA, rows).selectExpr(
        "*", "'old' AS kept", "5 AS id"
    )
    result_df = find_similar_vectors(vectors_df)
    assert collect_rows(
        result_df, "vec_id", "n_links", "component_id", "kept", "id"
    ) == [
        *((n, 0, n, True, 5) for n in [None, *range(12), 19]),
        (20, 2, 20, True, 5),
        *[(21, 2, 20, False, 5)] * 2,
    ]
    empty_df = find_similar_vectors(vectors_df.limit(0))
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes
