"""Inverted-file product quantiser (IVF-PQ) for unit vectors (Jégou, Douze and Schmid, 2011)."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from fleetlake.llm.arrays import unit

SUBSPACE_DIMENSIONS = 4
CALIBRATION_PAIRS = 4000

_CODES = 256
_TRAINING_ROWS_PER_CODE = 32
_LLOYD_STEPS = 8
_CELLS_PER_BATCH = 1 << 20


class Quantiser(NamedTuple):
    """Coarse centroids for the inverted lists, and a residual codebook for each subspace."""

    centres: np.ndarray
    codebooks: np.ndarray

    def nearest_lists(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each vector's ``n_probes`` nearest lists by cosine distance, nearest first."""
        unit_centroids = unit(self.centres)
        list_ids = []
        for batch in _split_into_batches(
            vectors.astype(np.float32), len(unit_centroids)
        ):
            distances = -(batch @ unit_centroids.T)
            nearest = np.argpartition(distances, n_probes - 1, axis=1)[:, :n_probes]
            order = np.take_along_axis(distances, nearest, axis=1).argsort(
                axis=1, kind="stable"
            )
            list_ids.append(np.take_along_axis(nearest, order, axis=1))
        return np.concatenate(list_ids).astype(np.int32)

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode residuals from the list centroids, returning codes and quantisation error norms."""
        residuals = _split_subspaces(vectors - self.centres[list_ids])
        codes = np.stack(
            [_nearest_centroids(*pair) for pair in zip(residuals, self.codebooks)]
        )
        errors = residuals - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return codes.T.astype(np.uint8), np.sqrt(np.square(errors).sum(axis=(0, 2)))

    def estimate(
        self, codes: np.ndarray, list_id: int, queries: np.ndarray
    ) -> np.ndarray:
        """Estimate dot products of encoded vectors (rows) and queries (columns) by table lookup."""
        queries = queries.astype(np.float32)
        dot_products = np.tile(queries @ self.centres[list_id], (len(codes), 1))
        for codebook, subvectors, subcodes in zip(
            self.codebooks, _split_subspaces(queries), codes.T
        ):
            dot_products += (codebook @ subvectors.T)[subcodes]
        return dot_products


def fit_quantiser(sample: np.ndarray, n_lists: int, min_cosine: float) -> Quantiser:
    """Train the coarse centroids, then the residual codebooks, with k-means on unit vectors.

    Centroids with cosine similarity of at least ``min_cosine`` are deduplicated, keeping the first.
    The others would split a cluster of near-duplicates that must all be compared anyway.
    """
    sample = sample.astype(np.float32)
    centroids = _k_means(sample, n_lists)
    unit_centroids = unit(centroids)
    keep_mask = np.ones(len(centroids), dtype=bool)
    for i, centroid in enumerate(unit_centroids):
        if keep_mask[i]:
            keep_mask[i + 1 :] &= unit_centroids[i + 1 :] @ centroid < min_cosine
    coarse = Quantiser(centroids[keep_mask], np.empty(0))
    subsample = sample[: _CODES * _TRAINING_ROWS_PER_CODE]
    residuals = _split_subspaces(
        subsample - coarse.centres[coarse.nearest_lists(subsample, 1)[:, 0]]
    )
    return coarse._replace(
        codebooks=np.stack([_k_means(subvectors, _CODES) for subvectors in residuals])
    )


def calibrate_probe_count(
    quantiser: Quantiser, held_out: np.ndarray, min_cosine: float, recall: float
) -> int:
    """Return the number of lists to probe to reach ``recall`` on pairs exactly at the threshold.

    These worst-case pairs are generated by rotating ``held_out`` vectors by the threshold angle in
    a random direction. ``held_out`` must not overlap the training data, because training vectors
    lie much closer to their centroids than unseen vectors do. A pair is found if either vector
    probes the other's list. A recall of 1 requires probing every list.
    """
    if recall >= 1 or not len(held_out):
        return len(quantiser.centres)
    vectors = np.resize(held_out, (CALIBRATION_PAIRS, held_out.shape[1]))
    orthogonal = np.random.default_rng(0).standard_normal(vectors.shape)
    orthogonal = unit(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    rotated = min_cosine * vectors + math.sqrt(1 - min_cosine**2) * orthogonal
    unit_centroids = unit(quantiser.centres)
    probe_counts = []
    for pairs in _split_into_batches(
        np.stack([vectors, rotated], axis=1), 2 * len(unit_centroids)
    ):
        cosines = pairs @ unit_centroids.T
        other_list_cosines = np.take_along_axis(
            cosines, cosines.argmax(axis=2)[:, ::-1, None], axis=2
        )
        probe_counts.append((cosines >= other_list_cosines).sum(axis=2).min(axis=1))
    return int(np.quantile(np.concatenate(probe_counts), recall, method="higher"))


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    subvectors = vectors.reshape(len(vectors), -1, SUBSPACE_DIMENSIONS).transpose(
        1, 0, 2
    )
    return subvectors.astype(np.float32, order="C")


def _split_into_batches(vectors: np.ndarray, cells_per_row: int) -> list[np.ndarray]:
    batch_size = max(1, _CELLS_PER_BATCH // cells_per_row)
    return [
        vectors[start : start + batch_size]
        for start in range(0, len(vectors), batch_size)
    ]


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = np.square(centroids).sum(axis=1) / 2
    batches = _split_into_batches(vectors, 8 * len(centroids))
    return np.concatenate(
        [(batch @ centroids.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def _k_means(vectors: np.ndarray, k: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialised from the first ``k`` vectors. Assumes random input order."""
    centroids = vectors[:k].copy()
    for _ in range(_LLOYD_STEPS):
        labels = _nearest_centroids(vectors, centroids)
        order = np.argsort(labels, kind="stable")
        clusters, starts, sizes = np.unique(
            labels[order], return_index=True, return_counts=True
        )
        centroids[clusters] = np.add.reduceat(vectors[order], starts) / sizes[:, None]
    return centroids
