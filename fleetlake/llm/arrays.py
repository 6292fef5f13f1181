"""NumPy kernels for use inside tasks: hashing, and arrays of rows that differ in length."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    mixed = values + np.uint64(GOLDEN_GAMMA)
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def generate_salts(count: int, seed: int = 0) -> np.ndarray:
    """``count`` random 64-bit values that are the same in every task."""
    return mix64(mix64(np.arange(count, dtype=np.uint64)) + np.uint64(seed))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several rows of ``counts`` items starts, followed by the total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """For each item, the number of its row."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The ranges of ``counts`` integers from ``starts`` on, one after the other."""
    bounds = counts_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def take_dense_ranges(
    values: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """The ``values`` in ascending :func:`ranges` that do not overlap and leave out only a few."""
    ends = np.append(0, starts + counts)
    gaps = np.append(starts, len(values)) - ends
    wide = np.flatnonzero(gaps > 0)
    is_inside = np.ones(len(values), dtype=bool)
    is_inside[ranges(ends[wide], gaps[wide])] = False
    return values[is_inside]


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of rows that agree in all ``columns`` starts, followed by the row count."""
    edge = np.ones(len(columns[0]) + 1, dtype=bool)
    edge[1:-1] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(edge)


def split_by_size(
    values: np.ndarray, sizes: np.ndarray, limit: int
) -> list[np.ndarray]:
    """``values`` cut along their last axis, so that each part's ``sizes`` come near ``limit``."""
    return np.split(
        values, find_run_offsets((np.cumsum(sizes) - sizes) // limit)[1:-1], axis=-1
    )


def coalesce_matrices(
    pieces: Iterable[np.ndarray], min_cells: int
) -> Iterator[np.ndarray]:
    """Matrices put side by side, so that all but the last have at least ``min_cells``."""
    held, n_cells = [], 0
    for piece in pieces:
        held.append(piece)
        n_cells += piece.size
        if n_cells >= min_cells:
            yield np.concatenate(held, axis=1)
            held, n_cells = [], 0
    if n_cells:
        yield np.concatenate(held, axis=1)


def find_duplicate_indices(hashes: np.ndarray) -> np.ndarray:
    """The places of the int64 ``hashes`` that occur more than once.

    Sorting values is much faster than sorting places by them, so each hash first gives up its low
    bits for its place. Only those that then agree with a neighbour are compared in full.
    """
    low = (1 << len(hashes).bit_length()) - 1
    tagged = (hashes & ~low) | np.arange(len(hashes))
    tagged.sort()
    alike = tagged[_has_equal_neighbour(tagged | low)] & low
    alike = alike[np.argsort(hashes[alike], kind="stable")]
    return alike[_has_equal_neighbour(hashes[alike])]


def _has_equal_neighbour(values: np.ndarray) -> np.ndarray:
    equal = np.zeros(len(values) + 1, dtype=bool)
    equal[1:-1] = values[1:] == values[:-1]
    return equal[:-1] | equal[1:]


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row's values; 0 for an empty row."""
    filled = np.flatnonzero(np.diff(bounds))
    sums = np.zeros(len(bounds) - 1, dtype=values.dtype)
    sums[filled] = np.add.reduceat(values, bounds[filled])
    return sums


def row_hashes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row's sequence of values."""
    places = ranges(0, np.diff(bounds)).view(np.uint64)
    return row_sums(mix64(values + places * GOLDEN_GAMMA), bounds)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A rolling 64-bit hash of every ``width`` consecutive values, by where they start."""
    if len(values) < width:
        return np.empty(0, dtype=np.uint64)
    powers = np.cumprod(np.full(len(values), GOLDEN_GAMMA, dtype=np.uint64))
    prefix = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers, out=prefix[1:])
    hashes = prefix[width:] - prefix[:-width]
    # Brings every window to the same powers, wherever it starts and however many values there are.
    hashes *= powers[: len(hashes)][::-1]
    hashes *= pow(GOLDEN_GAMMA, -len(hashes), 1 << 64)
    return mix64(hashes)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that half-open spans cover, in order. Spans that touch are joined."""
    order = np.argsort(starts)
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    edge = np.ones(len(starts) + 1, dtype=bool)
    edge[1:-1] = starts[1:] > reach[:-1]
    return starts[edge[:-1]], reach[edge[1:]]


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; zero rows stay zero."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """One or more Arrow lists of equal length as the rows of a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as Arrow lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
