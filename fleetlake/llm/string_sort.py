"""Vectorized multikey quicksort for byte strings. Each pass splits all unsorted partitions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from fleetlake.llm.arrays import mix64, counts_to_row_indices, ranges

_ROWS_PER_BATCH = 4096


def sort_strings(strings: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``strings`` and the longest common prefix (LCP) array.

    Strings compare as if padded with zero bytes. Each LCP entry is the number of leading bytes a
    string shares with its predecessor in sorted order; the first entry is -1.
    """
    width = max(map(len, strings)) // 8 * 8 + 8
    padded = (
        np.array(strings, dtype=f"S{width}").view(np.uint8).reshape(len(strings), width)
    )
    order = _multikey_quicksort(padded.view(">u8"))
    lcp = np.full(len(order), -1)
    for start in range(0, len(order) - 1, _ROWS_PER_BATCH):
        rows = padded[order[start : start + _ROWS_PER_BATCH + 1]]
        mismatches = rows[1:] != rows[:-1]
        mismatches[:, -1] = True
        lcp[start + 1 : start + len(rows)] = mismatches.argmax(axis=1)
    return order, lcp


def _multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Argsort rows by three-way partitioning; rows equal to the pivot advance to the next key."""
    order = np.arange(len(keys))
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    while len(starts):
        positions = ranges(starts, sizes)
        partition_ids = counts_to_row_indices(sizes)
        pivot_offsets = (mix64((starts + sizes * len(keys)).view(np.uint64)) >> 1).view(
            np.int64
        ) % sizes
        pivots = keys[order[starts + pivot_offsets], depths].astype(np.uint64)[
            partition_ids
        ]
        rows = order[positions]
        values = keys[rows, depths[partition_ids]].astype(np.uint64)
        subpartition_ids = 3 * partition_ids + (values >= pivots) + (values > pivots)
        order[positions] = rows[np.argsort(subpartition_ids, kind="stable")]

        sizes = np.bincount(subpartition_ids, minlength=3 * len(starts)).reshape(-1, 3)
        starts = starts[:, None] + sizes.cumsum(axis=1) - sizes
        depths = depths[:, None] + [0, 1, 0]
        unsorted = (sizes > 1) & (depths < keys.shape[1])
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
    return order
