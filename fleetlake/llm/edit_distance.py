"""Levenshtein distance using Myers' bit-parallel algorithm."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fleetlake.llm.arrays import counts_to_offsets, find_run_offsets

_ANCHOR_LETTERS = 12
_WORD_BITS = 64
_LETTER_BITS = 5
# Characters to scan per edit needed to reject a pair. Unrelated prose has about two edits for
# every three characters.
_LETTERS_PER_EDIT = (1.7, 3.0)
_EDIT_MARGIN = 6
# Below this many pairs of similar length, comparing them individually is faster.
_MIN_PAIRS = 16
# Machine words of DP column state per batch, sized to fit in the CPU cache.
_WORDS_PER_BATCH = 4096


def within_distance(first: str, second: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between the texts is at most ``limit``."""
    length_diff = abs(len(first) - len(second))
    if length_diff > limit:
        return False
    if _distance_upper_bound(first, second) <= limit:
        return True
    # Trimming equal-length suffixes from both texts never increases the distance.
    prefix_length = int((limit - length_diff + _EDIT_MARGIN) * _LETTERS_PER_EDIT[0])
    n_trimmed = min(len(first), len(second)) - prefix_length
    if n_trimmed > 0 and edit_distance(first[:-n_trimmed], second[:-n_trimmed]) > limit:
        return False
    return edit_distance(first, second) <= limit


def prefilter_pairs(
    texts: Sequence[str], first: np.ndarray, second: np.ndarray, percent: int
) -> np.ndarray:
    """Return a mask of pairs whose distance may be within ``percent`` of the longer text's length.

    Distances never decrease along a diagonal of the dynamic programming (DP) matrix, so any cell on
    the final cell's diagonal is a lower bound. Unrelated texts exceed the limit early, so only the
    remaining pairs are scanned in full. Characters with the same low bits are treated as equal,
    which can only lower a distance, so there are no false negatives.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    is_longer = lengths[first] >= lengths[second]
    first, second = np.where(is_longer, first, second), np.where(
        is_longer, second, first
    )
    limits = lengths[first] * percent // 100
    length_diffs = lengths[first] - lengths[second]
    is_candidate = length_diffs <= limits
    chars = np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4").astype(
        np.uint8
    )
    chars &= (1 << _LETTER_BITS) - 1
    chars = np.pad(chars, (0, lengths.max(initial=0)))
    starts = counts_to_offsets(lengths)
    n_edits = limits - length_diffs + _EDIT_MARGIN
    n_scanned = np.zeros(len(first), dtype=np.int64)
    for prefix_lengths in (
        *(n_edits * ratio for ratio in _LETTERS_PER_EDIT),
        lengths[second],
    ):
        n_columns = np.minimum(
            length_diffs + prefix_lengths.astype(np.int64), lengths[second]
        )
        pending = np.flatnonzero(is_candidate & (n_columns > n_scanned))
        pending = pending[np.argsort(n_columns[pending])]
        for bucket in np.split(
            pending, find_run_offsets(np.frexp(n_columns[pending])[1])[1:-1]
        ):
            if len(bucket) < _MIN_PAIRS:
                continue
            n_batches = -(
                -(limits[bucket] + _WORD_BITS).sum() // (_WORD_BITS * _WORDS_PER_BATCH)
            )
            for batch in np.array_split(bucket, min(n_batches, len(bucket))):
                patterns = _padded_prefixes(
                    chars, starts[first[batch]], n_columns[batch] + length_diffs[batch]
                )
                targets = _padded_prefixes(
                    chars, starts[second[batch]], n_columns[batch]
                )
                is_candidate[batch] = _batch_within_distance(
                    patterns, length_diffs[batch], targets, limits[batch]
                )
        n_scanned = n_columns
    return is_candidate


def _padded_prefixes(
    chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a zero-padded row of ``lengths`` characters from each offset in ``starts``."""
    rows = sliding_window_view(chars, lengths.max())[starts]
    min_length = lengths.min()
    rows[:, min_length:] *= np.arange(min_length, rows.shape[1]) < lengths[:, None]
    return rows


def _build_match_masks(patterns: np.ndarray, n_blocks: int) -> np.ndarray:
    """Build bitmasks of each character's positions, indexed by block, character and pattern."""
    patterns = np.pad(
        patterns, ((0, 0), (0, n_blocks * _WORD_BITS - patterns.shape[1]))
    )
    masks = np.empty((n_blocks, 1 << _LETTER_BITS, len(patterns)), np.uint64)
    masks[:, 0] = ~np.uint64(0)
    for bit in (1 << np.arange(_LETTER_BITS)).tolist():
        plane = np.packbits(patterns & bit, bitorder="little").view("<u8")
        plane = np.ascontiguousarray(plane.reshape(len(patterns), 1, n_blocks).T)
        masks[:, bit : 2 * bit] = masks[:, :bit] & plane
        masks[:, :bit] &= ~plane
    return masks


def _batch_within_distance(
    patterns: np.ndarray,
    length_diffs: np.ndarray,
    targets: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return whether each row of ``targets`` is within ``limits`` edits of its row in ``patterns``.

    Patterns are ``length_diffs`` characters longer. Both sides get the same padding, which does not
    affect the distance. All DP matrices are computed together, in blocks of one machine word, and
    only within the diagonal band that the limits allow. Each block lags the one above by one column
    (a wavefront), so a single step advances all of them.
    """
    (n_pairs, width), one, msb_shift = (
        targets.shape,
        np.uint64(1),
        np.uint64(_WORD_BITS - 1),
    )
    n_blocks = -(-(width + int(length_diffs.max())) // _WORD_BITS)
    match_masks = _build_match_masks(patterns, n_blocks)
    base_offsets = np.arange(n_blocks)[:, None] * match_masks[0].size + np.arange(
        n_pairs
    )
    char_offsets = np.ascontiguousarray(targets.T[::-1]) * np.intp(n_pairs)
    band_left = int((limits + length_diffs).max()) // 2
    band_right = int((limits - length_diffs).max()) // 2
    all_vp = ~np.zeros(base_offsets.shape, np.uint64)
    all_vn = np.zeros(base_offsets.shape, np.uint64)
    carries = np.zeros((2, n_blocks + 1, n_pairs), np.uint64)
    for step in range(width + n_blocks - 1):
        low = max((step - band_right + 1) // (_WORD_BITS + 1), step - width + 1, 0)
        high = min((step + band_left) // (_WORD_BITS + 1), step, n_blocks - 1) + 1
        vp = all_vp[low:high]
        vn = all_vn[low:high]
        pos = width - 1 - step
        # Above the first block, and past the end of the block above, distances only increase.
        if low == 0 or step - low >= low * _WORD_BITS + band_right:
            carries[0, low], carries[1, low] = 1, 0
        carry_in = carries[:, low:high]
        eq = match_masks.take(
            char_offsets[pos + low : pos + high] + base_offsets[low:high], mode="clip"
        )
        eq |= carry_in[1]
        d0 = eq & vp
        d0 += vp
        d0 ^= vp
        d0 |= eq
        d0 |= vn
        hp, hn = h_deltas = np.empty(carry_in.shape, np.uint64)
        np.bitwise_or(vn, ~(d0 | vp), out=hp)
        np.bitwise_and(vp, d0, out=hn)
        carry_out = h_deltas >> msb_shift
        h_deltas <<= one
        h_deltas |= carry_in
        carries[:, low + 1 : high + 1] = carry_out
        np.bitwise_and(hp, d0, out=vn)
        d0 |= hp
        np.bitwise_or(hn, ~d0, out=vp)
    block_heights = (
        width + length_diffs - _WORD_BITS * np.arange(n_blocks)[:, None]
    ).clip(0, _WORD_BITS)
    valid_bits = (one << block_heights.astype(np.uint64)) - one
    n_positive, n_negative = np.bitwise_count([all_vp, all_vn] & valid_bits).sum(
        axis=1, dtype=np.int64
    )
    return width + n_positive - n_negative <= limits


def edit_distance(first: str, second: str) -> int:
    """Compute the Levenshtein distance, encoding each DP column as two bit vectors.

    ``vp``/``vn`` mark the positive/negative vertical deltas, ``hp``/``hn`` the horizontal ones, and
    ``d0`` the cells whose diagonal delta is zero.
    """
    match_masks: dict[str, int] = defaultdict(int)
    for pos, char in enumerate(first):
        match_masks[char] |= 1 << pos
    full_mask = (1 << len(first)) - 1
    vp, vn = full_mask, 0
    for char in second:
        eq = match_masks[char]
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        # Invert by XOR with the mask to avoid negative integers, which slow down every operation.
        hp = (vn | (d0 | vp) ^ full_mask) << 1 | 1
        hn = (vp & d0) << 1
        vp = (hn | (d0 | hp) ^ full_mask) & full_mask
        vn = hp & d0 & full_mask
    return len(second) + vp.bit_count() - vn.bit_count()


def _distance_upper_bound(first: str, second: str) -> int:
    """Return the cost of a greedy alignment, which is at or near the distance for similar texts.

    Repeatedly trim the common prefix and suffix, then split the remainder at a common substring.
    """
    edits, pending = 0, [(first, second)]
    while pending:
        first, second = pending.pop()
        for _ in ("front", "back"):
            prefix_length = _common_prefix_length(first, second)
            first = first[prefix_length:][::-1]
            second = second[prefix_length:][::-1]
        if anchor := _find_anchor(first, second):
            i, j = anchor
            pending += [(first[:i], second[:j]), (first[i:], second[j:])]
        else:
            edits += max(len(first), len(second))
    return edits


def _find_anchor(first: str, second: str) -> tuple[int, int] | None:
    """Return the offset of a common substring in each text, or None if none is found.

    Several substrings of ``first`` are tried because any one of them may contain an edit.
    """
    for quarters in (2, 1, 3):
        i = (len(first) - _ANCHOR_LETTERS) * quarters // 4
        if i > 0 and (j := second.find(first[i : i + _ANCHOR_LETTERS])) >= 0:
            return i, j
    return None


def _common_prefix_length(first: str, second: str) -> int:
    low = 0
    high = min(len(first), len(second)) if first[:1] == second[:1] else 0
    while low < high:
        middle = (low + high + 1) // 2
        if first[low:middle] == second[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low
